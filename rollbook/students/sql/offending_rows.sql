WITH students AS (SELECT * FROM ${students} WHERE complete),
jobs AS (SELECT DISTINCT * FROM ${jobs}),
cells AS (
    SELECT 'students' AS table_name, uuid AS row_id,
        unnest(['dob', 'birth_year', 'zipcode', 'job_id', 'num_course_taken',
            'current_career_path_id', 'time_spent_hrs']) AS column_name,
        unnest([dob IS NULL, birth_year IS NULL, zipcode IS NULL, job_id IS NULL,
            num_course_taken IS NULL, current_career_path_id IS NULL, time_spent_hrs IS NULL
        ]) AS is_null,
        unnest([as_text.dob, as_text.birth_year, as_text.zipcode, as_text.job_id,
            as_text.num_course_taken, as_text.current_career_path_id, as_text.time_spent_hrs
        ]) AS raw_value
    FROM students
    UNION ALL
    SELECT 'courses', career_path_id,
        unnest(['career_path_id', 'career_path_name', 'hours_to_complete']),
        unnest([career_path_id IS NULL, career_path_name IS NULL, hours_to_complete IS NULL]), NULL
    FROM ${courses}
    UNION ALL
    SELECT 'jobs', job_id, unnest(['job_id', 'job_category', 'avg_salary']),
        unnest([job_id IS NULL, job_category IS NULL, avg_salary IS NULL]), NULL
    FROM jobs
)
SELECT 'not_null' AS check_name, table_name, column_name, row_id, raw_value,
    NULL::INTEGER AS orphan_id
FROM cells WHERE is_null
UNION ALL
SELECT 'non_negative', 'students', 'num_course_taken', uuid, as_text.num_course_taken, NULL
FROM students WHERE num_course_taken < 0
UNION ALL
SELECT 'non_negative', 'students', 'time_spent_hrs', uuid, as_text.time_spent_hrs, NULL
FROM students WHERE time_spent_hrs < 0
UNION ALL
SELECT 'foreign_key', 'students', 'job_id', uuid, as_text.job_id, s.job_id
FROM students AS s ANTI JOIN jobs ON s.job_id IS NOT DISTINCT FROM jobs.job_id
UNION ALL
SELECT 'foreign_key', 'students', 'current_career_path_id', uuid, as_text.current_career_path_id,
    current_career_path_id
FROM students ANTI JOIN ${courses} ON current_career_path_id IS NOT DISTINCT FROM career_path_id
