WITH students AS (SELECT * FROM ${students}),
courses AS (SELECT * FROM ${courses}),
jobs AS (SELECT DISTINCT * FROM ${jobs})
SELECT 'not_null' AS check_name, table_name, column_name, missing AS violations, 'error' AS severity
FROM (
    ${students/null_counts name=students table=students}
    UNION ALL ${students/null_counts name=courses table=courses}
    UNION ALL ${students/null_counts name=jobs table=jobs}
)
UNION ALL
SELECT 'non_negative', 'students', 'num_course_taken', count(*), 'warn'
FROM students WHERE num_course_taken < 0
UNION ALL
SELECT 'non_negative', 'students', 'time_spent_hrs', count(*), 'error'
FROM students WHERE time_spent_hrs < 0
UNION ALL
SELECT 'has_minimum', 'students', 'num_course_taken', (count(num_course_taken) = 0)::BIGINT, 'error'
FROM students
UNION ALL
SELECT 'has_minimum', 'students', 'time_spent_hrs', (count(*) = 0)::BIGINT, 'error'
FROM students WHERE NOT isnan(time_spent_hrs)
UNION ALL
SELECT 'column_type', 'students', column_name, 0, 'error' FROM (DESCRIBE students)
UNION ALL
SELECT 'foreign_key', 'students', 'job_id', count(*), 'error'
FROM (SELECT job_id FROM students EXCEPT SELECT job_id FROM jobs)
UNION ALL
SELECT 'foreign_key', 'students', 'current_career_path_id', count(*), 'error'
FROM (SELECT current_career_path_id FROM students EXCEPT SELECT career_path_id FROM courses)
