WITH judged AS (
    SELECT DISTINCT ON (change_id) timezone('UTC', logged_at)::DATE AS log_date, complete,
        num_course_taken < 0 AS warned,
        dob IS NULL OR birth_year IS NULL OR zipcode IS NULL OR num_course_taken IS NULL
            OR time_spent_hrs IS NULL OR time_spent_hrs < 0
            OR NOT EXISTS (SELECT 1 FROM raw_jobs AS j WHERE j.job_id = f.job_id)
            OR NOT EXISTS (SELECT 1 FROM raw_courses WHERE career_path_id = current_career_path_id)
            AS faulty
    FROM feed_typed AS f WHERE change_type != 'delete'
)
SELECT log_date, count(*) FILTER (NOT complete) AS quarantined_count,
    count(*) FILTER (complete) AS clean_count, count(*) FILTER (complete AND faulty) AS error_count,
    count(*) FILTER (complete AND warned) AS warning_count,
    clean_count > 0 AND error_count = 0 AS passed
FROM judged GROUP BY log_date
