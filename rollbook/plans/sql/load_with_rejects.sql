WITH judged AS (
    SELECT *, concat_ws(',',
        if(dob IS NULL, 'null_dob', NULL),
        if(birth_year IS NULL, 'null_birth_year', NULL),
        if(zipcode IS NULL, 'null_zipcode', NULL),
        if(job_id IS NULL, 'null_job_id', NULL),
        if(num_course_taken IS NULL, 'null_num_course_taken', NULL),
        if(current_career_path_id IS NULL, 'null_current_career_path_id', NULL),
        if(time_spent_hrs IS NULL, 'null_time_spent_hrs', NULL),
        if(time_spent_hrs < 0, 'negative_hours', NULL),
        if(current_career_path_id IS NOT NULL AND NOT EXISTS (
            SELECT 1 FROM legacy_courses WHERE career_path_id = current_career_path_id
        ), 'unknown_path', NULL),
        if(job_id IS NOT NULL AND NOT EXISTS (
            SELECT 1 FROM legacy_jobs AS j WHERE j.job_id = s.job_id
        ), 'unknown_job', NULL)) AS reasons
    FROM legacy_clean AS s
)
SELECT * EXCLUDE (reasons), reasons = '' AS accepted, reasons,
    coalesce(num_course_taken < 0, false) AS warned
FROM judged
