WITH checked AS (SELECT * FROM feed_typed WHERE change_type != 'delete' AND complete)
SELECT change_id, 'job_id' AS column_name, uuid, changed_at, as_text.job_id AS raw_value,
    job_id AS orphan_id
FROM checked ANTI JOIN raw_jobs ON checked.job_id IS NOT DISTINCT FROM raw_jobs.job_id
UNION
SELECT change_id, 'current_career_path_id', uuid, changed_at, as_text.current_career_path_id,
    current_career_path_id
FROM checked ANTI JOIN raw_courses ON current_career_path_id IS NOT DISTINCT FROM career_path_id
