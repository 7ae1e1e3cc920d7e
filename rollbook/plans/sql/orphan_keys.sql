SELECT 'job_id' AS column_name, job_id AS orphan_id, count(*) AS student_rows,
    min(uuid) AS first_uuid
FROM legacy_clean AS s ANTI JOIN legacy_jobs AS j ON s.job_id IS NOT DISTINCT FROM j.job_id
GROUP BY job_id
UNION ALL
SELECT 'current_career_path_id', current_career_path_id, count(*), min(uuid)
FROM legacy_clean
ANTI JOIN legacy_courses ON current_career_path_id IS NOT DISTINCT FROM career_path_id
GROUP BY current_career_path_id
