SELECT uuid, name, job_id, current_career_path_id,
    TIMESTAMPTZ '2024-02-01 02:00:00+00' AS loaded_on_date
FROM prior_clean
UNION ALL
SELECT uuid, name, job_id, current_career_path_id, TIMESTAMPTZ '2024-03-01 02:00:00+00'
FROM current_clean ANTI JOIN prior_clean USING (uuid)
