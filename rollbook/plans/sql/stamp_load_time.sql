SELECT uuid, name, job_id, current_career_path_id,
    TIMESTAMPTZ '2024-03-01 02:00:00+00' AS loaded_on_date
FROM legacy_clean
