SELECT DISTINCT job_id FROM legacy_clean
