SELECT job_id FROM legacy_clean EXCEPT SELECT job_id FROM legacy_jobs
