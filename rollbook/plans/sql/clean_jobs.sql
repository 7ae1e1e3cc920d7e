SELECT DISTINCT * FROM raw_jobs
