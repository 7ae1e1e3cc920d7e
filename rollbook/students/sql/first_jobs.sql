SELECT * FROM raw_jobs
QUALIFY row_number() OVER (
    PARTITION BY job_id ORDER BY job_category NULLS LAST, avg_salary NULLS LAST) = 1
