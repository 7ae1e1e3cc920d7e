SELECT table_name, row_count, coalesce(id_sum, 0)::DECIMAL(38, 0) AS id_sum
FROM (
    SELECT unnest(['student_information', 'student_details', 'student_studies', 'student_contact'])
        AS table_name, count(*) AS row_count, sum(uuid) AS id_sum
    FROM ${prefix}_clean
    UNION ALL SELECT 'missing_data_entries', count(*), sum(uuid) FROM ${prefix}_quarantine
    UNION ALL SELECT 'course_info', count(*), sum(career_path_id) FROM ${courses}
    UNION ALL SELECT 'job_info', count(*), sum(job_id) FROM (SELECT DISTINCT * FROM ${jobs})
)
