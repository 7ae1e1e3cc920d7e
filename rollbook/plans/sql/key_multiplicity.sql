SELECT 'raw_students' AS table_name, uuid AS key_value, count(*) AS row_count,
    count(DISTINCT s) AS distinct_rows
FROM raw_students AS s GROUP BY uuid
UNION ALL
SELECT 'raw_courses', career_path_id, count(*), count(DISTINCT c)
FROM raw_courses AS c GROUP BY career_path_id
UNION ALL
SELECT 'raw_jobs', job_id, count(*), count(DISTINCT j) FROM raw_jobs AS j GROUP BY job_id
