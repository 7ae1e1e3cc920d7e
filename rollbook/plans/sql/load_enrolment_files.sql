WITH records AS (
    SELECT file_name, bad_line, * EXCLUDE (file_name, bad_line) FROM (${plans/ingest_csv_files})
),
${students/cleaning_stages prefix=enrolled table=records header=file_name,bad_line,},
judged AS (
    SELECT file_name, uuid, CASE
        WHEN bad_line IS NOT NULL THEN 'malformed'
        WHEN NOT complete THEN 'incomplete'
        WHEN ${students/is_sound} THEN 'loaded'
        ELSE 'rejected' END AS class
    FROM enrolled_typed
)
SELECT file_name, line_count, line_count - count(class) AS skipped_lines,
    count(*) FILTER (class = 'malformed') AS malformed_lines,
    count(*) FILTER (class = 'incomplete') AS incomplete_rows,
    count(*) FILTER (class = 'rejected') AS rejected_rows,
    count(*) FILTER (class = 'loaded') AS loaded_rows,
    coalesce(sum(uuid) FILTER (class = 'loaded'), 0)::DECIMAL(38, 0) AS id_sum
FROM (SELECT file_name, count(*) AS line_count FROM export_lines GROUP BY file_name)
LEFT JOIN judged USING (file_name)
GROUP BY file_name, line_count
