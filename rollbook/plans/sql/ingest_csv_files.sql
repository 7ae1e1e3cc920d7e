WITH lines AS (
    SELECT file_name, line_text,
        [nullif(if(f LIKE '"%', replace(f[2:-2], '""', '"'), f), '')
            FOR f IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] AS fields
    FROM export_lines
    WHERE trim(line_text, ' ') != '' AND line_text != 'uuid,name,dob,sex,contact_info,job_id,'
        || 'num_course_taken,current_career_path_id,time_spent_hrs'
),
judged AS (
    SELECT file_name, line_text, CASE
        WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),){9}') AND (
            fields[1] IS NULL
            OR regexp_full_match(fields[1], '[+-]?\d+')
                AND TRY_CAST(fields[1] AS BIGINT) IS NOT NULL)
        THEN fields END AS f
    FROM lines
)
SELECT file_name, f[1]::BIGINT AS uuid, f[2] AS name, f[3] AS dob, f[4] AS sex,
    f[5] AS contact_info, f[6] AS job_id, f[7] AS num_course_taken, f[8] AS current_career_path_id,
    f[9] AS time_spent_hrs, if(f IS NULL, line_text, NULL) AS bad_line
FROM judged
