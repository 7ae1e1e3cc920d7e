WITH both_extracts AS (
    SELECT is_current, birth_year, sex, city, state, zipcode, job_id, num_course_taken,
        current_career_path_id
    FROM (
        SELECT false AS is_current, * FROM prior_parsed UNION ALL SELECT true, * FROM current_parsed
    )
),
shares AS (
    SELECT column_name, value, count(*) FILTER (NOT is_current) AS before,
        count(*) FILTER (is_current) AS after,
        before / (SELECT nullif(count(*), 0) FROM prior_raw) AS share_before,
        after / (SELECT nullif(count(*), 0) FROM current_raw) AS share_after
    FROM both_extracts
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (is_current))))
    GROUP BY column_name, value
)
SELECT column_name, max(share_before * (value IS NULL)::INTEGER) AS prior_null_share,
    max(share_after * (value IS NULL)::INTEGER) AS current_null_share,
    count(value) FILTER (before = 0) AS new_values, count(value) FILTER (after = 0) AS lost_values,
    sum(abs(share_before - share_after)) / 2 AS distance
FROM (DESCRIBE SELECT * EXCLUDE (is_current) FROM both_extracts)
LEFT JOIN shares USING (column_name)
GROUP BY column_name
