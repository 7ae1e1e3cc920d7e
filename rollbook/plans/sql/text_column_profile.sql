SELECT column_name, count(found) - count(value) AS null_count,
    count(*) FILTER (value = '') AS empty_count,
    count(*) FILTER (value LIKE ' %' OR value LIKE '% ') AS padded_count,
    count(*) FILTER (regexp_matches(value, '[^\x00-\x7F]')) AS non_ascii_count,
    count(DISTINCT value) AS distinct_count,
    min(length(value))::INTEGER AS min_length, max(length(value))::INTEGER AS max_length
FROM (DESCRIBE SELECT ${students/attributes} FROM current_parsed)
LEFT JOIN (
    SELECT column_name, value, true AS found
    FROM current_parsed UNPIVOT INCLUDE NULLS (value FOR column_name IN (${students/attributes}))
) USING (column_name)
GROUP BY column_name
