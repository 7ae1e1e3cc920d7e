SELECT uuid, column_name, count(*) AS variants, bool_or(value IS NULL) AS has_null,
    min(value) AS least_value, max(value) AS greatest_value
FROM (
    SELECT DISTINCT uuid, column_name, value
    FROM current_parsed UNPIVOT INCLUDE NULLS (value FOR column_name IN (${students/attributes}))
    WHERE uuid IS NOT NULL
)
GROUP BY ALL HAVING variants > 1
