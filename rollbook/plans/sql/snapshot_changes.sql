WITH before AS (
    SELECT uuid, column_name, value
    FROM prior_parsed UNPIVOT INCLUDE NULLS (value FOR column_name IN (${students/attributes}))
),
after AS (
    SELECT uuid, column_name, value
    FROM current_parsed UNPIVOT INCLUDE NULLS (value FOR column_name IN (${students/attributes}))
),
changed AS (
    SELECT uuid, string_agg(column_name, ',' ORDER BY position) AS names
    FROM (
        SELECT DISTINCT uuid, column_name
        FROM ((FROM before EXCEPT FROM after) UNION ALL (FROM after EXCEPT FROM before))
    )
    JOIN (${students/column_types name=clean table=current_clean}) USING (column_name)
    WHERE uuid IS NOT NULL GROUP BY uuid
)
SELECT uuid,
    CASE WHEN p.size IS NULL THEN 'added' WHEN c.size IS NULL THEN 'removed' ELSE 'changed' END
        AS change_kind,
    if(change_kind = 'changed', names, NULL) AS changed_columns,
    coalesce(p.size, 0) AS prior_rows, coalesce(c.size, 0) AS current_rows
FROM changed
LEFT JOIN (SELECT uuid, count(*) AS size FROM prior_raw GROUP BY uuid) AS p USING (uuid)
LEFT JOIN (SELECT uuid, count(*) AS size FROM current_raw GROUP BY uuid) AS c USING (uuid)
