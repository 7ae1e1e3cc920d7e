WITH expected AS (
    SELECT unnest(['raw_students', 'legacy_students', 'clean_students']) AS table_name,
        column_name, dtype AS expected_type
    FROM (${students/column_types name=expected table=current_clean})
),
actual AS (
    ${students/column_types name=raw_students table=raw_students}
    UNION ALL ${students/column_types name=legacy_students table=legacy_students}
    UNION ALL ${students/column_types name=clean_students table=current_clean}
)
SELECT table_name, column_name, expected_type, dtype AS actual_type,
    CASE
        WHEN dtype IS NULL THEN 'missing'
        WHEN expected_type IS NULL THEN 'extra'
        WHEN dtype = expected_type THEN 'ok'
        ELSE 'mistyped'
    END AS status
FROM expected FULL JOIN actual USING (table_name, column_name)
