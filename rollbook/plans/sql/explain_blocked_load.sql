WITH findings AS (
    SELECT *, if(bool_or(severity = 'error') OVER (PARTITION BY extract_name), 'blocked', 'loaded')
        AS status
    FROM (
        SELECT 'raw' AS extract_name, *
        FROM (${students/gate_report students=current_clean courses=raw_courses jobs=raw_jobs})
        UNION ALL
        SELECT 'legacy', *
        FROM (${students/gate_report students=legacy_clean courses=legacy_courses jobs=legacy_jobs})
    )
    WHERE violations > 0
),
offending AS (
    SELECT 'raw' AS extract_name, 1 AS one, *
    FROM (${students/offending_rows students=current_typed courses=raw_courses jobs=raw_jobs})
    UNION ALL
    SELECT 'legacy', 1, *
    FROM (${students/offending_rows students=legacy_typed courses=legacy_courses jobs=legacy_jobs})
)
SELECT extract_name, status, check_name, table_name, column_name, severity, row_id, raw_value,
    orphan_id, count(one) AS row_count
FROM findings LEFT JOIN offending USING (extract_name, check_name, table_name, column_name)
GROUP BY ALL
