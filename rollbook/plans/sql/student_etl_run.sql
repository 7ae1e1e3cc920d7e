WITH gate AS (
    SELECT count(*) = 0 AS passed
    FROM (${students/gate_report students=current_clean courses=raw_courses jobs=raw_jobs})
    WHERE severity = 'error' AND violations > 0
)
SELECT table_name, if(passed, 'loaded', 'blocked') AS status, if(passed, row_count, 0) AS row_count,
    if(passed, id_sum, 0) AS id_sum
FROM (
    SELECT *, (SELECT passed FROM gate) AS passed
    FROM (${students/control_totals prefix=current courses=raw_courses jobs=raw_jobs})
)
