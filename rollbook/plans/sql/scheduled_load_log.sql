WITH findings AS (
    SELECT 1 AS run_no, *
    FROM (${students/gate_report students=prior_clean courses=raw_courses jobs=raw_jobs})
    UNION ALL SELECT 2, *
    FROM (${students/gate_report students=legacy_clean courses=legacy_courses jobs=legacy_jobs})
    UNION ALL SELECT 3, *
    FROM (${students/gate_report students=current_clean courses=raw_courses jobs=raw_jobs})
),
sides AS (
    SELECT 1 AS run_no, count(*) FILTER (complete) AS clean_rows,
        count(*) FILTER (NOT complete) AS quarantined_rows
    FROM prior_parsed
    UNION ALL SELECT 2, count(*) FILTER (complete), count(*) FILTER (NOT complete) FROM legacy_parsed
    UNION ALL SELECT 3, count(*) FILTER (complete), count(*) FILTER (NOT complete) FROM current_parsed
),
runs AS (
    SELECT run_no, count(*) FILTER (severity = 'error' AND violations > 0) AS failed_checks
    FROM findings GROUP BY run_no
)
SELECT run_no, if(failed_checks = 0, 'loaded', 'blocked') AS status, failed_checks, clean_rows,
    quarantined_rows,
    coalesce(arg_max(clean_rows, run_no) FILTER (failed_checks = 0) OVER so_far, 0) AS stored_rows,
    max(run_no) FILTER (failed_checks = 0) OVER so_far AS stamped_by,
    run_no > 1 AND failed_checks = 0 AS stamp_in_run
FROM runs JOIN sides USING (run_no)
WINDOW so_far AS (ORDER BY run_no)
