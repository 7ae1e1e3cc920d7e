WITH RECURSIVE cells AS (
    SELECT sex, birth_year // 10 * 10 AS birth_decade, job_id,
        count(*) FILTER (complete) AS complete_rows,
        [sum(count(*)) OVER (PARTITION BY sex), sum(count(*)) OVER (PARTITION BY birth_decade),
            sum(count(*)) OVER (PARTITION BY job_id)] AS goals
    FROM current_typed WHERE sex IS NOT NULL AND birth_year IS NOT NULL AND job_id IS NOT NULL
    GROUP BY sex, birth_decade, job_id
),
steps AS (
    SELECT *, 0 AS step, 1::DOUBLE AS weight FROM cells WHERE complete_rows > 0
    UNION ALL
    SELECT * REPLACE (
        step + 1 AS step,
        weight * goals[step % 3 + 1] / sum(weight * complete_rows) OVER (
            PARTITION BY [sex, birth_decade::VARCHAR, job_id::VARCHAR][step % 3 + 1]) AS weight)
    FROM steps WHERE step < 30
)
SELECT sex, birth_decade, job_id, complete_rows, weight FROM steps WHERE step = 30
