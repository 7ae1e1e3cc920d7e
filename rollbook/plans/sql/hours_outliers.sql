WITH timed AS (
    SELECT uuid, current_career_path_id, time_spent_hrs FROM current_clean
    WHERE isfinite(time_spent_hrs)
),
quartiles AS (
    SELECT current_career_path_id, list(time_spent_hrs::DOUBLE ORDER BY time_spent_hrs) AS hours,
        hours[(count(*) + 3) // 4] AS q1, hours[(3 * count(*) + 3) // 4] AS q3
    FROM timed GROUP BY current_career_path_id
)
SELECT timed.*, q1, q3, if(time_spent_hrs < q1, 'low', 'high') AS side
FROM timed JOIN quartiles USING (current_career_path_id)
WHERE time_spent_hrs::DOUBLE NOT BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)
