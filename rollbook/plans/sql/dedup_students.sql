SELECT *, count(*) AS copies
FROM (
    SELECT * REPLACE (if(time_spent_hrs = 0, 0, time_spent_hrs) AS time_spent_hrs)
    FROM current_clean
)
GROUP BY ALL
