SELECT current_career_path_id,
    row_number() OVER (PARTITION BY current_career_path_id ORDER BY hours DESC, uuid)::INTEGER
        AS position,
    uuid, hours AS time_spent_hrs
FROM (
    SELECT current_career_path_id, uuid, max(time_spent_hrs) AS hours FROM current_clean
    WHERE current_career_path_id IS NOT NULL AND isfinite(time_spent_hrs) GROUP BY ALL
)
QUALIFY position <= 10
