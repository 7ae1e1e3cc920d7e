WITH days AS (
    SELECT list(DISTINCT timezone('UTC', changed_at)::DATE) AS dates FROM student_changes
),
events AS (
    SELECT uuid, TIMESTAMP '-infinity' AS made, 0 AS change_id, min(current_career_path_id) AS path
    FROM current_clean GROUP BY uuid
    UNION ALL
    SELECT uuid, timezone('UTC', changed_at), change_id,
        if(change_type != 'delete' AND complete, current_career_path_id, NULL)
    FROM feed_typed WHERE uuid IS NOT NULL
),
places AS (
    SELECT * FROM (SELECT *, unnest((SELECT dates FROM days)) AS report_date FROM events)
    WHERE made::DATE <= report_date
    QUALIFY row_number() OVER (
        PARTITION BY uuid, report_date ORDER BY made DESC, change_id DESC) = 1
)
SELECT report_date, path AS current_career_path_id, count(*) AS student_count
FROM places WHERE path IS NOT NULL GROUP BY ALL
