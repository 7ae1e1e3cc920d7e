WITH ordered AS (
    SELECT *, if(uuid IS NULL, NULL, lag(change_id) OVER own) AS previous_change_id,
        coalesce(lag(change_type) OVER own != 'delete',
            uuid IN (SELECT uuid FROM current_raw), false) AS existed
    FROM (SELECT DISTINCT change_id, uuid, changed_at, change_type FROM student_changes)
    WINDOW own AS (PARTITION BY uuid ORDER BY changed_at, change_id)
)
SELECT change_id, uuid, changed_at, CASE
    WHEN uuid IS NULL THEN 'no_uuid'
    WHEN change_type = 'insert' AND existed THEN 'insert_of_existing'
    WHEN change_type = 'update' AND NOT existed THEN 'update_of_absent'
    WHEN change_type = 'delete' AND NOT existed THEN 'delete_of_absent'
    END AS fault, previous_change_id
FROM ordered WHERE fault IS NOT NULL
