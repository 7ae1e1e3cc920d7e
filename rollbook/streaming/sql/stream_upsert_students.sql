WITH latest AS (
    SELECT *, CASE WHEN change_type = 'delete' THEN 'deleted' WHEN complete THEN 'clean'
        ELSE 'quarantined' END AS status
    FROM (${students/latest_changes})
)
SELECT uuid, change_id, changed_at, status, ${students/attributes}
FROM latest WHERE status = 'clean'
UNION ALL BY NAME
SELECT uuid, change_id, changed_at, status FROM latest WHERE status != 'clean'
