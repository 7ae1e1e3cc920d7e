WITH events AS (
    SELECT DISTINCT change_id, uuid, changed_at, complete
    FROM feed_parsed WHERE uuid IS NOT NULL AND change_type != 'delete'
)
SELECT q.change_id, q.uuid, q.changed_at, r.change_id AS repair_change_id,
    (epoch_us(r.changed_at) - epoch_us(q.changed_at)) // 1000000 AS repair_seconds
FROM events AS q
LEFT JOIN events AS r ON r.uuid = q.uuid AND r.complete
    AND (r.changed_at, r.change_id) > (q.changed_at, q.change_id)
    AND r.changed_at <= q.changed_at + INTERVAL 24 HOUR
WHERE NOT q.complete
QUALIFY row_number() OVER (PARTITION BY q.change_id ORDER BY r.changed_at, r.change_id) = 1
