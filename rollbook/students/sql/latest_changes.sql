SELECT * FROM feed_typed WHERE uuid IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY uuid ORDER BY changed_at DESC, change_id DESC) = 1
