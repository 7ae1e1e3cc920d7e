SELECT DISTINCT change_id, change_type, changed_at, logged_at, uuid,
    logged_at > changed_at + INTERVAL 1 HOUR AS is_late
FROM student_changes
