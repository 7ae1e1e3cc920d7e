SELECT *, NULL::BIGINT AS change_id FROM current_clean ANTI JOIN student_changes USING (uuid)
UNION ALL
SELECT uuid, ${students/attributes}, change_id
FROM (${students/latest_changes})
WHERE change_type != 'delete' AND complete
