SELECT current_career_path_id, count(*) AS student_count
FROM (${students/latest_changes})
WHERE change_type != 'delete' AND complete
GROUP BY ALL
