SELECT current_career_path_id, count(*) AS student_count FROM current_clean GROUP BY ALL
