SELECT current_career_path_id, count(*) AS row_count FROM legacy_clean GROUP BY ALL
