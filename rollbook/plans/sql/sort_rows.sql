SELECT row_number() OVER (ORDER BY current_career_path_id NULLS FIRST, uuid, name) AS position,
    current_career_path_id, uuid, name
FROM current_clean
