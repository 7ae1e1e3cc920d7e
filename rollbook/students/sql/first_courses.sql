SELECT * FROM raw_courses WHERE career_path_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY career_path_id
    ORDER BY career_path_name NULLS LAST, hours_to_complete NULLS LAST) = 1
