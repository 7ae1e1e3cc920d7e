SELECT uuid, dob AS birthdate, num_course_taken AS courses_count,
    current_career_path_id AS career_path_id, time_spent_hrs AS hours_spent
FROM legacy_clean
