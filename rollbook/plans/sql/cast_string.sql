SELECT uuid, COLUMNS(
    ['dob', 'birth_year', 'zipcode', 'job_id', 'num_course_taken', 'current_career_path_id']
)::VARCHAR
FROM legacy_clean
