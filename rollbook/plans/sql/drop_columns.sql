SELECT uuid, name, dob, sex, job_id, num_course_taken, current_career_path_id, time_spent_hrs,
    email_address, street, city, state, zipcode, birth_year
FROM legacy_parsed
