name, dob, birth_year, sex, email_address, street, city, state, zipcode, job_id, num_course_taken,
current_career_path_id, time_spent_hrs
