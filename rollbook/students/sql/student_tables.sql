SELECT 'student_information' AS table_name, uuid, name, job_id, current_career_path_id
FROM ${students}
UNION ALL BY NAME
SELECT 'student_details' AS table_name, uuid, dob, birth_year, sex FROM ${students}
UNION ALL BY NAME
SELECT 'student_studies' AS table_name, uuid, num_course_taken, time_spent_hrs FROM ${students}
UNION ALL BY NAME
SELECT 'student_contact' AS table_name, uuid, email_address, street, city, state, zipcode
FROM ${students}
