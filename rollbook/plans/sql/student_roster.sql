SELECT uuid, name, birth_year, sex, s.job_id, job_category, avg_salary, current_career_path_id,
    career_path_name, hours_to_complete, num_course_taken, time_spent_hrs
FROM current_clean AS s
LEFT JOIN (${students/first_jobs}) AS j ON s.job_id = j.job_id
LEFT JOIN (${students/first_courses}) ON current_career_path_id = career_path_id
