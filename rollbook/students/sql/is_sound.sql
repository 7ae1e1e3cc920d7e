coalesce(dob IS NOT NULL AND birth_year IS NOT NULL AND zipcode IS NOT NULL
    AND num_course_taken IS NOT NULL AND NOT time_spent_hrs < 0
    AND job_id IN (SELECT job_id FROM raw_jobs)
    AND current_career_path_id IN (SELECT career_path_id FROM raw_courses), false)
