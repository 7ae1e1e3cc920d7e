SELECT min(num_course_taken) AS min_num_course_taken, min(time_spent_hrs) AS min_time_spent_hrs
FROM legacy_clean
