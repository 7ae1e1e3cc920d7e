SELECT birth_year, sex, count(*) AS student_count, avg(num_course_taken) AS mean_courses,
    avg(time_spent_hrs::DOUBLE) FILTER (isfinite(time_spent_hrs)) AS mean_hours,
    first(current_career_path_id ORDER BY path_rows DESC, current_career_path_id) AS top_path_id
FROM (
    SELECT *, count(current_career_path_id)
        OVER (PARTITION BY birth_year, sex, current_career_path_id) AS path_rows
    FROM current_clean
)
GROUP BY birth_year, sex
