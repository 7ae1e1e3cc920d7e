SELECT ['job_and_path', 'job', 'path', 'all'][grouping(job_category, current_career_path_id) + 1]
        AS level,
    job_category, current_career_path_id, count(*) AS student_count,
    count(DISTINCT uuid) AS distinct_students, avg(avg_salary) AS mean_salary,
    avg(time_spent_hrs::DOUBLE) FILTER (isfinite(time_spent_hrs)) AS mean_hours
FROM (${plans/student_roster})
GROUP BY CUBE (job_category, current_career_path_id) HAVING count(*) > 0
