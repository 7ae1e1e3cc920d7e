SELECT career_path_id, career_path_name, hours_to_complete, count(uuid) AS student_count,
    count(hours) AS timed_count, avg(hours) AS mean_hours,
    count(*) FILTER (hours >= hours_to_complete) AS finished_count,
    finished_count / nullif(timed_count, 0) AS finished_share
FROM (${students/first_courses})
LEFT JOIN (
    SELECT *, if(isfinite(time_spent_hrs), time_spent_hrs::DOUBLE, NULL) AS hours FROM current_clean
) ON current_career_path_id = career_path_id
GROUP BY career_path_id, career_path_name, hours_to_complete
