SELECT to_timestamp(floor(epoch(changed_at) / 3600) * 3600) AS hour_start, count(*) AS change_count,
    count(*) FILTER (NOT complete) AS incomplete_count,
    count(*) - count(email_address) AS missing_email,
    count(*) - count(street) AS missing_address,
    count(*) - count(job_id) AS missing_job,
    count(*) - count(num_course_taken) AS missing_courses,
    count(*) - count(current_career_path_id) AS missing_path,
    count(*) - count(time_spent_hrs) AS missing_hours
FROM (SELECT DISTINCT * FROM feed_parsed WHERE change_type != 'delete')
GROUP BY hour_start
