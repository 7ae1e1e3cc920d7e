SELECT column_name,
    regexp_replace(regexp_replace(value, '[A-Za-z]', 'a', 'g'), '[0-9]', '9', 'g') AS shape,
    count(*) AS row_count, count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS share,
    min(value) AS example
FROM legacy_parsed UNPIVOT (value FOR column_name IN (
    dob, zipcode, job_id, num_course_taken, current_career_path_id, time_spent_hrs))
GROUP BY column_name, shape
