SELECT column_name, raw_value, count(*) AS row_count, min(uuid) AS first_uuid
FROM (
    SELECT uuid,
        if(dob IS NULL, as_text.dob, NULL) AS dob,
        if(birth_year IS NULL, as_text.birth_year, NULL) AS birth_year,
        if(zipcode IS NULL, as_text.zipcode, NULL) AS zipcode,
        if(job_id IS NULL, as_text.job_id, NULL) AS job_id,
        if(num_course_taken IS NULL, as_text.num_course_taken, NULL) AS num_course_taken,
        if(current_career_path_id IS NULL, as_text.current_career_path_id, NULL)
            AS current_career_path_id,
        if(time_spent_hrs IS NULL, as_text.time_spent_hrs, NULL) AS time_spent_hrs
    FROM legacy_typed WHERE complete
) UNPIVOT (raw_value FOR column_name IN (COLUMNS(* EXCLUDE (uuid))))
GROUP BY ALL
