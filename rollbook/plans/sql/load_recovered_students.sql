-- A recovered row is written as a raw row again, so that the same cleaning applies to it. Its
-- birth year is the one of its date of birth, since a sole date has a sole year.
WITH refilled AS (
    SELECT uuid, name, dob, sex,
        json_object('email', email_address,
            'mailing_address', concat_ws(',', street, city, state, zipcode))::VARCHAR,
        job_id, num_course_taken, current_career_path_id, time_spent_hrs
    FROM (${plans/repair_from_prior_extract}) WHERE recovered
),
${students/cleaning_stages prefix=refilled table=refilled header=},
checked AS (
    SELECT *, false AS recovered FROM current_clean
    UNION ALL SELECT *, true FROM refilled_clean WHERE ${students/is_sound}
),
gate AS (
    SELECT count(*) = 0 AS passed
    FROM (${students/gate_report students=checked courses=raw_courses jobs=raw_jobs})
    WHERE severity = 'error' AND violations > 0
)
SELECT * EXCLUDE (passed), if(passed, 'loaded', 'blocked') AS status,
    if(passed, count(*) OVER (), 0) AS stored_students,
    if(passed, (SELECT count(*) FROM current_raw) - count(*) OVER (), 0) AS stored_quarantine
FROM (SELECT *, (SELECT passed FROM gate) AS passed FROM checked)
