${prefix}_raw AS (
    SELECT * FROM ${table} AS source (${header}
        uuid, name, dob, sex, contact_info, job_id, num_course_taken, current_career_path_id,
        time_spent_hrs)
),
${prefix}_parsed AS (
    SELECT *, uuid IS NOT NULL AND name || dob || birth_year || sex || email_address || street
        || city || state || zipcode || job_id || num_course_taken || current_career_path_id
        || time_spent_hrs IS NOT NULL AS complete
    FROM (
        SELECT ${header}
            uuid, name, dob, string_split(dob, '-')[1] AS birth_year, sex,
            contact ->> '$.email' AS email_address,
            contact ->> '$.mailing_address' AS mailing_address,
            string_split(mailing_address || ',,,', ',')[1] AS street,
            string_split(mailing_address || ',,,', ',')[2] AS city,
            string_split(mailing_address || ',,,', ',')[3] AS state,
            string_split(mailing_address || ',,,', ',')[4] AS zipcode,
            job_id, num_course_taken, current_career_path_id, time_spent_hrs
        FROM (SELECT *, TRY_CAST(contact_info AS JSON) AS contact FROM ${prefix}_raw)
    )
),
${prefix}_typed AS (
    SELECT * REPLACE (
        TRY_CAST(CASE
            WHEN trim(dob, ' ') LIKE '0000%' THEN NULL
            WHEN regexp_full_match(dob, ' *\d{4} *') THEN trim(dob, ' ') || '-1-1'
            WHEN regexp_full_match(dob, ' *\d{4}-\d\d? *') THEN trim(dob, ' ') || '-1'
            ELSE regexp_extract(dob, '^ *(\d{4}-\d\d?-\d\d?)([ T]|$)', 1)
        END AS DATE) AS dob,
        ${students/whole_number text=birth_year} AS birth_year,
        ${students/whole_number text=zipcode} AS zipcode,
        ${students/whole_number text=job_id} AS job_id,
        ${students/whole_number text=num_course_taken} AS num_course_taken,
        ${students/whole_number text=current_career_path_id} AS current_career_path_id,
        TRY_CAST(regexp_extract(time_spent_hrs,
            '^ *(NaN|[+-]?(Infinity|(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)) *$', 1
        ) AS FLOAT) AS time_spent_hrs
    ), parsed AS as_text
    FROM ${prefix}_parsed AS parsed
),
${prefix}_clean AS (
    SELECT * EXCLUDE (mailing_address, complete, as_text) FROM ${prefix}_typed WHERE complete
),
${prefix}_quarantine AS (
    SELECT * EXCLUDE (mailing_address, complete) FROM ${prefix}_parsed WHERE NOT complete
)
