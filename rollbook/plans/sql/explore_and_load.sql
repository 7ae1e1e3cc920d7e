WITH students AS (
    SELECT * RENAME (dob AS birthdate, num_course_taken AS courses_count,
            current_career_path_id AS career_path_id, time_spent_hrs AS hours_spent),
        TIMESTAMPTZ '2024-03-01 02:00:00+00' AS loaded_on_date
    FROM legacy_clean
),
incomplete AS (
    SELECT * RENAME (dob AS birthdate, num_course_taken AS courses_count,
            current_career_path_id AS career_path_id, time_spent_hrs AS hours_spent),
        TIMESTAMPTZ '2024-03-01 02:00:00+00' AS loaded_on_date
    FROM legacy_quarantine
),
information AS (SELECT uuid, name, job_id, career_path_id, loaded_on_date FROM students),
details AS (SELECT uuid, birthdate, birth_year, sex FROM students),
studies AS (SELECT uuid, courses_count, hours_spent FROM students),
contact AS (SELECT uuid, email_address, street, city, state, zipcode FROM students),
jobs AS (SELECT DISTINCT * FROM legacy_jobs),
types AS (
    ${students/column_types name=student_information table=information}
    UNION ALL ${students/column_types name=student_details table=details}
    UNION ALL ${students/column_types name=student_studies table=studies}
    UNION ALL ${students/column_types name=student_contact table=contact}
    UNION ALL ${students/column_types name=course_info table=legacy_courses}
    UNION ALL ${students/column_types name=job_info table=jobs}
    UNION ALL ${students/column_types name=missing_data_entries table=incomplete}
),
counts AS (
    ${students/null_counts name=student_information table=information}
    UNION ALL ${students/null_counts name=student_details table=details}
    UNION ALL ${students/null_counts name=student_studies table=studies}
    UNION ALL ${students/null_counts name=student_contact table=contact}
    UNION ALL ${students/null_counts name=course_info table=legacy_courses}
    UNION ALL ${students/null_counts name=job_info table=jobs}
    UNION ALL ${students/null_counts name=missing_data_entries table=incomplete}
)
SELECT * RENAME (missing AS null_count) FROM types JOIN counts USING (table_name, column_name)
