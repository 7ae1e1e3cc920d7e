WITH parts AS (
    SELECT uuid, count(*) AS source_rows,
        list(DISTINCT struct_pack(name, job_id, current_career_path_id)) AS information,
        list(DISTINCT struct_pack(dob, birth_year, sex)) AS details,
        list(DISTINCT struct_pack(num_course_taken, time_spent_hrs)) AS studies,
        list(DISTINCT struct_pack(email_address, street, city, state, zipcode)) AS contact
    FROM current_clean GROUP BY uuid
)
SELECT uuid, ${students/attributes}, source_rows, ambiguous
FROM (
    SELECT uuid, source_rows,
        len(information) + len(details) + len(studies) + len(contact) > 4 AS ambiguous,
        unnest(if(len(information) = 1, information[1], NULL)),
        unnest(if(len(details) = 1, details[1], NULL)),
        unnest(if(len(studies) = 1, studies[1], NULL)),
        unnest(if(len(contact) = 1, contact[1], NULL))
    FROM parts
)
