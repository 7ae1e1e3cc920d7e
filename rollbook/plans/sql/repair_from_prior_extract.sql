WITH earlier AS (
    SELECT uuid, column_name, min(value) AS sole_value
    FROM prior_parsed UNPIVOT (value FOR column_name IN (${students/attributes}))
    GROUP BY ALL HAVING count(DISTINCT value) = 1
),
filled AS (
    SELECT row_id, uuid, map(list(column_name), list(coalesce(value, sole_value))) AS fields,
        count(*) FILTER (value IS NULL AND sole_value IS NOT NULL)::INTEGER AS filled_columns,
        uuid IS NOT NULL AND count(coalesce(value, sole_value)) = 13 AS recovered
    FROM (SELECT row_number() OVER () AS row_id, * FROM current_quarantine)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (${students/attributes}))
    LEFT JOIN earlier USING (uuid, column_name)
    GROUP BY row_id, uuid
)
SELECT uuid, fields.name, fields.dob, fields.birth_year, fields.sex, fields.email_address,
    fields.street, fields.city, fields.state, fields.zipcode, fields.job_id,
    fields.num_course_taken, fields.current_career_path_id, fields.time_spent_hrs,
    filled_columns, recovered
FROM filled
