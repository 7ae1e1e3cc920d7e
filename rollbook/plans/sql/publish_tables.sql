SELECT table_name, uuid, ${students/attributes},
    if(table_name = 'student_information', TIMESTAMPTZ '2024-03-01 02:00:00+00', NULL)
        AS loaded_on_date
FROM (${students/student_tables students=current_clean})
