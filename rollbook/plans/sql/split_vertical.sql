SELECT table_name, uuid, ${students/attributes}
FROM (${students/student_tables students=legacy_clean})
