SELECT * FROM raw_students
