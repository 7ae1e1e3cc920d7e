SELECT * FROM raw_courses
