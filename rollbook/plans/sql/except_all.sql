SELECT * FROM raw_students EXCEPT ALL SELECT * FROM prior_students
