SELECT uuid, as_text.num_course_taken, t.num_course_taken AS converted FROM legacy_typed AS t
