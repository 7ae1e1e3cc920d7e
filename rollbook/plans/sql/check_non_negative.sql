SELECT * FROM (${plans/quality_gate}) WHERE check_name IN ('non_negative', 'has_minimum')
