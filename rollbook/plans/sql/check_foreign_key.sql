SELECT * FROM (${plans/quality_gate}) WHERE check_name = 'foreign_key'
