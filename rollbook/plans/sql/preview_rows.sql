SELECT (row_number() OVER ())::INTEGER AS position, *
FROM (SELECT * FROM current_clean ORDER BY ALL NULLS FIRST LIMIT 20)
