SELECT count(*) AS input_rows, count(*) FILTER (complete) AS complete_rows,
    count(*) FILTER (NOT complete) AS incomplete_rows
FROM legacy_parsed
