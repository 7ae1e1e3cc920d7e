SELECT dimension, segment, count(*) AS row_count, count(*) FILTER (NOT complete) AS incomplete_rows,
    count(*) FILTER (as_text.current_career_path_id IS NULL) AS no_path_rows,
    incomplete_rows / row_count AS incomplete_share
FROM (${students/segments})
GROUP BY dimension, segment
