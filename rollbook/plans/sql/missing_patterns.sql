SELECT pattern, len(string_split(pattern, ','))::INTEGER AS missing_columns, count(*) AS row_count,
    count(*) / sum(count(*)) OVER () AS share_of_quarantine,
    count(*) / (SELECT count(*) FROM current_raw) AS share_of_input
FROM (SELECT ${students/null_pattern} AS pattern FROM current_quarantine)
GROUP BY pattern
