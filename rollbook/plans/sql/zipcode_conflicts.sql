SELECT *, sum(row_count) OVER (PARTITION BY zipcode)::BIGINT AS zipcode_rows,
    row_number() OVER (PARTITION BY zipcode ORDER BY row_count DESC, city, state) = 1 AS is_usual
FROM (
    SELECT zipcode, lower(trim(city, ' ')) AS city, lower(trim(state, ' ')) AS state,
        count(*) AS row_count
    FROM current_clean WHERE zipcode IS NOT NULL GROUP BY ALL
)
QUALIFY count(*) OVER (PARTITION BY zipcode) > 1
