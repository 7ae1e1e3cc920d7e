SELECT *, student_count / sum(student_count) OVER (PARTITION BY state) AS share_of_state,
    rank() OVER (PARTITION BY state ORDER BY student_count DESC)::INTEGER AS rank_in_state
FROM (
    SELECT lower(trim(state, ' ')) AS state, lower(trim(city, ' ')) AS city,
        count(DISTINCT uuid) AS student_count,
        count(DISTINCT (lower(trim(street, ' ')), zipcode)) AS household_count
    FROM current_clean GROUP BY ALL
)
