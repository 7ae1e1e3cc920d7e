WITH counts AS (
    SELECT 511 - left_out AS members, count(*) AS distinct_values
    FROM (
        SELECT grouping(uuid, name, dob, sex, email_address, street, city, state, zipcode)
            AS left_out
        FROM current_parsed
        GROUP BY CUBE (uuid, name, dob, sex, email_address, street, city, state, zipcode)
        HAVING count(*) > 0
    )
    GROUP BY left_out
),
qualifying AS (
    SELECT *, max(distinct_values) OVER () AS distinct_rows FROM counts
    QUALIFY 10 * distinct_values >= 9 * distinct_rows
)
SELECT array_to_string(list_filter(
        ['uuid', 'name', 'dob', 'sex', 'email_address', 'street', 'city', 'state', 'zipcode'],
        lambda name, place: members & (512 >> place) > 0), ',') AS column_set,
    bit_count(members)::INTEGER AS set_size, distinct_values, distinct_rows
FROM qualifying AS q
WHERE NOT EXISTS (
    SELECT 1 FROM qualifying AS s WHERE s.members < q.members AND s.members & q.members = s.members)
