WITH RECURSIVE people AS (
    SELECT DISTINCT uuid, nullif(lower(trim(name, ' ')), '') AS name,
        nullif(lower(trim(dob, ' ')), '') AS dob,
        nullif(lower(trim(email_address, ' ')), '') AS email
    FROM current_parsed WHERE uuid IS NOT NULL
),
links AS (
    SELECT a.uuid, b.uuid AS other FROM people AS a JOIN people AS b USING (name, dob)
    UNION SELECT a.uuid, b.uuid FROM people AS a JOIN people AS b USING (name, email)
    UNION SELECT a.uuid, b.uuid FROM people AS a JOIN people AS b USING (dob, email)
),
reached (uuid, origin) AS (
    SELECT uuid, uuid FROM people
    UNION SELECT other, origin FROM reached JOIN links USING (uuid) WHERE origin < other
)
SELECT uuid, min(origin) AS cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size
FROM reached GROUP BY uuid
