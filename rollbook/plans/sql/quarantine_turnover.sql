SELECT coalesce(p.status, 'absent') AS prior_status, coalesce(c.status, 'absent') AS current_status,
    count(*) AS student_count,
    count(*) / sum(count(*)) OVER (PARTITION BY prior_status) AS share_of_prior
FROM (
    SELECT uuid, if(bool_or(complete), 'complete', 'incomplete') AS status
    FROM prior_parsed GROUP BY uuid
) AS p
FULL JOIN (
    SELECT uuid, if(bool_or(complete), 'complete', 'incomplete') AS status
    FROM current_parsed GROUP BY uuid
) AS c USING (uuid)
WHERE uuid IS NOT NULL
GROUP BY prior_status, current_status
