SELECT from_path_id, to_path_id, count(*) AS student_count,
    count(*) / sum(count(*)) OVER (PARTITION BY from_path_id) AS share_of_from
FROM (SELECT uuid, min(current_career_path_id) AS from_path_id FROM prior_clean GROUP BY uuid)
FULL JOIN (SELECT uuid, min(current_career_path_id) AS to_path_id FROM current_clean GROUP BY uuid)
    USING (uuid)
WHERE coalesce(from_path_id, to_path_id) IS NOT NULL
GROUP BY from_path_id, to_path_id
