SELECT l.uuid AS legacy_uuid, c.uuid,
    min(${students/edits one=l.name other=c.name})::INTEGER AS distance
FROM (SELECT DISTINCT uuid, dob, lower(trim(name, ' ')) AS name FROM legacy_typed) AS l
JOIN (SELECT DISTINCT uuid, dob, lower(trim(name, ' ')) AS name FROM current_typed) AS c USING (dob)
WHERE l.uuid IS NOT NULL AND c.uuid IS NOT NULL AND l.name != '' AND c.name != ''
    AND abs(length(l.name) - length(c.name)) <= 2
GROUP BY ALL HAVING distance <= 2
