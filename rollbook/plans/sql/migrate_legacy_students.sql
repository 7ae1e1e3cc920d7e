WITH partners AS (
    SELECT legacy_uuid, count(*) AS partner_count, min(uuid) AS partner
    FROM (
        SELECT * FROM (${plans/legacy_name_matches})
        QUALIFY distance = min(distance) OVER (PARTITION BY legacy_uuid)
    )
    GROUP BY legacy_uuid
),
outcomes AS (
    SELECT *, CASE
        WHEN partner_count = 1 THEN 'matched'
        WHEN partner_count > 1 THEN 'ambiguous'
        WHEN sound_rows = 0 THEN 'rejected'
        WHEN legacy_uuid IN (SELECT uuid FROM current_raw) THEN 'id_taken'
        ELSE 'added' END AS outcome
    FROM (
        SELECT uuid AS legacy_uuid, count(*) FILTER (complete AND ${students/is_sound}) AS sound_rows
        FROM legacy_typed WHERE uuid IS NOT NULL GROUP BY uuid
    )
    LEFT JOIN partners USING (legacy_uuid)
)
SELECT legacy_uuid, outcome,
    CASE outcome WHEN 'matched' THEN partner WHEN 'added' THEN legacy_uuid END AS uuid,
    coalesce(partner_count, 0) AS partner_count, if(outcome = 'added', sound_rows, 0) AS added_rows
FROM outcomes
