WITH cut AS (
    SELECT uuid, mailing_address,
        [trim(p, ' ') FOR p IN string_split(mailing_address, ',')] AS pieces,
        list_max([i FOR i IN range(4, len(pieces) + 1)
            IF regexp_full_match(pieces[i], '\d{5}(-\d{4})?')]) AS z
    FROM legacy_parsed WHERE mailing_address IS NOT NULL
)
SELECT uuid, mailing_address, if(z IS NULL, NULL, array_to_string(pieces[1:z - 3], ', ')) AS street,
    pieces[z - 2] AS city, pieces[z - 1] AS state, pieces[z][1:5] AS zipcode,
    CASE WHEN z IS NULL THEN 'unparsed' WHEN z = 4 AND length(pieces[z]) = 5 THEN 'plain'
        ELSE 'repaired' END AS status
FROM cut
