SELECT uuid, generate_subscripts(pieces, 1)::INTEGER AS piece_number, unnest(pieces) AS piece
FROM (SELECT uuid, string_split(mailing_address, ',') AS pieces FROM legacy_parsed)
