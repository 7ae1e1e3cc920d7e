-- Every byte goes that lies in a 50-byte string which a document with a smaller id has too.
WITH texts AS (
    SELECT doc_id, encode(coalesce(text, '')) AS content FROM documents
), strings AS (
    SELECT doc_id, place, content[place:place] AS byte, content[place:place + 49] AS string
    FROM (SELECT *, unnest(generate_series(1, octet_length(content))) AS place FROM texts)
), judged AS (
    SELECT doc_id, place, byte,
           octet_length(string) = 50 AND doc_id > min(doc_id) OVER (PARTITION BY string) AS repeats
    FROM strings
), covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS goes
    FROM judged
), runs AS (
    SELECT *, goes AND NOT lag(goes, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS opens
    FROM covered
)
SELECT doc_id,
       count(place) AS n_bytes,
       count(*) FILTER (goes) AS n_removed,
       count(*) FILTER (opens) AS n_spans,
       sha256(unhex(coalesce(string_agg(hex(byte), '' ORDER BY place) FILTER (NOT goes), '')))
           AS kept_sha256
FROM texts LEFT JOIN runs USING (doc_id)
GROUP BY doc_id
