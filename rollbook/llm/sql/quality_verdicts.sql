-- A line is boilerplate if over three of a source's different texts have it, and over 1 % of them.
-- A document is kept if it passes the base rules, and boilerplate is at most half of it.
WITH texts AS (
    SELECT doc_id, source, coalesce(text, '') AS content, sha256(content) AS digest,
           regexp_extract_all(content, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), lines AS (
    SELECT *, trim(regexp_replace(
               regexp_replace(lower(line), '[0-9]+', '0', 'g'), '[\x20\x09-\x0D]+', ' ', 'g'
           )) AS plain
    FROM (SELECT doc_id, source, digest, unnest(string_split(content, chr(10))) AS line FROM texts)
    WHERE regexp_matches(line, '[^\x20\x09-\x0D]')
), counted AS (
    SELECT doc_id, line,
           count(DISTINCT digest) OVER (PARTITION BY source, plain) AS with_line,
           count(DISTINCT digest) OVER (PARTITION BY source) AS of_source
    FROM lines
), by_lines AS (
    SELECT doc_id,
           count(*) - count(DISTINCT line) AS repeated_lines,
           count(*) FILTER (goes) AS removed_lines,
           sum(length(line)) FILTER (goes) AS removed_chars
    FROM (SELECT *, with_line > 3 AND 100 * with_line > of_source AS goes FROM counted)
    GROUP BY doc_id
), windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER ahead || ' ' || lead(word, 2) OVER ahead
               AS triple
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place)
), repeats AS (
    SELECT doc_id, place FROM windows
    QUALIFY count(triple) OVER (PARTITION BY doc_id, triple) > 1
), by_words AS (
    SELECT doc_id, count(DISTINCT covered) AS repeated_words
    FROM (SELECT doc_id, place + unnest([0, 1, 2]) AS covered FROM repeats)
    GROUP BY doc_id
)
SELECT doc_id,
       len(words) AS n_words,
       length(regexp_replace(content, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(content, '[#*$%&|<>]')) AS n_symbols,
       coalesce(repeated_lines, 0) AS n_dup_lines,
       coalesce(repeated_words, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
       NOT base_failed AND 2 * coalesce(removed_chars, 0) <= length(content) AS kept,
       coalesce(removed_lines, 0) AS n_removed_lines
FROM texts LEFT JOIN by_lines USING (doc_id) LEFT JOIN by_words USING (doc_id)
