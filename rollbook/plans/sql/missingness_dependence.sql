WITH margins AS (
    SELECT column_name, dimension, count(*)::DOUBLE AS size,
        count(*) FILTER (value IS NULL)::DOUBLE AS missing,
        sum(size) OVER test AS all_rows, sum(missing) OVER test AS all_missing
    FROM (
        SELECT dimension, segment, as_text.* FROM (${students/segments}) WHERE segment IS NOT NULL
    )
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        num_course_taken, current_career_path_id, time_spent_hrs, email_address))
    GROUP BY column_name, dimension, segment
    WINDOW test AS (PARTITION BY column_name, dimension)
),
cells AS (
    SELECT *, size * all_missing / all_rows AS expected_missing,
        size * (all_rows - all_missing) / all_rows AS expected_present
    FROM margins
),
tests AS (
    SELECT column_name, unnest(['sex', 'state', 'job_id', 'birth_decade']) AS dimension
    FROM unnest(['num_course_taken', 'current_career_path_id', 'time_spent_hrs', 'email_address'])
        AS columns (column_name)
)
SELECT column_name, dimension, coalesce(sum(size), 0)::BIGINT AS row_count, count(size) AS segments,
    CASE WHEN segments > 1 AND sum(missing) NOT IN (0, row_count) THEN sum(
        pow(missing - expected_missing, 2) / nullif(expected_missing, 0)
        + pow(size - missing - expected_present, 2) / nullif(expected_present, 0)
    ) END AS chi_square,
    sqrt(chi_square / nullif(row_count, 0)) AS cramers_v
FROM tests LEFT JOIN cells USING (column_name, dimension)
GROUP BY column_name, dimension
