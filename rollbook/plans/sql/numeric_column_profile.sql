WITH numbers AS (
    SELECT COLUMNS(['birth_year', 'num_course_taken', 'time_spent_hrs'])::DOUBLE FROM legacy_clean
)
SELECT column_name, count(found) - count(value) AS null_count,
    count(value) - count(number) AS non_finite_count, count(number) AS value_count,
    count(*) FILTER (number < 0) AS negative_count, min(number) AS min_value,
    max(number) AS max_value, avg(number) AS mean_value, median(number) AS median_value,
    stddev_pop(number) AS stddev_value
FROM (DESCRIBE numbers)
LEFT JOIN (
    SELECT *, if(isfinite(value), value, NULL) AS number, true AS found
    FROM numbers UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
) USING (column_name)
GROUP BY column_name
