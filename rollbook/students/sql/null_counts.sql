SELECT '${name}' AS table_name, column_name, row_count, row_count - present AS missing
FROM (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM ${table})
UNPIVOT (present FOR column_name IN (COLUMNS(* EXCLUDE (row_count))))
