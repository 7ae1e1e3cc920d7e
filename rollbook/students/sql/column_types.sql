SELECT '${name}' AS table_name, column_name, (row_number() OVER ())::INTEGER AS position,
    CASE column_type
        WHEN 'VARCHAR' THEN 'string'
        WHEN 'INTEGER' THEN 'int'
        WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp'
        ELSE lower(column_type)
    END AS dtype
FROM (DESCRIBE ${table})
