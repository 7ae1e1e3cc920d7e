WITH parsed AS (SELECT * EXCLUDE (mailing_address, complete) FROM current_parsed),
clean AS (
    SELECT * REPLACE (nullif(time_spent_hrs, 'NaN'::FLOAT) AS time_spent_hrs) FROM current_clean
),
types AS (
    ${students/column_types name=raw_students table=raw_students}
    UNION ALL ${students/column_types name=raw_courses table=raw_courses}
    UNION ALL ${students/column_types name=raw_jobs table=raw_jobs}
    UNION ALL ${students/column_types name=parsed table=parsed}
    UNION ALL ${students/column_types name=quarantined table=current_quarantine}
    UNION ALL ${students/column_types name=clean table=clean}
),
counts AS (
    ${students/null_counts name=raw_students table=raw_students}
    UNION ALL ${students/null_counts name=raw_courses table=raw_courses}
    UNION ALL ${students/null_counts name=raw_jobs table=raw_jobs}
    UNION ALL ${students/null_counts name=parsed table=parsed}
    UNION ALL ${students/null_counts name=quarantined table=current_quarantine}
    UNION ALL ${students/null_counts name=clean table=clean}
)
SELECT * EXCLUDE (position) FROM types JOIN counts USING (table_name, column_name)
