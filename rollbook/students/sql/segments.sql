SELECT dimension, segment, complete, as_text
FROM (
    SELECT complete, as_text, sex, lower(trim(state, ' ')) AS state, job_id::VARCHAR AS job_id,
        (birth_year // 10 * 10)::VARCHAR AS birth_decade
    FROM current_typed
) UNPIVOT INCLUDE NULLS (segment FOR dimension IN (sex, state, job_id, birth_decade))
