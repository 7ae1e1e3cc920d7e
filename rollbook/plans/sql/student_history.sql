WITH events AS (
    SELECT DISTINCT uuid, changed_at, change_id, change_type = 'delete' AS deleted,
        if(deleted, NULL, job_id) AS job, if(deleted, NULL, current_career_path_id) AS path
    FROM feed_typed WHERE uuid IS NOT NULL
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY uuid ORDER BY changed_at, change_id) AS place,
        place - row_number() OVER (
            PARTITION BY uuid, deleted, job, path ORDER BY changed_at, change_id) AS run
    FROM events
),
runs AS (
    SELECT uuid, deleted, job, path, min(place) AS start, min(changed_at) AS valid_from,
        count(*) AS change_count,
        lead(valid_from) OVER (PARTITION BY uuid ORDER BY start) AS valid_to
    FROM numbered GROUP BY uuid, deleted, job, path, run
)
SELECT uuid, row_number() OVER (PARTITION BY uuid ORDER BY start) AS version, job AS job_id,
    path AS current_career_path_id, valid_from, valid_to, valid_to IS NULL AS is_current,
    change_count
FROM runs WHERE NOT deleted
