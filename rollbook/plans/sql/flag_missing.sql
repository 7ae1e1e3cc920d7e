SELECT uuid, COLUMNS(* EXCLUDE (uuid, time_spent_hrs)) IS NULL AS "\0_missing",
    time_spent_hrs IS NULL OR isnan(time_spent_hrs) AS time_spent_hrs_missing
FROM legacy_clean
