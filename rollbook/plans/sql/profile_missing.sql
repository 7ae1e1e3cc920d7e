SELECT count(*) - count(COLUMNS(* EXCLUDE (mailing_address, complete))) AS "\0_Missing_Count"
FROM legacy_parsed
