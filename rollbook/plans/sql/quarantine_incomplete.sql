SELECT if(complete, 'clean', 'quarantine') AS destination, * EXCLUDE (mailing_address, complete)
FROM legacy_parsed
