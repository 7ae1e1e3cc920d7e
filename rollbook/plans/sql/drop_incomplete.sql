SELECT * EXCLUDE (mailing_address, complete) FROM legacy_parsed WHERE complete
