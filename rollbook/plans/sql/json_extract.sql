SELECT uuid, email_address, mailing_address FROM legacy_parsed
