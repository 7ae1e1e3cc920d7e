SELECT uuid, mailing_address, street, city, state, zipcode FROM legacy_parsed
