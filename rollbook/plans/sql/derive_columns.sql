SELECT uuid, dob, mailing_address, birth_year, street, city, state, zipcode, complete
FROM legacy_parsed
