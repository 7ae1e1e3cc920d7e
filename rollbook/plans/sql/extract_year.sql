SELECT uuid, dob, birth_year FROM legacy_parsed
