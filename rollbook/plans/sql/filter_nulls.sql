SELECT * FROM legacy_clean WHERE zipcode IS NULL
