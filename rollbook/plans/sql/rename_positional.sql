SELECT * FROM legacy_raw
