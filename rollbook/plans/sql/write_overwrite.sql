SELECT * FROM legacy_clean
