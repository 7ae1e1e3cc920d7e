SELECT DISTINCT * FROM legacy_raw
