SELECT * EXCLUDE (mailing_address, complete, as_text) FROM legacy_typed
