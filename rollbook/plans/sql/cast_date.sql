SELECT uuid, as_text.dob, t.dob AS converted FROM legacy_typed AS t
