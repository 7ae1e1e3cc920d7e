SELECT uuid, as_text.time_spent_hrs, t.time_spent_hrs AS converted FROM legacy_typed AS t
