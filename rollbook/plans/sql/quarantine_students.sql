SELECT *, TIMESTAMPTZ '2024-03-01 02:00:00+00' AS loaded_on_date FROM current_quarantine
