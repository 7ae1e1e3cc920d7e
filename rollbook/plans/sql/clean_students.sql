SELECT * FROM current_clean
