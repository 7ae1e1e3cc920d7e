SELECT * EXCLUDE (change_type, logged_at) FROM feed_clean WHERE change_type != 'delete'
