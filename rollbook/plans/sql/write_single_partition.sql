${plans/value_counts}
