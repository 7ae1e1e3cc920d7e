"""Batch jobs. Any function taking (spark, data_dir) can be run by name from the command line."""
