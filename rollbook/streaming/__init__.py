"""Structured Streaming jobs over the student change feed."""
