"""Schema-agnostic DataFrame operations with no student-specific logic."""
