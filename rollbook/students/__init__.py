"""The student data model: schemas, extracts and cleaning rules."""
