"""Cleaning steps for raw student rows: parse, quarantine incomplete rows, and cast the rest.

The order matters. A value that is present but fails to cast is not treated as missing: its row
counts as complete, the value becomes null, and the quality gate catches it. Every step is a
row-level transformation, so cleaning needs no shuffle and works in both batch and streaming jobs.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions.missing import all_present
from rollbook.functions.text import extract_json_fields, leading_year, pieces
from rollbook.operators.schema import conform_to_schema, convert_columns
from rollbook.students.schemas import (
    ADDRESS_PARTS,
    CLEAN_STUDENTS_SCHEMA,
    CAST_COLUMNS,
    RAW_STUDENTS_SCHEMA,
    STUDENT_COLUMNS,
)

# Maps each column extracted from contact_info to its JSON key.
CONTACT_KEYS = {"email_address": "email", "mailing_address": "mailing_address"}


class StudentSplit(NamedTuple):
    """Complete rows (typed) and incomplete rows (raw text). Each input row is in exactly one."""

    clean: DataFrame
    incomplete: DataFrame


def parse(raw: DataFrame) -> DataFrame:
    """Add the contact fields, address parts and birth year as strings, plus a `complete` flag.

    All input columns are kept. The address parts and birth year are null exactly when their source
    is, so `complete` checks the source columns and filtering on it needs no string splitting.
    """
    flattened = raw.select("*", extract_json_fields("contact_info", CONTACT_KEYS))
    required_fields = [
        flattened.schema[name] for name in (*RAW_STUDENTS_SCHEMA.names, *CONTACT_KEYS)
    ]
    return flattened.withColumns(
        {
            **pieces("mailing_address", ",", ADDRESS_PARTS),
            "birth_year": leading_year("dob"),
            "complete": all_present(required_fields),
        }
    )


def cast_columns(parsed: DataFrame) -> DataFrame:
    """Cast any student columns present to their target types, leaving other columns unchanged."""
    return convert_columns(parsed, CLEAN_STUDENTS_SCHEMA)


def cast_keeping_text(parsed: DataFrame) -> DataFrame:
    """Cast the student columns, preserving the original strings in the `as_text` struct."""
    return cast_columns(parsed.withColumn("as_text", F.struct(*CAST_COLUMNS)))


def restore_text_columns(typed: DataFrame) -> DataFrame:
    """Undo `cast_keeping_text` by restoring the original strings from `as_text`."""
    text_columns = {name: F.col("as_text")[name] for name in CAST_COLUMNS}
    return typed.withColumns(text_columns).drop("as_text")


def cast_without_contact(raw: DataFrame) -> DataFrame:
    """Cast all raw rows and add the birth year, dropping `contact_info` to avoid parsing JSON."""
    return cast_columns(
        raw.drop("contact_info").withColumn("birth_year", leading_year("dob"))
    )


def complete_rows(parsed: DataFrame) -> DataFrame:
    """Return the complete rows, conformed to the 14-column clean schema."""
    return conform_to_schema(parsed.filter("complete"), CLEAN_STUDENTS_SCHEMA)


def incomplete_rows(parsed: DataFrame) -> DataFrame:
    """Return the incomplete rows with the 14 student columns, without casting."""
    return parsed.filter("NOT complete").select(*STUDENT_COLUMNS)


def split(parsed: DataFrame) -> StudentSplit:
    """Split into clean and incomplete rows. Materialize `parsed` first if both will be computed."""
    return StudentSplit(complete_rows(parsed), incomplete_rows(parsed))


def clean(raw: DataFrame) -> DataFrame:
    """Parse a raw student table and return its complete rows, cast to the clean schema."""
    return complete_rows(parse(raw))
