"""String parsing and normalization helpers."""

import string
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from rollbook.functions.quoting import quote_identifier, quote_literal


def extract_json_fields(json_column: Column | str, keys: Mapping[str, str]) -> Column:
    """Extract top-level JSON fields as string columns, for use in `select`.

    `keys` maps output column names to JSON keys. Malformed JSON, missing keys and JSON nulls give
    null. Because `json_tuple` is a generator, predicate pushdown never duplicates it, so each
    document is parsed once.
    """
    return F.json_tuple(json_column, *keys.values()).alias(*keys)


def pieces(column: str, delimiter: str, names: Sequence[str]) -> dict[str, Column]:
    """Split a column and map `names` to its leading parts, untrimmed. Missing parts are ''."""
    return {
        name: F.expr(
            f"split_part({quote_identifier(column)}, {quote_literal(delimiter)}, {position})"
        )
        for position, name in enumerate(names, start=1)
    }


def leading_year(date_text: Column | str) -> Column:
    """Extract the year as the text before the first '-', even if the full date is invalid."""
    return F.substring_index(date_text, "-", 1)


def normalize_text(text: Column | str) -> Column:
    """Trim and lowercase text for comparison."""
    return F.lower(F.trim(text))


def fold_or_null(text: Column | str) -> Column:
    """Like `normalize_text`, but convert blank strings to null so that they never match."""
    return F.lower(F.nullif(F.trim(text), F.lit("")))


def shape(text: Column | str) -> Column:
    """Return a format mask, replacing each ASCII digit with '9' and each ASCII letter with 'a'."""
    replacements = "9" * len(string.digits) + "a" * len(string.ascii_letters)
    return F.translate(text, string.digits + string.ascii_letters, replacements)


def concat_matching_labels(conditions: Mapping[str, str]) -> Column:
    """Return the comma-separated labels whose SQL condition is true, in the given order."""
    label_exprs = (
        f"CASE WHEN {condition} THEN {quote_literal(label)} END"
        for label, condition in conditions.items()
    )
    return F.expr(f"concat_ws(',', {', '.join(label_exprs)})")
