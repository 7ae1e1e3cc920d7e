"""Missing-value checks. A value is missing if it is null, or NaN in a floating-point column.

Strings are missing only when null, so '' and a student named 'Nan' both count as present.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType, StructField

from rollbook.functions.quoting import quote_identifier
from rollbook.functions.text import concat_matching_labels


def is_missing_sql(expr: str, dtype: DataType) -> str:
    """Build a SQL predicate that checks whether `expr` is missing. It never evaluates to null."""
    if isinstance(dtype, FloatType | DoubleType):
        return f"({expr} IS NULL OR isnan({expr}))"
    return f"({expr} IS NULL)"


def is_missing(field: StructField) -> Column:
    """Check whether the field's value is missing."""
    return F.expr(is_missing_sql(quote_identifier(field.name), field.dataType))


def all_present(fields: Iterable[StructField]) -> Column:
    """Check that no field is missing. Never null, so every row matches it or its negation."""
    predicates = (
        is_missing_sql(quote_identifier(field.name), field.dataType) for field in fields
    )
    return F.expr(f"NOT ({' OR '.join(predicates)})")


def null_count(columns: Iterable[str]) -> Column:
    """Count how many of the given columns are null in each row."""
    return F.expr(
        " + ".join(f"int({quote_identifier(name)} IS NULL)" for name in columns)
    )


def null_pattern(columns: Iterable[str]) -> Column:
    """Return the comma-separated names of the columns that are null in each row."""
    return concat_matching_labels(
        {name: f"{quote_identifier(name)} IS NULL" for name in columns}
    )


def finite_or_null(name: str) -> Column:
    """Replace NaN and infinite values in the named column with null."""
    column = quote_identifier(name)
    return F.expr(
        f"CASE WHEN abs(double({column})) < double('Infinity') THEN {column} END"
    )
