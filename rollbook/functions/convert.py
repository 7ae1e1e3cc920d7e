"""Safe casts for string columns that return null for invalid input, with or without ANSI mode.

Spark's built-in casts don't suit raw extracts: a strict cast rejects ids written as '7.0', and a
lenient one accepts values such as '1.5f' or 'inf'. Values are therefore validated against a regex
before they are cast.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegralType,
    StringType,
)

from rollbook.functions.quoting import quote_identifier, quote_literal

# Accepted formats, each allowing leading and trailing spaces. Year 0 is not a valid year.
INTEGER_PATTERN = r"^ *[+-]?[0-9]+(\.[0-9]*)? *\z"
FLOAT_PATTERN = (
    r"^ *([+-]?(([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|Infinity)|NaN) *\z"
)
DATE_PATTERN = (
    r"^ *(?!0000)[0-9]{4}(-[0-9]{1,2}-[0-9]{1,2}(\z|[ T])|(-[0-9]{1,2})? *\z)"
)


def _cast_if_valid(name: str, pattern: str, sql_template: str, dtype: str) -> Column:
    """Cast values matching `pattern`. `sql_template` is the SQL to cast, with {} for the column."""
    column = quote_identifier(name)
    is_valid = f"{column} RLIKE {quote_literal(pattern)}"
    return F.expr(
        f"CASE WHEN {is_valid} THEN try_cast({sql_template.format(column)} AS {dtype}) END"
    )


def to_integer(name: str, dtype: str = "int") -> Column:
    """Parse the integer part of a decimal: '7', '7.0' and '7.9' give 7. Overflow gives null."""
    return _cast_if_valid(name, INTEGER_PATTERN, "substring_index({}, '.', 1)", dtype)


def to_float(name: str, dtype: str = "float") -> Column:
    """Parse a decimal with an optional exponent, an optionally signed 'Infinity', or 'NaN'."""
    return _cast_if_valid(name, FLOAT_PATTERN, "trim({})", dtype)


def to_date(name: str) -> Column:
    """Parse a valid date in yyyy, yyyy-m or yyyy-m-d format, ignoring any time after the day."""
    return _cast_if_valid(name, DATE_PATTERN, "trim({})", "date")


def safe_cast(name: str, source_type: DataType, target_type: DataType) -> Column:
    """Cast the named column to `target_type`, returning null for values that can't be cast."""
    if source_type == target_type:
        return F.col(name)
    if isinstance(source_type, StringType):
        if isinstance(target_type, IntegralType):
            return to_integer(name, target_type.simpleString())
        if isinstance(target_type, FloatType | DoubleType):
            return to_float(name, target_type.simpleString())
        if isinstance(target_type, DateType):
            return to_date(name)
    return F.col(name).try_cast(target_type)
