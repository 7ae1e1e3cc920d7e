"""Helpers for operators implemented with column expressions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.quoting import quote_identifier

PASSTHROUGH_PREFIX = "aside_"


def column(name: str) -> Column:
    """Reference a column by its literal name, even if the name contains dots."""
    return F.col(quote_identifier(name))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once per row.

    Otherwise Spark would re-evaluate it at every reference, and once per element inside a lambda.
    """
    return F.transform(F.array(value), lambda x: body(x))[0]


def alias_passthrough_columns(docs: DataFrame) -> list[Column]:
    """Prefix all columns to avoid name collisions with intermediate columns.

    Nesting them in a struct instead would prevent column pruning.
    """
    return [column(name).alias(PASSTHROUGH_PREFIX + name) for name in docs.columns]


def restore_passthrough_columns(df: DataFrame, **outputs: Column | str) -> DataFrame:
    """Restore the passthrough columns and append `outputs`, replacing columns of the same name."""
    output_names = {name.lower() for name in outputs}
    input_names = (
        name.removeprefix(PASSTHROUGH_PREFIX)
        for name in df.columns
        if name.startswith(PASSTHROUGH_PREFIX)
    )
    output_exprs = (
        F.col(expr) if isinstance(expr, str) else expr for expr in outputs.values()
    )
    return df.select(
        *(
            column(PASSTHROUGH_PREFIX + name).alias(name)
            for name in input_names
            if name.lower() not in output_names
        ),
        *(expr.alias(name) for name, expr in zip(outputs, output_exprs, strict=True)),
    )
