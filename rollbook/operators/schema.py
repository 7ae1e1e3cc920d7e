"""Schema enforcement and comparison."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from rollbook.functions.convert import safe_cast


class ColumnComparison(NamedTuple):
    column_name: str
    expected_type: str | None
    actual_type: str | None
    status: str


def apply_schema_by_position(df: DataFrame, schema: StructType) -> DataFrame:
    """Rename and cast the columns to match the schema by position, ignoring their current names."""
    if len(df.columns) != len(schema):
        raise ValueError(
            f"Expected the {len(schema)} columns {schema.names}, found {df.columns}"
        )
    renamed_df = df if df.columns == schema.names else df.toDF(*schema.names)
    return convert_columns(renamed_df, schema)


def convert_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast the columns in the schema, leaving the others unchanged. Invalid values become null."""
    target_types = {field.name: field.dataType for field in schema}
    casts = {
        field.name: safe_cast(field.name, field.dataType, target_types[field.name])
        for field in df.schema
        if target_types.get(field.name, field.dataType) != field.dataType
    }
    return df.withColumns(casts) if casts else df


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns in order and cast to its types. Invalid values become null."""
    return convert_columns(df.select(schema.names), schema)


def split_columns(
    df: DataFrame, columns_by_table: Mapping[str, Sequence[str]]
) -> dict[str, DataFrame]:
    """Split a wide table into narrow tables, each with one row per input row."""
    return {name: df.select(*columns) for name, columns in columns_by_table.items()}


def compare_schemas(expected: StructType, actual: StructType) -> list[ColumnComparison]:
    """Classify every column of either schema as 'ok', 'mistyped', 'missing' or 'extra'.

    Names are matched exactly. Column order and nullability are ignored.
    """
    expected_types = {field.name: field.dataType.simpleString() for field in expected}
    actual_types = {field.name: field.dataType.simpleString() for field in actual}

    def get_status(name: str) -> str:
        if name not in actual_types:
            return "missing"
        if name not in expected_types:
            return "extra"
        return "ok" if expected_types[name] == actual_types[name] else "mistyped"

    return [
        ColumnComparison(
            name, expected_types.get(name), actual_types.get(name), get_status(name)
        )
        for name in expected_types | actual_types
    ]
