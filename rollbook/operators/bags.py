"""Multiset (bag) operations on DataFrames: duplicate counts and duplicate-aware differences.

Rows are equal if all their columns are equal; null equals null, NaN equals NaN and -0 equals 0.
The operations are count-based, so partial aggregation combines duplicates before the shuffle.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions.quoting import quote_identifier, quote_literal
from rollbook.operators.skew import filter_by_keys
from rollbook.runtime import get_shuffle_partitions, union_all

COPIES_PER_CHUNK = 10_000


def count_row_occurrences(df: DataFrame, count_column: str = "copies") -> DataFrame:
    """Return each distinct row with its occurrence count."""
    return df.groupBy(df.columns).agg(F.count("*").alias(count_column))


def count_row_occurrences_by_bag(bags: Mapping[str, DataFrame]) -> DataFrame:
    """Return each distinct row across all bags, with one occurrence count column per bag."""
    columns = next(iter(bags.values())).columns
    tagged_df = union_all(
        bag.select(columns).withColumn("_bag", F.lit(i))
        for i, bag in enumerate(bags.values())
    )
    counts = (F.count_if(F.col("_bag") == i).alias(name) for i, name in enumerate(bags))
    return tagged_df.groupBy(columns).agg(*counts)


def repeat_rows(
    df: DataFrame, count_column: str, chunk_size: int = COPIES_PER_CHUNK
) -> DataFrame:
    """Repeat each row the number of times given in `count_column`, and drop that column.

    Counts above `chunk_size` are split into chunks and repartitioned before exploding, to avoid
    skew. Other rows are exploded without a shuffle.
    """
    count_sql = quote_identifier(count_column)
    columns = [name for name in df.columns if name != count_column]
    chunks_df = (
        df.filter(f"{count_sql} > {chunk_size}")
        .withColumn(
            "_done", F.expr(f"explode(sequence(0L, {count_sql} - 1, {chunk_size}L))")
        )
        .repartition(get_shuffle_partitions(df.sparkSession), *columns, "_done")
        .withColumn(count_column, F.expr(f"least({count_sql} - _done, {chunk_size})"))
        .drop("_done")
    )
    bounded_df = df.filter(f"{count_sql} BETWEEN 1 AND {chunk_size}").unionByName(
        chunks_df
    )
    return bounded_df.withColumn(
        "_copy", F.expr(f"explode(sequence(1, {count_sql}))")
    ).select(columns)


def bag_difference(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Return the multiset difference of two DataFrames.

    A row that occurs m times on the left and n times on the right appears max(m - n, 0) times.
    Unlike `exceptAll`, this doesn't generate all copies of a row in a single task.
    """
    counts_df = count_row_occurrences_by_bag({"_left": left_df, "_right": right_df})
    surplus_df = counts_df.select(
        *left_df.columns, F.expr("_left - _right AS _surplus")
    )
    return repeat_rows(surplus_df, "_surplus")


def compare_bags(
    expected_df: DataFrame, stored_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Return one reconciliation row per stored table, with its missing and extra row counts.

    Only the columns of `expected_df` are compared. All tables share one shuffle.
    """
    bags = {f"_stored_{i}": table for i, table in enumerate(stored_tables.values())}
    summary_exprs = [
        f"""named_struct(
            'target_name', {quote_literal(name)},
            'expected_rows', coalesce(sum(_expected), 0),
            'stored_rows', coalesce(sum({count_column}), 0),
            'missing_rows', coalesce(sum(greatest(_expected - {count_column}, 0)), 0),
            'extra_rows', coalesce(sum(greatest({count_column} - _expected, 0)), 0))"""
        for name, count_column in zip(stored_tables, bags, strict=True)
    ]
    return (
        count_row_occurrences_by_bag({"_expected": expected_df} | bags)
        .selectExpr(f"array({', '.join(summary_exprs)}) AS verdicts")
        .select(F.inline("verdicts"))
        .withColumn("matches", F.expr("missing_rows = 0 AND extra_rows = 0"))
    )


def key_multiplicity(df: DataFrame, key: str) -> DataFrame:
    """Return the total and distinct row counts for each key value, including null."""
    return (
        count_row_occurrences(df, "_copies")
        .groupBy(F.col(key).alias("key_value"))
        .agg(F.sum("_copies").alias("row_count"), F.count("*").alias("distinct_rows"))
    )


def near_unique_key_multiplicity(df: DataFrame, key: str) -> DataFrame:
    """Compute `key_multiplicity` efficiently for a mostly unique key.

    Only rows with a duplicate or null key are compared in full.
    """
    duplicate_or_null_df = filter_by_keys(df, find_duplicate_keys(df, key)).unionByName(
        df.filter(F.isnull(key))
    )
    unique_keys_df = count_row_occurrences(df.select(key).dropna(), "_rows").filter(
        "_rows = 1"
    )
    return key_multiplicity(duplicate_or_null_df, key).union(
        unique_keys_df.select(key, "_rows", "_rows")
    )


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the non-null keys that occur more than once. Reads and shuffles only the key."""
    return (
        count_row_occurrences(df.select(key).dropna(), "_rows")
        .filter("_rows > 1")
        .select(key)
    )
