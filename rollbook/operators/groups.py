"""Per-group operations that avoid full-group windows, which sort each group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollbook.runtime import checkpoint, create_small_df


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on identically named columns using null-safe equality.

    Packing the keys into a struct forces a separate shuffle on both sides, even one that was just
    grouped by them. Adaptive query execution (AQE) needs that shuffle to split skewed partitions.
    """
    join_key = F.struct(*keys)
    keyed_right = right.withColumn("_keys", join_key).drop(*keys)
    return (
        left.withColumn("_keys", join_key).join(keyed_right, "_keys", how).drop("_keys")
    )


def with_group_totals(
    df: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to every row. Null keys form a group. `df` is computed once."""
    checkpointed_df = checkpoint(df)
    totals_df = checkpointed_df.groupBy(*keys).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return join_null_safe(checkpointed_df, totals_df, keys)


def with_share(
    df: DataFrame, keys: Sequence[str], count_col: str, output_col: str
) -> DataFrame:
    """Add each row's share of the total count of its group."""
    totals_df = with_group_totals(df, keys, _total=F.sum(count_col))
    return totals_df.withColumn(output_col, F.try_divide(count_col, "_total")).drop(
        "_total"
    )


def with_share_and_rank(
    df: DataFrame, keys: Sequence[str], count_col: str, share: str, rank: str
) -> DataFrame:
    """Add each row's share of its group's total and its rank by descending count.

    Ties get the same rank. The window only processes a group's distinct counts, and counts that
    sum to n have fewer than sqrt(2n) distinct values.
    """
    checkpointed_df = checkpoint(df)
    group_window = Window.partitionBy(*keys)
    preceding_window = group_window.orderBy(F.desc(count_col)).rowsBetween(
        Window.unboundedPreceding, -1
    )
    ranks_df = (
        checkpointed_df.groupBy(*keys, count_col)
        .agg(F.count("*").alias("_ties"))
        .select(
            *keys,
            count_col,
            F.try_divide(
                count_col, F.sum(F.col(count_col) * F.col("_ties")).over(group_window)
            ).alias(share),
            (F.zeroifnull(F.sum("_ties").over(preceding_window)) + 1)
            .cast("int")
            .alias(rank),
        )
    )
    return join_null_safe(checkpointed_df, ranks_df, [*keys, count_col])


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by the `order_by` columns. Supports streaming DataFrames."""
    value_cols = [name for name in df.columns if name not in keys]
    latest_df = df.groupBy(*keys).agg(
        F.max_by(F.struct(*value_cols), F.struct(*order_by)).alias("_latest")
    )
    return latest_df.select(*keys, "_latest.*").select(df.columns)


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first `limit` rows of each group, with a 1-based `position` column.

    Spark applies the limit to each group before the shuffle, so skewed groups are safe. It does
    so for limits up to `spark.sql.optimizer.windowGroupLimitThreshold`, by default 1,000.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).filter(F.col("position") <= limit)


def sample_per_group(
    df: DataFrame, keys: Sequence[str], size: int, seed: int = 0
) -> DataFrame:
    """Uniformly sample `size` rows from each group of distinct rows, or all if it has fewer.

    Sampling uses a row hash, so it doesn't depend on the order or partitioning of the input.
    """
    row_hash = F.xxhash64(F.lit(seed), *df.columns)
    return top_per_group(df, keys, [row_hash, *df.columns], size).drop("position")


def fill_missing_groups(
    df: DataFrame, keys: Sequence[str], expected: Sequence[tuple], zeroed: Sequence[str]
) -> DataFrame:
    """Return one row per expected combination of string keys, even if the input is empty.

    Combinations missing from `df` get 0 in the `zeroed` columns and null in the others.
    """
    expected_df = create_small_df(
        df.sparkSession, expected, ", ".join(f"{key} string" for key in keys)
    )
    return expected_df.join(df, list(keys), "left").fillna(0, list(zeroed))
