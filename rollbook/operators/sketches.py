"""Single-pass approximate aggregations using mergeable sketches. Only the sketches are shuffled."""

import math

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from rollbook.functions.quoting import quote_identifier

# 2^14 registers give distinct counts a standard error of 0.8 percent.
HLL_PRECISION = 14

# Sketches are merged in this many groups first, so no task receives one per input partition.
MERGE_GROUPS = 256

# A frequent-items sketch tracking k items has a count error below this factor times row count / k.
FREQUENT_ITEMS_ERROR = 3.5


def _group_by_merge_group(df: DataFrame, *keys: str) -> GroupedData:
    return df.withColumn("_group", F.spark_partition_id() % MERGE_GROUPS).groupBy(
        "_group", *keys
    )


def _distinct_sketch(name: str) -> Column:
    """Build a HyperLogLog sketch of a column.

    Values are hashed first because the sketch supports few types and would ignore ''.
    """
    column = quote_identifier(name)
    hash_sql = f"if({column} IS NULL, NULL, xxhash64({column}))"
    return F.expr(f"hll_sketch_agg({hash_sql}, {HLL_PRECISION})")


def approx_distinct_counts(df: DataFrame) -> DataFrame:
    """Return the exact non-null count and approximate distinct count of each column."""

    def summarize_column(name: str) -> Column:
        aggregates = F.count(name).alias("values"), _distinct_sketch(name).alias(
            "sketch"
        )
        return F.struct(*aggregates).alias(name)

    return (
        _group_by_merge_group(df)
        .agg(*map(summarize_column, df.columns))
        .unpivot([], df.columns, "column_name", "part")
        .groupBy("column_name")
        .agg(
            F.sum("part.values").alias("non_null_count"),
            F.hll_sketch_estimate(F.hll_union_agg("part.sketch")).alias(
                "approx_distinct"
            ),
        )
    )


def approx_distinct_over_time(
    df: DataFrame, date_col: str, value_col: str
) -> DataFrame:
    """Return approximate daily, rolling 7-day and cumulative distinct counts for each date.

    The longer periods merge the daily sketches. The windows process one row per calendar day.
    """
    daily_df = (
        _group_by_merge_group(df, date_col)
        .agg(_distinct_sketch(value_col).alias("sketch"))
        .groupBy(date_col)
        .agg(F.hll_union_agg("sketch").alias("sketch"))
    )
    date_window = Window.orderBy(F.unix_date(date_col))

    def estimate_distinct_since(day_offset: int) -> Column:
        merged_sketch = F.hll_union_agg("sketch").over(
            date_window.rangeBetween(day_offset, 0)
        )
        return F.hll_sketch_estimate(merged_sketch)

    return daily_df.select(
        date_col,
        F.hll_sketch_estimate("sketch").alias("approx_day"),
        estimate_distinct_since(-6).alias("approx_week"),
        estimate_distinct_since(Window.unboundedPreceding).alias("approx_to_date"),
    )


def frequent_values(df: DataFrame, min_share: float) -> DataFrame:
    """Return (column_name, frequent_value, approx_count, total_rows) for columns of the same type.

    Every non-null value that occurs in more than `min_share` of the rows is included. Counts are
    off by at most a quarter of that threshold, so values below half of it are never included.
    """
    # Each merge group omits values with counts within twice the sketch error or outside its top k.
    max_tracked = math.ceil(8 * FREQUENT_ITEMS_ERROR / min_share)
    top_k = math.ceil(8 / min_share)

    def build_top_k(name: str) -> Column:
        return F.expr(
            f"approx_top_k({quote_identifier(name)}, {top_k}, {max_tracked})"
        ).alias(name)

    top_k_df = _group_by_merge_group(df).agg(
        F.count("*").alias("_rows"), *map(build_top_k, df.columns)
    )
    # The window processes one row per merge group.
    return (
        top_k_df.unpivot("_rows", df.columns, "column_name", "top_list")
        .withColumn(
            "total_rows", F.sum("_rows").over(Window.partitionBy("column_name"))
        )
        .selectExpr(
            "column_name", "total_rows", "inline(top_list) AS (frequent_value, part)"
        )
        .groupBy("column_name", "frequent_value")
        .agg(
            F.sum("part").alias("approx_count"), F.max("total_rows").alias("total_rows")
        )
        .filter(
            f"frequent_value IS NOT NULL AND approx_count > {0.75 * min_share}D * total_rows"
        )
    )
