"""Skew-aware joins that stay parallel when one key holds a large share of the rows.

Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a shuffle,
and it measures skew in input bytes. These joins cover the two cases it misses: a side that was just
aggregated by the join key, and a key whose output is far larger than its input. The choice of hot
keys only affects how the work is distributed, never the result.
"""

import math
from collections.abc import Collection, Hashable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.operators.sketches import frequent_values
from rollbook.runtime import (
    materialize,
    get_shuffle_partitions,
    run_concurrently,
    union_all,
)

# Maps each hot key to its number of salt buckets.
SaltCounts = Mapping[Hashable, int]

# Keys below MIN_HOT_SHARE of the rows are left to AQE. Keys with fewer than MIN_HOT_ROWS rows are
# cheap enough for a single task.
MIN_HOT_SHARE = 1 / 1000
MIN_HOT_ROWS = 5000

# Use several splits per partition, because hash partitioning distributes them unevenly.
SPLITS_PER_PARTITION = 8

PAIRS_PER_PIECE = 1_000_000

SALT_COLUMN = "_salt"


def find_hot_keys(df: DataFrame, key: str) -> SaltCounts:
    """Return salt counts for the non-null keys large enough to fill a shuffle partition.

    Scans the column once. Keys below half of MIN_HOT_SHARE are never returned, which bounds the
    size of the result.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    frequent = frequent_values(df.select(key), max(1 / num_partitions, MIN_HOT_SHARE))
    hot_keys = frequent.filter(F.col("approx_count") >= MIN_HOT_ROWS).collect()
    num_splits = SPLITS_PER_PARTITION * num_partitions
    return {
        value: math.ceil(num_splits * count / total)
        for _, value, count, total in hot_keys
    }


def find_skewed_join_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str], pairs_per_piece: int
) -> DataFrame:
    """Return a DataFrame of the join keys that produce too many row pairs for one task.

    Each key's output is split into a `_left_pieces` by `_right_pieces` grid of near-square blocks.
    """
    num_partitions = get_shuffle_partitions(left.sparkSession)
    tagged_keys = union_all(
        df.select(*keys, F.lit(is_left).alias("_is_left")).dropna()
        for df, is_left in ((left, True), (right, False))
    )
    return (
        tagged_keys.groupBy(*keys)
        .agg(
            F.expr("double(count_if(_is_left)) AS _m"),
            F.expr("count_if(NOT _is_left) AS _n"),
        )
        .filter(f"_m * _n > {pairs_per_piece}")
        .withColumn(
            "_all",
            F.expr(
                f"least(_m * _n / {pairs_per_piece}, {SPLITS_PER_PARTITION * num_partitions})"
            ),
        )
        .withColumn(
            "_left_pieces",
            F.expr(f"ceil(least(sqrt(_all * _m / _n), _all, {num_partitions}))"),
        )
        .withColumn(
            "_right_pieces",
            F.expr(f"ceil(least(_all / _left_pieces, {num_partitions}))"),
        )
        .drop("_m", "_n", "_all")
    )


def is_in(key: str, values: Collection) -> Column:
    """Return a null-safe `isin` condition that evaluates to false instead of null."""
    return (
        F.coalesce(F.col(key).isin(list(values)), F.lit(False))
        if values
        else F.lit(False)
    )


def salted_join(
    df: DataFrame, lookup_df: DataFrame, key: str, hot: SaltCounts, how: str = "inner"
) -> DataFrame:
    """Join `df` to a lookup with one row per key, using an inner, left, semi or anti join.

    Rows with a hot key are salted, and the matching lookup row is replicated for each salt. Null
    keys never match, so those rows can go to any partition. The salt depends on the row and its
    input partition but not on row order, so it is deterministic across task retries.
    """
    row_hash = F.hash(F.spark_partition_id(), *df.columns)
    salt = (
        F.when(F.isnull(key), row_hash)
        .when(is_in(key, hot), F.pmod(row_hash, _salt_count(key, hot)))
        .otherwise(0)
    )
    salted = df.withColumn(SALT_COLUMN, salt)
    return salted.join(
        _replicate_per_salt(lookup_df, key, hot), [key, SALT_COLUMN], how
    ).drop(SALT_COLUMN)


def filter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows whose key appears in `keys_df`, a single-column DataFrame of distinct keys.

    The keys are materialized first, so `df` is not shuffled if they are small enough to broadcast.
    """
    (key,) = keys_df.columns
    materialized_keys, hot = run_concurrently(
        df.sparkSession, lambda: materialize(keys_df), lambda: find_hot_keys(df, key)
    )
    return salted_join(
        df.filter(F.isnotnull(key)), materialized_keys, key, hot, "left_semi"
    )


def join_many_to_many(
    left: DataFrame, right: DataFrame, keys: Sequence[str], pair_cost: int = 1
) -> DataFrame:
    """Inner join two DataFrames, spreading each skewed key's output across several tasks.

    Both inputs are read more than once, so they should be materialized. `pair_cost` is the relative
    downstream cost of an output row and lowers the skew threshold by that factor.
    """
    keys = list(keys)
    skewed = find_skewed_join_keys(
        left, right, keys, max(1, PAIRS_PER_PIECE // pair_cost)
    )
    if skewed.isEmpty():
        return left.join(right, keys)
    skewed, num_partitions = materialize(skewed), get_shuffle_partitions(
        left.sparkSession
    )
    left_salt = "_left_piece"
    right_salt = "_right_piece"
    salted_keys = [*keys, left_salt, right_salt]

    def add_salts(df: DataFrame, own_salt: str, other_salt: str) -> DataFrame:
        """Salt the skewed rows and replicate them for each of the other side's salts."""
        return (
            df.join(skewed, keys)
            .repartition(num_partitions)
            .withColumn(own_salt, F.pmod(F.spark_partition_id(), f"{own_salt}s"))
            .withColumn(other_salt, F.expr(f"explode(sequence(0, {other_salt}s - 1))"))
            .drop(f"{own_salt}s", f"{other_salt}s")
            # An explicit partition count stops AQE from coalescing these small partitions.
            .repartition(num_partitions, *salted_keys)
        )

    salted = add_salts(left, left_salt, right_salt).join(
        add_salts(right, right_salt, left_salt), salted_keys
    )
    unsalted = left.join(skewed, keys, "left_anti").join(
        right.join(skewed, keys, "left_anti"), keys
    )
    return unsalted.unionByName(salted.drop(left_salt, right_salt))


def _salt_count(key: str, salt_counts: SaltCounts) -> Column:
    if not salt_counts:
        return F.lit(1)
    counts_by_key = F.map_from_arrays(
        F.lit(list(salt_counts)), F.lit(list(salt_counts.values()))
    )
    return F.when(
        is_in(key, salt_counts), F.element_at(counts_by_key, F.col(key))
    ).otherwise(1)


def _replicate_per_salt(df: DataFrame, key: str, salt_counts: SaltCounts) -> DataFrame:
    return df.withColumn(
        SALT_COLUMN, F.explode(F.sequence(F.lit(0), _salt_count(key, salt_counts) - 1))
    )
