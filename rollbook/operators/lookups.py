"""Joins to lookup tables that may contain duplicate or null keys.

No join hints are used. Spark broadcasts a lookup whose files are under the broadcast threshold
and shuffles a larger one. In that case adaptive query execution (AQE) handles skewed keys, because
casting the lookup key after deduplication forces a separate shuffle for the join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deduplicate_lookup(lookup_df: DataFrame, lookup_key: str) -> DataFrame:
    """Keep the first row per non-null key, ordered by the other columns ascending, nulls last."""
    value_cols = [name for name in lookup_df.columns if name != lookup_key]
    sort_key = F.struct(
        *(expr for name in value_cols for expr in (F.isnull(name), F.col(name)))
    )
    return (
        lookup_df.filter(F.isnotnull(lookup_key))
        .groupBy(lookup_key)
        .agg(F.min_by(F.struct(*value_cols), sort_key).alias("_first"))
        .select(lookup_key, "_first.*")
    )


def join_lookup(
    df: DataFrame, join_key: str, lookup_df: DataFrame, lookup_key: str
) -> DataFrame:
    """Left join the deduplicated lookup, preserving the row count. Unmatched rows get nulls."""
    deduped_df = _cast_lookup_key(
        df, join_key, deduplicate_lookup(lookup_df, lookup_key), lookup_key
    )
    return df.join(deduped_df, F.col(join_key) == F.col("_id"), "left").drop("_id")


def flag_lookup_matches(
    df: DataFrame, join_key: str, lookup_df: DataFrame, lookup_key: str, flag_col: str
) -> DataFrame:
    """Flag whether each row's join key exists in the lookup, using null-safe equality."""
    keys_df = _cast_lookup_key(
        df, join_key, lookup_df.select(lookup_key).distinct(), lookup_key
    )
    join_condition = F.col(join_key).eqNullSafe(F.col("_id"))
    joined_df = df.join(
        keys_df.withColumn(flag_col, F.lit(True)), join_condition, "left"
    )
    return joined_df.drop("_id").withColumn(flag_col, F.isnotnull(flag_col))


def _cast_lookup_key(
    df: DataFrame, join_key: str, lookup_df: DataFrame, lookup_key: str
) -> DataFrame:
    """Cast the lookup key to the join key's type as `_id`, dropping rows where the cast fails."""
    cast_key = F.col(lookup_key).try_cast(df.schema[join_key].dataType)
    keyed_df = lookup_df.withColumn("_id", cast_key)
    return keyed_df.filter(F.isnotnull("_id") | F.isnull(lookup_key)).drop(lookup_key)
