"""Streaming deduplication with no limit on how far apart duplicates arrive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def drop_redeliveries(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Deduplicate a stream by key. Supports 'append' output mode and stores only keys as state.

    A streaming `dropDuplicates` shuffles all duplicates of a record to one task, and duplicates
    from a producer stuck in a loop can make up a third of the feed. To avoid this skew, the first
    stage deduplicates within each input partition, so the second sees only a few rows per key.
    """
    partially_deduplicated = df.withColumn(
        "_origin", F.spark_partition_id()
    ).dropDuplicates([*key_columns, "_origin"])
    return partially_deduplicated.drop("_origin").dropDuplicates(list(key_columns))
