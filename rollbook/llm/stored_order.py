"""Preserve row order between jobs through the file layout, when no column may store it."""

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.llm.columns import column
from rollbook.runtime import get_shuffle_partitions

# Spark part file names contain the partition id and the file's index within that partition.
PART_FILE_PATTERN = r"^part-(\d+)-.*[-.]c(\d+)\."

# A stored position packs the partition id, file index and row index, from high bits to low.
FILE_BITS = 11
ROW_BITS = 31


def arrange_by_position(df: DataFrame, position_column: str) -> DataFrame:
    """Range-partition and sort rows by a zero-based position that has few gaps or ties.

    Unlike a global sort, this does no sampling, so every run writes the same rows to the same files.
    """
    position = column(position_column)
    num_partitions = get_shuffle_partitions(df.sparkSession)
    partition_size = (df.agg(F.max(position)).first()[0] or 0) // num_partitions + 1
    partition_id = F.call_function("div", position, F.lit(partition_size)).cast("int")
    return df.repartitionById(num_partitions, partition_id).sortWithinPartitions(
        position
    )


def stored_position(df: DataFrame) -> Column:
    """Return a sort key that reproduces the order in which Spark wrote the rows to Parquet.

    The key is null for rows that aren't read directly from such a table.
    """
    try:
        metadata = df.metadataColumn("_metadata")
        df.select(metadata["row_index"])
    except AnalysisException:
        return F.lit(None).cast("bigint")
    partition_id, file_index = (
        F.regexp_extract(metadata["file_name"], PART_FILE_PATTERN, group).try_cast(
            "bigint"
        )
        for group in (1, 2)
    )
    return (
        F.shiftleft(F.shiftleft(partition_id, FILE_BITS) + file_index, ROW_BITS)
        + metadata["row_index"]
    )
