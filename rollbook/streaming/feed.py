"""The file stream source for the change feed, and the base class for jobs that consume it.

No job uses a watermark: changes and duplicates can arrive arbitrarily late, so a watermark would
cause dropped or double-counted records. State is therefore kept small per key and stored on disk.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from rollbook.operators.bags import count_row_occurrences_by_bag, repeat_rows
from rollbook.runtime import (
    SCRATCH_PARQUET_OPTIONS,
    is_local,
    materialize,
    new_scratch_path,
)
from rollbook.sources import files
from rollbook.sources.versioned import UpsertTable, VersionedTable
from rollbook.students.schemas import CHANGES_SCHEMA

# Caps the input size of a micro-batch, so that a backlog is processed in bounded batches.
MAX_BYTES_PER_BATCH = 16 * 2**30

REPLAY_DELIVERIES = 3
DELIVERED_MARKER = "_DELIVERED"

# Applied unless set in the session. Spark's default state store keeps all state on the heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_feed(
    spark: SparkSession, input_path: str, max_bytes: int = MAX_BYTES_PER_BATCH
) -> DataFrame:
    """Read a stream of changes from the Parquet files delivered to a directory."""
    return (
        spark.readStream.schema(CHANGES_SCHEMA)
        .option("maxBytesPerTrigger", max_bytes)
        .parquet(input_path)
    )


class FeedJob(ABC):
    """Base class for change feed jobs, each storing its tables and checkpoints in one folder.

    A job restarted on the same folder resumes from its checkpoints. Writes are idempotent,
    so retrying an interrupted micro-batch neither loses nor duplicates data.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = folder or new_scratch_path(spark, "stream")

    @abstractmethod
    def sinks(self, changes: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the stream writers by checkpoint name. Names must be stable across runs."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the current contents of the job's main output table."""

    def start(self, changes: DataFrame, **trigger) -> list[StreamingQuery]:
        """Start one streaming query per sink. `trigger` is passed to `DataStreamWriter.trigger`."""
        queries = []
        with _default_settings(self.spark):
            for name, sink in self.sinks(changes).items():
                sink = sink.option(
                    "checkpointLocation", f"{self.folder}/progress/{name}"
                )
                queries.append((sink.trigger(**trigger) if trigger else sink).start())
        return queries

    def catch_up(self, changes: DataFrame) -> None:
        """Process all pending input with the `availableNow` trigger, then stop."""
        queries = self.start(changes, availableNow=True)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()

    def replay(
        self, changes: DataFrame, deliveries: int = REPLAY_DELIVERIES
    ) -> DataFrame:
        """Backfill from a stored feed and return the result.

        Changes not yet in the inbox are delivered in equal `logged_at` intervals. The job stops
        after each delivery and resumes for the next, as it would on a schedule, so a replay can be
        rerun after an interruption or after the feed has grown. Raises ValueError if the feed is
        missing a previously delivered row, since the job can't retract it.
        """
        inbox_dir = f"{self.folder}/inbox"
        delivery_dirs = (
            f"{inbox_dir}/{name}" for name in files.list_names(self.spark, inbox_dir)
        )
        committed_dirs = [
            path
            for path in delivery_dirs
            if files.exists(self.spark, f"{path}/{DELIVERED_MARKER}")
        ]
        if committed_dirs:
            changes = _get_undelivered_changes(
                changes, self.spark.read.schema(CHANGES_SCHEMA).parquet(*committed_dirs)
            )
        for delivery_id, df in enumerate(
            _split_by_log_time(changes, deliveries), start=len(committed_dirs)
        ):
            delivery_dir = f"{inbox_dir}/delivery-{delivery_id}"
            df.write.mode("overwrite").options(**SCRATCH_PARQUET_OPTIONS).parquet(
                delivery_dir
            )
            files.touch(self.spark, f"{delivery_dir}/{DELIVERED_MARKER}")
            self.catch_up(read_feed(self.spark, f"{inbox_dir}/*"))
        return self.result()

    def table_path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def versioned_table(self, name: str, schema: StructType | str) -> VersionedTable:
        return VersionedTable(self.spark, self.table_path(name), schema)

    def upsert_table(
        self,
        name: str,
        schema: StructType | str,
        key_columns: Sequence[str],
        order_columns: Sequence[str],
        divided_by: Sequence[str] | None = None,
    ) -> UpsertTable:
        return UpsertTable(
            self.spark,
            self.table_path(name),
            schema,
            key_columns,
            order_columns,
            divided_by,
        )

    def appending(self, df: DataFrame, name: str) -> DataStreamWriter:
        """Return a writer that appends to one of the job's tables with exactly-once semantics."""
        return df.writeStream.format("parquet").option("path", self.table_path(name))

    @staticmethod
    def each_batch(
        df: DataFrame, write_batch: Callable[[int, DataFrame], None]
    ) -> DataStreamWriter:
        """Return a writer that passes each micro-batch's ID and rows to an idempotent function."""
        return df.writeStream.foreachBatch(
            lambda batch_df, batch_id: write_batch(batch_id, batch_df)
        )


def _get_undelivered_changes(changes: DataFrame, delivered: DataFrame) -> DataFrame:
    """Return the feed rows that have not been delivered yet, preserving duplicates."""
    occurrences = count_row_occurrences_by_bag(
        {"in_feed": changes, "in_inbox": delivered}
    )
    count_diffs = occurrences.selectExpr(*changes.columns, "in_feed - in_inbox AS owed")
    mismatches = materialize(count_diffs.filter("owed != 0"))
    if not mismatches.filter("owed < 0").isEmpty():
        raise ValueError(
            "The feed lacks changes that were already delivered; use a new folder"
        )
    return repeat_rows(mismatches, "owed")


def _split_by_log_time(changes: DataFrame, num_intervals: int) -> Iterator[DataFrame]:
    logged_micros = F.unix_micros("logged_at")
    min_micros, max_micros = changes.agg(
        F.zeroifnull(F.min(logged_micros)), F.zeroifnull(F.max(logged_micros))
    ).first()
    interval = (max_micros - min_micros) // num_intervals + 1
    for start in range(min_micros, max_micros + 1, interval):
        bounds = (
            F.timestamp_micros(F.lit(micros))
            for micros in (start, start + interval - 1)
        )
        yield changes.filter(F.col("logged_at").between(*bounds))


@contextmanager
def _default_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs, which queries copy at startup."""
    defaults = dict(STATE_SETTINGS)
    if is_local(spark):
        # Each partition has a state store, and Spark's default of 200 would overload one machine.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
