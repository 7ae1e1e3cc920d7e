"""Crash-safe appends to multiple tables, without data loss or duplicates.

Rows are staged first, and a journal in the target records the staging location and each table's
expected row count. The next writer replays any pending journal entries before appending.
Concurrent writers are not supported.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, Row
from pyspark.sql.types import StructType

from rollbook.operators.bags import bag_difference
from rollbook.runtime import (
    SCRATCH_PARQUET_OPTIONS,
    map_concurrently,
    materialize,
    new_scratch_path,
    create_small_df,
)
from rollbook.sources import files
from rollbook.sources.store import ParquetStore, Store

JOURNAL_TABLE = "unfinished_append"
JOURNAL_SCHEMA = (
    "table_name string, staged_in string, rows_before bigint, rows_after bigint"
)


def append_with_journal(
    target: Store, build_tables: Callable[[], Mapping[str, DataFrame]]
) -> None:
    """Finish any pending append, then append the tables returned by `build_tables`.

    `build_tables` is called after recovery, so it can compute new rows against a consistent target.
    Missing tables are created.
    """
    spark = target.spark
    finish_pending_append(target)
    tables = build_tables()
    if not tables:
        return
    staging = ParquetStore(
        spark, new_scratch_path(spark, "append"), SCRATCH_PARQUET_OPTIONS
    )

    def stage_table(name: str) -> tuple:
        initial_count = target.read_or_empty(name, tables[name].schema).count()
        return (
            name,
            staging.location,
            initial_count,
            initial_count + staging.save(name, tables[name]).count(),
        )

    entries = map_concurrently(spark, stage_table, tables)
    target.overwrite(
        JOURNAL_TABLE, create_small_df(spark, entries, JOURNAL_SCHEMA), writers=1
    )
    finish_pending_append(target)
    fs, staging_path = files.resolve_hadoop_path(spark, staging.location)
    fs.delete(staging_path, True)


def finish_pending_append(target: Store) -> None:
    """Append any staged rows still missing from each journaled table, then clear the journal."""
    spark = target.spark

    def replay_entry(entry: Row) -> None:
        name, staging_path, initial_count, expected_count = entry
        pending_df = ParquetStore(spark, staging_path).read(name)
        existing_df = target.read_or_empty(name, pending_df.schema)
        current_count = existing_df.count()
        if current_count == expected_count > 0:
            return
        if current_count != initial_count:
            pending_df = materialize(bag_difference(pending_df, existing_df))
            if current_count + pending_df.count() != expected_count:
                raise RuntimeError(
                    f"Can't tell which rows of {staging_path} the table {name} still lacks. "
                    f"Mend the table, and then empty the table {JOURNAL_TABLE}."
                )
        target.append(name, pending_df)

    if entries := target.read_or_empty(
        JOURNAL_TABLE, StructType.fromDDL(JOURNAL_SCHEMA)
    ).collect():
        map_concurrently(spark, replay_entry, entries)
        target.overwrite(JOURNAL_TABLE, create_small_df(spark, [], JOURNAL_SCHEMA))
