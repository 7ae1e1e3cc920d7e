"""Incremental loads: append new students and merge the change feed."""

from collections.abc import Callable, Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rollbook.operators.skew import find_hot_keys, salted_join
from rollbook.runtime import materialize, new_scratch_path
from rollbook.sources.appending import append_with_journal
from rollbook.sources.store import Store, create_scratch_store
from rollbook.sources.versioned import VersionedTable
from rollbook.students import cleaning, extracts
from rollbook.students.changes import get_latest_changes, with_status
from rollbook.students.extracts import CURRENT_LOAD_TIME, PRIOR_LOAD_TIME
from rollbook.students.publishing import read_table, build_student_tables
from rollbook.students.schemas import (
    CHANGES_SCHEMA,
    CLEAN_STUDENTS_SCHEMA,
    PARSED_STUDENTS_SCHEMA,
    QUARANTINE_TABLE,
    STUDENT_COLUMNS,
    TARGET_SCHEMAS,
)


def append_students(raw: DataFrame, target: Store, loaded_at: datetime) -> None:
    """Append clean rows for uuids not yet in the target to its four student tables.

    Existing rows are never rewritten, and only new students are parsed. An interrupted append is
    completed by the next one, even if it stopped mid-table. Recovery does not rely on load times.
    """

    def build_tables_to_append() -> dict[str, DataFrame]:
        return build_student_tables(
            materialize(cleaning.clean(_filter_new_students(target, raw))), loaded_at
        )

    append_with_journal(target, build_tables_to_append)


def append_clean_students(
    students: DataFrame, target: Store, loaded_at: datetime
) -> None:
    """Append already cleaned rows with the same semantics as `append_students`."""
    append_with_journal(
        target,
        lambda: build_student_tables(
            materialize(_filter_new_students(target, students)), loaded_at
        ),
    )


def bootstrap_if_empty(
    target: Store, build_tables: Callable[[], Mapping[str, DataFrame]]
) -> None:
    """Run the initial load if the target is empty, or resume an interrupted initial load."""

    def build_tables_to_append() -> Mapping[str, DataFrame]:
        return (
            build_tables()
            if all(
                _read_target_table(target, name).isEmpty() for name in TARGET_SCHEMAS
            )
            else {}
        )

    append_with_journal(target, build_tables_to_append)


def _read_target_table(target: Store, name: str) -> DataFrame:
    return target.read_or_empty(name, TARGET_SCHEMAS[name])


def _filter_new_students(target: Store, students: DataFrame) -> DataFrame:
    existing_uuids = (
        _read_target_table(target, "student_information").select("uuid").distinct()
    )
    return salted_join(
        students, existing_uuids, "uuid", find_hot_keys(students, "uuid"), "left_anti"
    )


def append_new_students(
    spark: SparkSession,
    data_dir: str,
    target: Store | None = None,
    loaded_at: datetime = CURRENT_LOAD_TIME,
) -> DataFrame:
    """Append new students from the current extract and return the `student_information` table.

    An empty target is bootstrapped from the prior extract.
    """
    target = target or create_scratch_store(spark)

    def build_prior_tables() -> dict[str, DataFrame]:
        prior_students = cleaning.clean(extracts.prior(spark, data_dir).students())
        return build_student_tables(materialize(prior_students), PRIOR_LOAD_TIME)

    bootstrap_if_empty(target, build_prior_tables)
    append_students(extracts.current(spark, data_dir).students(), target, loaded_at)
    return read_table(target, "student_information")


class MergedStudentStore:
    """A directory of versioned tables holding clean students merged with the change feed.

    `students` tags each merged row with its change_id. `quarantine` holds the latest changes
    that were incomplete. An interrupted merge leaves `students` unchanged.
    """

    def __init__(self, spark: SparkSession, folder: str):
        def open_table(name: str, base_schema: StructType) -> VersionedTable:
            schema = StructType([*base_schema, CHANGES_SCHEMA["change_id"]])
            return VersionedTable(spark, f"{folder}/{name}", schema)

        self.students = open_table("students", CLEAN_STUDENTS_SCHEMA)
        self.quarantine = open_table(QUARANTINE_TABLE, PARSED_STUDENTS_SCHEMA)

    def start_from(self, raw: DataFrame) -> None:
        """Overwrite `students` with the clean rows of a full extract."""
        snapshot = cleaning.clean(raw).withColumn(
            "change_id", F.lit(None).cast("bigint")
        )
        self.students.replace(self.students.next_version(), snapshot)

    def merge(self, changes: DataFrame) -> None:
        """Apply each student's latest change, replacing or deleting all of that student's rows.

        `changes` is the full change feed since the extract, so the merge is idempotent.
        """
        columns = [*STUDENT_COLUMNS, "change_id"]
        latest_changes = materialize(
            with_status(get_latest_changes(changes)).select(*columns, "status")
        )
        incomplete = latest_changes.filter("status = 'quarantined'")
        self.quarantine.replace(self.quarantine.next_version(), incomplete)

        existing = self.students.read()
        hot_keys = find_hot_keys(existing, "uuid")
        unchanged = salted_join(
            existing, latest_changes.select("uuid"), "uuid", hot_keys, "left_anti"
        )
        upserts = cleaning.cast_columns(
            latest_changes.filter("status = 'clean'").select(columns)
        )
        self.students.replace(
            self.students.next_version(), unchanged.unionByName(upserts)
        )


def merge_student_changes(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Merge the change feed's inserts, updates and deletes, and return the updated students.

    An empty store is bootstrapped from the current extract.
    """
    store = MergedStudentStore(spark, folder or new_scratch_path(spark, "merged"))
    if store.students.next_version() == 0:
        store.start_from(extracts.current(spark, data_dir).students())
    store.merge(extracts.changes(spark, data_dir))
    return store.students.read()
