"""Streaming jobs that maintain each student's latest state and the counts derived from it."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StringType, StructField, StructType

from rollbook.runtime import cached, run_concurrently
from rollbook.sources.versioned import UpsertTable, VersionedTable
from rollbook.streaming.feed import FeedJob
from rollbook.students import cleaning, extracts
from rollbook.students.changes import CHANGE_ORDER, get_latest_changes, with_status
from rollbook.students.schemas import (
    CHANGES_SCHEMA,
    CLEAN_STUDENTS_SCHEMA,
    CAREER_PATH_COLUMN,
    STUDENT_ATTRIBUTES,
)

LATEST_STUDENTS_SCHEMA = StructType(
    [
        *(CHANGES_SCHEMA[name] for name in ("uuid", "change_id", "changed_at")),
        StructField("status", StringType()),
        *(CLEAN_STUDENTS_SCHEMA[name] for name in STUDENT_ATTRIBUTES),
    ]
)


class LatestStudents(FeedJob):
    """Upserts each micro-batch into a table holding the latest change per student.

    Deleted and quarantined students keep a tombstone row with null attributes, so a stale update
    that arrives late can't restore them.
    """

    @cached_property
    def students(self) -> UpsertTable:
        return self.upsert_table(
            "students", LATEST_STUDENTS_SCHEMA, ["uuid"], CHANGE_ORDER
        )

    def sinks(self, changes: DataFrame) -> dict[str, DataStreamWriter]:
        return {"students": self.each_batch(changes, self.apply)}

    def apply(self, batch_id: int, changes: DataFrame) -> None:
        latest = cleaning.cast_columns(with_status(get_latest_changes(changes)))
        is_clean = F.col("status") == "clean"
        attributes = {
            name: F.when(is_clean, F.col(name)) for name in STUDENT_ATTRIBUTES
        }
        self.students.merge(batch_id, latest.withColumns(attributes))

    def result(self) -> DataFrame:
        return self.students.read()


class StudentsPerPath(FeedJob):
    """Maintains the number of students with complete records on each career path.

    Counts are updated incrementally: each micro-batch subtracts its students' previous path
    assignments and adds their new ones. Other students are not recounted.
    """

    @cached_property
    def places(self) -> UpsertTable:
        schema = f"uuid bigint, changed_at timestamp, change_id bigint, counted boolean, {CAREER_PATH_COLUMN} int"
        return self.upsert_table("places", schema, ["uuid"], CHANGE_ORDER)

    @cached_property
    def counts(self) -> VersionedTable:
        return self.versioned_table(
            "counts", f"{CAREER_PATH_COLUMN} int, student_count bigint"
        )

    def sinks(self, changes: DataFrame) -> dict[str, DataStreamWriter]:
        assignments = cleaning.cast_columns(with_status(changes)).selectExpr(
            "uuid", *CHANGE_ORDER, "status = 'clean' AS counted", CAREER_PATH_COLUMN
        )
        return {"counts": self.each_batch(assignments, self.apply)}

    def apply(self, batch_id: int, assignments: DataFrame) -> None:
        """Update both tables from their pre-batch snapshots, so retries are idempotent."""
        with cached(get_latest_changes(assignments)) as incoming:
            run_concurrently(
                self.spark,
                lambda: self.counts.replace(
                    batch_id, self._counts_after(batch_id, incoming)
                ),
                lambda: self.places.merge(batch_id, incoming),
            )

    def _counts_after(self, batch_id: int, incoming: DataFrame) -> DataFrame:
        existing = self.places.read(before=batch_id, among=incoming.select("uuid"))
        updates = incoming.join(
            existing.select("uuid", F.struct("*").alias("old")), "uuid", "left"
        ).filter(
            "old IS NULL OR (changed_at, change_id) > (old.changed_at, old.change_id)"
        )
        deltas = updates.selectExpr(
            f"stack(2, {CAREER_PATH_COLUMN}, int(counted), old.{CAREER_PATH_COLUMN}, -int(old.counted))"
        )
        return (
            self.counts.read(before=batch_id)
            .union(deltas)
            .groupBy(CAREER_PATH_COLUMN)
            .agg(F.sum("student_count").alias("student_count"))
            .filter("student_count > 0")
        )

    def result(self) -> DataFrame:
        return self.counts.read()


def stream_upsert_students(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Upsert each student's latest state, handling late arrivals, duplicates and deletes."""
    return LatestStudents(spark, folder).replay(extracts.changes(spark, data_dir))


def stream_students_per_path(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Count students with complete records per career path as they join, switch and leave."""
    return StudentsPerPath(spark, folder).replay(extracts.changes(spark, data_dir))
