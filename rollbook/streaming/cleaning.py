"""Streaming jobs that clean and deduplicate the change feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from rollbook.functions.calendar import MICROS_PER_HOUR, micros_between
from rollbook.streaming.feed import FeedJob
from rollbook.streaming.redelivery import drop_redeliveries
from rollbook.students import cleaning, extracts
from rollbook.students.changes import drop_deletes
from rollbook.students.schemas import (
    CHANGE_HEADER_SCHEMA,
    QUARANTINE_TABLE,
    STUDENT_COLUMNS,
)


class CleanFeed(FeedJob):
    """Casts and appends complete records to `students`, and quarantines incomplete ones."""

    def sinks(self, changes: DataFrame) -> dict[str, DataStreamWriter]:
        parsed = cleaning.parse(drop_deletes(changes))
        columns = ["change_id", "changed_at", *STUDENT_COLUMNS]
        tables = {
            "students": cleaning.cast_columns(
                parsed.filter("complete").select(columns)
            ),
            QUARANTINE_TABLE: parsed.filter("NOT complete").select(columns),
        }
        return {name: self.appending(df, name) for name, df in tables.items()}

    def result(self) -> DataFrame:
        return self.spark.read.parquet(self.table_path("students"))

    def quarantine(self) -> DataFrame:
        return self.spark.read.parquet(self.table_path(QUARANTINE_TABLE))


class DistinctChanges(FeedJob):
    """Appends deduplicated changes, setting `is_late` if logged over an hour after event time."""

    def sinks(self, changes: DataFrame) -> dict[str, DataStreamWriter]:
        is_late = micros_between("changed_at", "logged_at") > MICROS_PER_HOUR
        deduplicated = drop_redeliveries(changes, ["change_id"]).withColumn(
            "is_late", is_late
        )
        return {"changes": self.appending(deduplicated, "changes")}

    def result(self) -> DataFrame:
        return self.spark.read.parquet(self.table_path("changes"))


def stream_clean_students(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Clean the change feed as a stream and return the complete, typed records."""
    return CleanFeed(spark, folder).replay(extracts.changes(spark, data_dir))


def stream_dedup_changes(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Deduplicate the at-least-once change feed and flag late-arriving changes."""
    deduplicated = DistinctChanges(spark, folder).replay(
        extracts.changes(spark, data_dir)
    )
    return deduplicated.select(*CHANGE_HEADER_SCHEMA.names, "uuid", "is_late")
