"""Data quality monitoring for the change feed.

Each job reduces a record to a few flags or to its violations before deduplicating, so neither
the shuffle nor the state store holds student data.
"""

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from rollbook.functions.calendar import utc_date, utc_hour
from rollbook.runtime import materialize
from rollbook.sources.versioned import VersionedTable
from rollbook.streaming.feed import FeedJob
from rollbook.streaming.redelivery import drop_redeliveries
from rollbook.students import cleaning, extracts
from rollbook.students.changes import drop_deletes
from rollbook.students.extracts import Extract
from rollbook.students.rules import with_foreign_key_flags, with_validation_results
from rollbook.students.schemas import (
    COURSE_COUNT_COLUMN,
    HOURS_COLUMN,
    CAREER_PATH_COLUMN,
)

# Count metrics, defined as SQL predicates on parsed (hourly) or validated (daily) changes.
HOURLY_COUNTS = {
    "change_count": "true",
    "incomplete_count": "NOT complete",
    "missing_email": "email_address IS NULL",
    "missing_address": "mailing_address IS NULL",
    "missing_job": "job_id IS NULL",
    "missing_courses": f"{COURSE_COUNT_COLUMN} IS NULL",
    "missing_path": f"{CAREER_PATH_COLUMN} IS NULL",
    "missing_hours": f"{HOURS_COLUMN} IS NULL",
}
DAILY_COUNTS = {
    "quarantined_count": "NOT complete",
    "clean_count": "complete",
    "error_count": "complete AND NOT accepted",
    "warning_count": "complete AND warned",
}


def _flag_changes(
    changes: DataFrame, period: Column, conditions: dict[str, str]
) -> DataFrame:
    """Return one row per distinct change, with its period and a 0/1 flag for each condition."""
    flags = (
        F.expr(f"int({condition}) AS {name}") for name, condition in conditions.items()
    )
    flagged = changes.select("change_id", period, *flags)
    return drop_redeliveries(flagged, ["change_id"]).drop("change_id")


def _merge_counts(counts: DataFrame, flags: DataFrame) -> DataFrame:
    """Add a micro-batch's flags to the running counts per period."""
    period_column, *metric_columns = flags.columns
    combined = counts.select(flags.columns).union(flags)
    return combined.groupBy(period_column).agg(
        *(F.sum(name).alias(name) for name in metric_columns)
    )


class MissingByHour(FeedJob):
    """Maintains missing-value counts per hour of event time."""

    @cached_property
    def counts(self) -> VersionedTable:
        counts_ddl = ", ".join(f"{name} bigint" for name in HOURLY_COUNTS)
        return self.versioned_table("counts", f"hour_start timestamp, {counts_ddl}")

    def sinks(self, changes: DataFrame) -> dict[str, DataStreamWriter]:
        parsed = cleaning.parse(drop_deletes(changes))
        flags = _flag_changes(
            parsed, utc_hour("changed_at").alias("hour_start"), HOURLY_COUNTS
        )
        return {"counts": self.each_batch(flags, self.apply)}

    def apply(self, batch_id: int, flags: DataFrame) -> None:
        self.counts.replace(
            batch_id, _merge_counts(self.counts.read(before=batch_id), flags)
        )

    def result(self) -> DataFrame:
        return self.counts.read()


class LookupJob(FeedJob):
    """Base class for jobs that validate the feed against an extract's course and job lookups.

    The lookups are snapshotted when the job is created. Materializing them gives Spark a size
    estimate even for database tables, so small ones are broadcast.
    """

    def __init__(
        self, spark: SparkSession, lookups: Extract, folder: str | None = None
    ):
        super().__init__(spark, folder)
        self.courses = materialize(lookups.courses())
        self.jobs = materialize(lookups.jobs())


class DailyGate(LookupJob):
    """Maintains the quality gate result per log date, so that failing days can be blocked."""

    @cached_property
    def verdicts(self) -> VersionedTable:
        counts_ddl = ", ".join(f"{name} bigint" for name in DAILY_COUNTS)
        return self.versioned_table(
            "verdicts", f"log_date date, {counts_ddl}, passed boolean"
        )

    def sinks(self, changes: DataFrame) -> dict[str, DataStreamWriter]:
        students = cleaning.cast_columns(cleaning.parse(drop_deletes(changes)))
        validated = with_validation_results(students, self.courses, self.jobs)
        flags = _flag_changes(
            validated, utc_date("logged_at").alias("log_date"), DAILY_COUNTS
        )
        return {"verdicts": self.each_batch(flags, self.apply)}

    def apply(self, batch_id: int, flags: DataFrame) -> None:
        counts = _merge_counts(self.verdicts.read(before=batch_id), flags)
        passed = F.expr("clean_count > 0 AND error_count = 0")
        self.verdicts.replace(batch_id, counts.withColumn("passed", passed))

    def result(self) -> DataFrame:
        return self.verdicts.read()


class OrphanAlerts(LookupJob):
    """Appends an alert for each orphaned job or career path ID in a complete record.

    Only alerts are deduplicated, so state grows with the number of violations, not the feed size.
    """

    def sinks(self, changes: DataFrame) -> dict[str, DataStreamWriter]:
        complete = cleaning.parse(drop_deletes(changes)).filter("complete")
        students = cleaning.cast_columns(
            complete.withColumn("raw", F.struct("job_id", CAREER_PATH_COLUMN))
        )
        alerts = (
            with_foreign_key_flags(students, self.courses, self.jobs)
            .selectExpr(
                "*",
                f"""stack(2, 'job_id', raw.job_id, job_id, job_known,
                             '{CAREER_PATH_COLUMN}', raw.{CAREER_PATH_COLUMN}, {CAREER_PATH_COLUMN}, path_known)
                    AS (column_name, raw_value, orphan_id, known)""",
            )
            .filter("NOT known")
            .select(
                "change_id",
                "column_name",
                "uuid",
                "changed_at",
                "raw_value",
                "orphan_id",
            )
        )
        deduplicated = drop_redeliveries(alerts, ["change_id", "column_name"])
        return {"alerts": self.appending(deduplicated, "alerts")}

    def result(self) -> DataFrame:
        return self.spark.read.parquet(self.table_path("alerts"))


def stream_missing_by_hour(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Monitor the feed's missing values per hour of event time, however late a change arrives."""
    return MissingByHour(spark, folder).replay(extracts.changes(spark, data_dir))


def stream_daily_gate(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Run the quality gate's student checks on the feed and report pass or fail per log date."""
    job = DailyGate(spark, extracts.current(spark, data_dir), folder)
    return job.replay(extracts.changes(spark, data_dir))


def stream_orphan_keys(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Emit an alert for each unknown job or career path ID in the feed's complete records."""
    job = OrphanAlerts(spark, extracts.current(spark, data_dir), folder)
    return job.replay(extracts.changes(spark, data_dir))
