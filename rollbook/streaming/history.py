"""Streaming job that maintains each student's job and career path history (SCD Type 2)."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from rollbook.operators.skew import find_hot_keys
from rollbook.plans.history import build_history_periods, to_state_events
from rollbook.runtime import cached, run_concurrently
from rollbook.sources.versioned import UpsertTable
from rollbook.streaming.feed import FeedJob
from rollbook.students import extracts
from rollbook.students.schemas import CAREER_PATH_COLUMN

STATES_SCHEMA = f"""uuid bigint, changed_at timestamp, change_id bigint,
             state struct<deleted: boolean, job_id: int, {CAREER_PATH_COLUMN}: int>"""

# A version removed by late-arriving changes keeps a tombstone row with a null period.
VERSIONS_SCHEMA = f"""uuid bigint, version bigint, batch bigint, period struct<
                   job_id: int, {CAREER_PATH_COLUMN}: int, valid_from: timestamp, valid_to: timestamp,
                   is_current: boolean, change_count: bigint>"""


class StudentHistory(FeedJob):
    """Maintains one version per student and period with the same job and career path.

    A late-arriving change may split, merge, shift or renumber any of that student's periods. Every
    change is therefore retained in a narrow table, and each micro-batch recomputes the history of
    the students it affects. Only versions that differ from the stored ones are written.
    """

    @cached_property
    def changes(self) -> UpsertTable:
        return self.upsert_table(
            "changes", STATES_SCHEMA, ["uuid", "change_id"], ["changed_at"], ["uuid"]
        )

    @cached_property
    def versions(self) -> UpsertTable:
        return self.upsert_table(
            "versions", VERSIONS_SCHEMA, ["uuid", "version"], ["batch"], ["uuid"]
        )

    def sinks(self, changes: DataFrame) -> dict[str, DataStreamWriter]:
        return {"versions": self.each_batch(to_state_events(changes), self.apply)}

    def apply(self, batch_id: int, events: DataFrame) -> None:
        """Update both tables from their pre-batch snapshots, so retries are idempotent."""
        with cached(events.distinct()) as incoming:
            student_ids = incoming.select("uuid").distinct()
            existing = self.changes.read(before=batch_id, among=student_ids)
            with cached(incoming.unionByName(existing).distinct()) as all_events:
                run_concurrently(
                    self.spark,
                    lambda: self.changes.merge(batch_id, incoming),
                    lambda: self.versions.merge(
                        batch_id, self._revisions(batch_id, student_ids, all_events)
                    ),
                )

    def _revisions(
        self, batch_id: int, student_ids: DataFrame, events: DataFrame
    ) -> DataFrame:
        join_keys = self.versions.key
        recomputed = build_history_periods(events, find_hot_keys(events, "uuid"))
        recomputed = recomputed.select(
            *join_keys, F.struct(*recomputed.drop(*join_keys).columns).alias("period")
        )
        existing = self.versions.read(before=batch_id, among=student_ids)
        return (
            recomputed.join(
                existing.selectExpr(*join_keys, "period AS stored"), join_keys, "full"
            )
            .filter("NOT period <=> stored")
            .withColumn("batch", F.lit(batch_id).cast("bigint"))
        )

    def result(self) -> DataFrame:
        versions = self.versions.read().filter("period IS NOT NULL")
        return versions.select("uuid", "version", "period.*")


def stream_student_history(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Maintain each student's version history, revising past periods when changes arrive late."""
    return StudentHistory(spark, folder).replay(extracts.changes(spark, data_dir))
