"""Streaming job that tracks whether quarantined records are repaired by a later complete record."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from rollbook.functions.calendar import (
    MICROS_PER_DAY,
    MICROS_PER_SECOND,
    micros_between,
    utc_date,
)
from rollbook.operators.ordering import NearestNonNull, SkewSafeWindow
from rollbook.operators.skew import find_hot_keys
from rollbook.runtime import cached, union_all
from rollbook.sources.versioned import UpsertTable
from rollbook.streaming.feed import FeedJob
from rollbook.students import cleaning, extracts
from rollbook.students.changes import CHANGE_ORDER, drop_null_uuids, drop_deletes

EVENT_COLUMNS = ["uuid", "day", *CHANGE_ORDER, "complete"]
OUTCOMES_SCHEMA = """uuid bigint, day date, changed_at timestamp, change_id bigint, complete boolean,
              repair struct<changed_at: timestamp, change_id: bigint>, batch bigint"""


class QuarantineRepairs(FeedJob):
    """Matches each incomplete change with the student's next complete one within 24 hours.

    Either may arrive first, and a late-arriving change may be an earlier repair than the stored
    one. All changes are therefore retained in a narrow table, and each micro-batch reprocesses only
    the same and adjacent days for the students it affects. Matching uses a window scan in
    event-time order, which avoids a quadratic self-join of a student's rows.
    """

    @cached_property
    def outcomes(self) -> UpsertTable:
        key_columns = ["day", "uuid", "change_id"]
        return self.upsert_table(
            "outcomes", OUTCOMES_SCHEMA, key_columns, ["batch"], divided_by=["day"]
        )

    def sinks(self, changes: DataFrame) -> dict[str, DataStreamWriter]:
        parsed = cleaning.parse(drop_null_uuids(drop_deletes(changes)))
        events = parsed.withColumn("day", utc_date("changed_at")).select(EVENT_COLUMNS)
        return {"outcomes": self.each_batch(events, self.apply)}

    def apply(self, batch_id: int, events: DataFrame) -> None:
        with cached(events.distinct()) as incoming:
            grouped = union_all(
                [incoming, self._stored_near(incoming, batch_id)]
            ).groupBy(EVENT_COLUMNS)
            aggregations = F.max("repair").alias("stored_repair"), F.max("batch").alias(
                "stored_in"
            )
            with cached(grouped.agg(*aggregations)) as affected_events:
                batch_id_col = F.lit(batch_id).cast("bigint")
                self.outcomes.merge(
                    batch_id,
                    _compute_outcome_updates(affected_events).withColumn(
                        "batch", batch_id_col
                    ),
                )

    def _stored_near(self, incoming: DataFrame, batch_id: int) -> DataFrame:
        """Read the affected students' stored changes for the incoming days and adjacent days.

        The lower bound on `day` lets the scan skip the files and pages of all older days.
        """
        lookup_keys = incoming.selectExpr(
            "uuid", "explode(array(day - 1, day, day + 1)) AS day"
        )
        min_day = lookup_keys.agg(F.min("day")).first()[0]
        existing = self.outcomes.read(before=batch_id, among=lookup_keys.distinct())
        return existing.filter(F.col("day") >= min_day)

    def result(self) -> DataFrame:
        repair_seconds = F.floor(
            micros_between("changed_at", "repair.changed_at") / MICROS_PER_SECOND
        )
        return (
            self.outcomes.read()
            .filter("NOT complete")
            .select(
                "change_id",
                "uuid",
                "changed_at",
                F.col("repair.change_id").alias("repair_change_id"),
                repair_seconds.alias("repair_seconds"),
            )
        )


def _compute_outcome_updates(events: DataFrame) -> DataFrame:
    """Return the changes that are new or now have an earlier repair, each with its `repair`."""
    window = SkewSafeWindow("uuid", CHANGE_ORDER, find_hot_keys(events, "uuid"))
    complete_change = F.when(F.col("complete"), F.struct(*CHANGE_ORDER))
    with_next_complete = window.scan(
        window.cut(events), next=NearestNonNull(complete_change, ahead=True)
    )
    within_one_day = micros_between("changed_at", "next.changed_at") <= MICROS_PER_DAY

    # The stored repair may fall outside the reprocessed days, so only an earlier one replaces it.
    repair = F.least(
        "stored_repair", F.when(~F.col("complete") & within_one_day, F.col("next"))
    )
    outcomes = with_next_complete.withColumn("repair", repair)
    return outcomes.filter("stored_in IS NULL OR NOT repair <=> stored_repair")


def stream_quarantine_repairs(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Report whether, and how soon, a complete record followed each quarantined feed record."""
    return QuarantineRepairs(spark, folder).replay(extracts.changes(spark, data_dir))
