"""Rebuild student history from the change feed, since overwrite loads don't retain it."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.functions.calendar import utc_date
from rollbook.operators.ordering import NearestNonNull, SkewSafeWindow, RunningTotal
from rollbook.operators.sketches import approx_distinct_over_time
from rollbook.operators.skew import find_hot_keys, salted_join
from rollbook.sources.store import Store, create_scratch_store
from rollbook.students import cleaning, extracts
from rollbook.students.changes import (
    CHANGE_ORDER,
    IS_DELETE,
    with_status,
    drop_null_uuids,
)
from rollbook.students.schemas import CAREER_PATH_COLUMN

# Sentinel day number that sorts before any real date.
MIN_DAY_SENTINEL = -(2**31)


def to_state_events(changes: DataFrame) -> DataFrame:
    """Map each change to its uuid, its ordering columns and the student's resulting `state`."""
    state = F.expr(f"""named_struct(
            'deleted', {IS_DELETE},
            'job_id', if({IS_DELETE}, NULL, job_id),
            '{CAREER_PATH_COLUMN}', if({IS_DELETE}, NULL, {CAREER_PATH_COLUMN}))""")
    return cleaning.cast_columns(drop_null_uuids(changes)).select(
        "uuid", *CHANGE_ORDER, state.alias("state")
    )


def build_history_periods(events: DataFrame, hot_uuids: Collection[int]) -> DataFrame:
    """Build SCD Type 2 history: one row per student and period with the same job and career path.

    `events` must be the deduplicated output of `to_state_events`.
    """
    window = SkewSafeWindow("uuid", CHANGE_ORDER, hot_uuids)
    period_starts = window.scan(
        window.cut(events),
        previous_state=NearestNonNull(F.col("state")),
        later_changes=RunningTotal(F.lit(1), ahead=True),
    ).filter("NOT state <=> previous_state")
    periods = window.scan(
        period_starts,
        earlier_versions=RunningTotal(F.expr("int(NOT state.deleted)")),
        next_start=NearestNonNull(F.struct("changed_at", "later_changes"), ahead=True),
    )
    return periods.filter("NOT state.deleted").selectExpr(
        "uuid",
        "earlier_versions + 1 AS version",
        "state.job_id",
        f"state.{CAREER_PATH_COLUMN}",
        "changed_at AS valid_from",
        "next_start.changed_at AS valid_to",
        "next_start IS NULL AS is_current",
        "later_changes - coalesce(next_start.later_changes, -1) AS change_count",
    )


def student_history(
    spark: SparkSession, data_dir: str, target: Store | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of each student's job and career path."""
    changes = extracts.changes(spark, data_dir)
    history = build_history_periods(
        to_state_events(changes).distinct(), find_hot_keys(changes, "uuid")
    )
    return (target or create_scratch_store(spark)).save("student_history", history)


def find_invalid_changes(students: DataFrame, changes: DataFrame) -> DataFrame:
    """Return changes inconsistent with the extract and earlier changes, with the reason in `fault`.

    A change is invalid if it has no uuid, inserts an existing student, or updates or deletes a
    nonexistent one. Only each student's first change is joined to the extract.
    """
    events = changes.select("uuid", *CHANGE_ORDER, "change_type").distinct()
    window = SkewSafeWindow("uuid", CHANGE_ORDER, find_hot_keys(changes, "uuid"))
    state_after = F.expr(f"struct(change_id, NOT {IS_DELETE} AS student_exists)")
    with_previous = window.scan(
        window.cut(drop_null_uuids(events)), previous=NearestNonNull(state_after)
    )
    with_join_key = with_previous.withColumn(
        "newcomer", F.expr("if(previous IS NULL, uuid, NULL)")
    )
    extract_uuids = students.selectExpr(
        "uuid AS newcomer", "true AS in_extract"
    ).distinct()
    return (
        salted_join(with_join_key, extract_uuids, "newcomer", {}, "left")
        .unionByName(events.filter("uuid IS NULL"), allowMissingColumns=True)
        .withColumn(
            "existed", F.expr("coalesce(previous.student_exists, in_extract, false)")
        )
        .selectExpr(
            "change_id",
            "uuid",
            "changed_at",
            """CASE WHEN uuid IS NULL THEN 'no_uuid'
                    WHEN existed AND change_type = 'insert' THEN 'insert_of_existing'
                    WHEN NOT existed AND change_type IN ('update', 'delete')
                        THEN change_type || '_of_absent' END AS fault""",
            "previous.change_id AS previous_change_id",
        )
        .filter("fault IS NOT NULL")
    )


def audit_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find changes that indicate missing or out-of-order records, which a merge wouldn't detect."""
    students = extracts.current(spark, data_dir).students()
    return find_invalid_changes(students, extracts.changes(spark, data_dir))


def enrolment_by_day(students: DataFrame, changes: DataFrame) -> DataFrame:
    """Count the students on each career path at the end of every day that has changes.

    To avoid a row per student per day, each enrolment period emits a +1 and a -1 delta, and their
    running sum gives the counts. Each window partition and the collected list hold at most one
    entry per calendar day.
    """
    day = F.unix_date(utc_date("changed_at")).alias("day")
    initial_paths = students.groupBy("uuid", F.lit(MIN_DAY_SENTINEL).alias("day")).agg(
        F.min(CAREER_PATH_COLUMN).alias(CAREER_PATH_COLUMN)
    )
    path_if_clean = F.expr(f"CASE WHEN status = 'clean' THEN {CAREER_PATH_COLUMN} END")
    end_of_day_paths = (
        cleaning.cast_columns(with_status(drop_null_uuids(changes)))
        .groupBy("uuid", day)
        .agg(F.max_by(path_if_clean, F.struct(*CHANGE_ORDER)).alias(CAREER_PATH_COLUMN))
    )

    periods = initial_paths.unionByName(end_of_day_paths).withColumn(
        "left_on", F.lead("day").over(Window.partitionBy("uuid").orderBy("day"))
    )
    deltas = (
        periods.selectExpr(
            CAREER_PATH_COLUMN, "stack(2, day, 1, left_on, -1) AS (day, step)"
        )
        .dropna()
        .groupBy(CAREER_PATH_COLUMN, "day")
        .agg(F.sum("step").alias("step"))
    )

    path_window = Window.partitionBy(CAREER_PATH_COLUMN).orderBy("day")
    report_days = changes.select(day).distinct().agg(F.collect_list("day")).scalar()
    days_in_range = (
        "filter(report_days, d -> d >= day AND (until IS NULL OR d < until))"
    )
    return (
        deltas.withColumns(
            {
                "student_count": F.sum("step").over(path_window),
                "until": F.lead("day").over(path_window),
            }
        )
        .filter("student_count > 0")
        .withColumn("report_days", report_days)
        .selectExpr(
            f"explode({days_in_range}) AS report_day",
            CAREER_PATH_COLUMN,
            "student_count",
        )
        .selectExpr(
            "date_from_unix_date(report_day) AS report_date",
            CAREER_PATH_COLUMN,
            "student_count",
        )
    )


def daily_path_enrolment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return end-of-day enrolment per career path for each day with changes since the extract."""
    students = cleaning.clean(extracts.current(spark, data_dir).students())
    return enrolment_by_day(students, extracts.changes(spark, data_dir))


def approx_changed_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and cumulative changed-student counts to size incremental loads."""
    changes = drop_null_uuids(extracts.changes(spark, data_dir))
    dated_changes = changes.select(utc_date("changed_at").alias("change_date"), "uuid")
    return approx_distinct_over_time(dated_changes, "change_date", "uuid")
