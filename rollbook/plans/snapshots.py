"""Change detection between the prior and current extract snapshots."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.text import concat_matching_labels
from rollbook.operators.bags import bag_difference, count_row_occurrences
from rollbook.operators.groups import with_share
from rollbook.operators.profiling import compute_drift
from rollbook.operators.skew import filter_by_keys
from rollbook.sources.store import Store, create_scratch_store
from rollbook.students import cleaning, extracts
from rollbook.students.changes import drop_null_uuids
from rollbook.students.schemas import (
    COURSE_COUNT_COLUMN,
    CAREER_PATH_COLUMN,
    STUDENT_ATTRIBUTES,
)

DRIFT_COLUMNS = (
    "birth_year",
    "sex",
    "city",
    "state",
    "zipcode",
    "job_id",
    COURSE_COUNT_COLUMN,
    CAREER_PATH_COLUMN,
)


def _read_snapshots(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return (
        extracts.prior(spark, data_dir).students(),
        extracts.current(spark, data_dir).students(),
    )


def _union_snapshots(prior_df: DataFrame, current_df: DataFrame) -> DataFrame:
    """Union both snapshots with an `is_current` flag, dropping rows with a null uuid."""
    flagged_prior_df = prior_df.withColumn("is_current", F.lit(False))
    return drop_null_uuids(
        flagged_prior_df.unionByName(current_df.withColumn("is_current", F.lit(True)))
    )


def except_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current raw rows minus the prior ones, respecting duplicates (EXCEPT ALL)."""
    prior_df, current_df = _read_snapshots(spark, data_dir)
    return bag_difference(current_df, prior_df)


def diff_snapshots(prior_df: DataFrame, current_df: DataFrame) -> DataFrame:
    """Return one row per uuid that was added, removed, or has a changed value set in any column.

    Nearly every student has one row per snapshot, and those two rows are compared directly. Only
    the few uuids with multiple rows in a snapshot are exploded into individual values.
    """
    combined_df = _union_snapshots(prior_df, current_df)
    attributes_struct = f"struct({', '.join(STUDENT_ATTRIBUTES)})"
    students_df = (
        cleaning.parse(combined_df)
        .groupBy("uuid")
        .agg(
            F.expr("count_if(NOT is_current) AS prior_rows"),
            F.expr("count_if(is_current) AS current_rows"),
            F.expr(
                f"first(CASE WHEN NOT is_current THEN {attributes_struct} END) IGNORE NULLS AS old"
            ),
            F.expr(
                f"first(CASE WHEN is_current THEN {attributes_struct} END) IGNORE NULLS AS new"
            ),
        )
        .withColumn(
            "by_rows", _changed_columns(lambda name: f"NOT old.{name} <=> new.{name}")
        )
    )

    counts_df = count_row_occurrences(combined_df.select("uuid", "is_current"))
    duplicate_keys_df = counts_df.filter("copies > 1").select("uuid").distinct()
    duplicates_df = cleaning.parse(filter_by_keys(combined_df, duplicate_keys_df))
    return (
        students_df.join(_diff_value_sets(duplicates_df), "uuid", "left")
        .selectExpr(
            "uuid",
            """CASE WHEN prior_rows = 0 THEN 'added' WHEN current_rows = 0 THEN 'removed'
                    ELSE 'changed' END AS change_kind""",
            """CASE WHEN prior_rows > 0 AND current_rows > 0
                    THEN coalesce(by_value_sets, by_rows) END AS changed_columns""",
            "prior_rows",
            "current_rows",
        )
        .filter("NOT changed_columns <=> ''")
    )


def _changed_columns(has_changed: Callable[[str], str]) -> Column:
    return concat_matching_labels(
        {name: has_changed(name) for name in STUDENT_ATTRIBUTES}
    )


def _diff_value_sets(parsed_df: DataFrame) -> DataFrame:
    """For each uuid, list the columns with a value that appears in only one snapshot."""
    bitmasks = {name: 1 << position for position, name in enumerate(STUDENT_ATTRIBUTES)}
    return (
        parsed_df.select(
            "uuid", "is_current", F.posexplode(F.array(*STUDENT_ATTRIBUTES))
        )
        .groupBy("uuid", "pos", "col")
        .agg(F.expr("min(is_current) = max(is_current) AS one_sided"))
        .groupBy("uuid")
        .agg(F.expr("bit_or(shiftleft(int(one_sided), pos)) AS changed"))
        .withColumn(
            "by_value_sets",
            _changed_columns(lambda name: f"changed & {bitmasks[name]} > 0"),
        )
        .drop("changed")
    )


def snapshot_changes(
    spark: SparkSession, data_dir: str, target: Store | None = None
) -> DataFrame:
    """Save a change log of added, removed and changed students, which a full reload lacks."""
    changes_df = diff_snapshots(*_read_snapshots(spark, data_dir))
    return (target or create_scratch_store(spark)).save("snapshot_changes", changes_df)


def snapshot_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in each column's distribution and missing rate since the prior snapshot."""
    return compute_drift(
        *(
            cleaning.parse(df).select(*DRIFT_COLUMNS)
            for df in _read_snapshots(spark, data_dir)
        )
    )


def quarantine_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count students by prior and current status: complete, incomplete or absent."""

    def get_status(snapshot_filter: str) -> Column:
        return F.expr(
            f"""CASE max(complete) FILTER (WHERE {snapshot_filter})
                WHEN true THEN 'complete' WHEN false THEN 'incomplete' ELSE 'absent' END"""
        )

    students_df = (
        cleaning.parse(_union_snapshots(*_read_snapshots(spark, data_dir)))
        .groupBy("uuid")
        .agg(
            get_status("NOT is_current").alias("prior_status"),
            get_status("is_current").alias("current_status"),
        )
    )
    transitions_df = count_row_occurrences(students_df.drop("uuid"), "student_count")
    return with_share(
        transitions_df, ["prior_status"], "student_count", "share_of_prior"
    )


def career_path_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count career path transitions, with each one's share of the prior path's students."""
    students_df = (
        cleaning.cast_columns(
            cleaning.parse(_union_snapshots(*_read_snapshots(spark, data_dir))).filter(
                "complete"
            )
        )
        .groupBy("uuid")
        .agg(
            F.expr(
                f"min({CAREER_PATH_COLUMN}) FILTER (WHERE NOT is_current) AS from_path_id"
            ),
            F.expr(
                f"min({CAREER_PATH_COLUMN}) FILTER (WHERE is_current) AS to_path_id"
            ),
        )
    )
    transitions_df = count_row_occurrences(
        students_df.drop("uuid").dropna("all"), "student_count"
    )
    return with_share(
        transitions_df, ["from_path_id"], "student_count", "share_of_from"
    )
