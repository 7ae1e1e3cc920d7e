"""Exploratory analysis: profile an unfamiliar extract and load it without the quality gate."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from rollbook.operators.bags import compare_bags, key_multiplicity
from rollbook.operators.profiling import missing_counts, missing_counts_of_views
from rollbook.plans.profiles import cleaning_stages
from rollbook.plans.reports import count_per_path
from rollbook.runtime import map_concurrently
from rollbook.sources.store import Store, create_scratch_store
from rollbook.students import extracts
from rollbook.students.extracts import CURRENT_LOAD_TIME, Extract
from rollbook.students.publishing import CleanExtract, publish
from rollbook.students.schemas import ANALYST_COLUMN_ALIASES, TARGET_SCHEMAS


@dataclass(frozen=True)
class ExplorationReport:
    """Profiling results that analysts use to assess an extract."""

    missing_counts: DataFrame
    students_per_path: DataFrame
    rows_per_job_id: DataFrame


def explore(extract: Extract, target: Store, loaded_at: datetime) -> ExplorationReport:
    """Create or overwrite the seven tables using the analyst column aliases, and profile the data.

    Values that fail to cast are written as null. As a round-trip check on the target, course_info
    is read back and must match what was written.
    """
    cleaned = CleanExtract.of(extract).stored()
    tables = {
        name: df.withColumnsRenamed(ANALYST_COLUMN_ALIASES)
        for name, df in cleaned.target_tables(loaded_at).items()
    }
    target.declare({name: df.schema for name, df in tables.items()})
    publish(tables, target)

    comparison = compare_bags(
        cleaned.courses, {"target": target.read("course_info")}
    ).first()
    if not comparison.matches:
        raise RuntimeError(f"course_info was not stored as it was sent: {comparison}")

    return ExplorationReport(
        missing_counts_of_views(cleaning_stages(cleaned.parsed())),
        count_per_path(cleaned.clean()),
        key_multiplicity(extract.jobs(), "job_id"),
    )


def describe_target(target: Store) -> DataFrame:
    """Return the position, type, row count and null count of each column in the target tables."""
    dfs = map_concurrently(target.spark, target.read, TARGET_SCHEMAS)
    counts = missing_counts(
        dict(zip(TARGET_SCHEMAS, dfs, strict=True)), count_nan=False
    )
    return counts.withColumnRenamed("missing", "null_count")


def explore_and_load(
    spark: SparkSession,
    data_dir: str,
    target: Store | None = None,
    loaded_at: datetime = CURRENT_LOAD_TIME,
    reports: Store | None = None,
) -> DataFrame:
    """Profile and load the legacy extract, write the reports, and describe the loaded tables."""
    target = target or create_scratch_store(spark)
    reports = reports or create_scratch_store(spark)
    exploration = explore(extracts.legacy(spark, data_dir), target, loaded_at)
    reports.overwrite_all(vars(exploration))
    return describe_target(target)
