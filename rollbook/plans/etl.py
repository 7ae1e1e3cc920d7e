"""Main ETL job: clean and validate an extract, and publish it only if validation passes."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.operators.checks import QualityReport, ReportHandler
from rollbook.plans.recovery import with_recovered_rows
from rollbook.runtime import map_concurrently, materialize, create_small_df, union_all
from rollbook.sources.staging import StagingArea
from rollbook.sources.store import Store, create_scratch_store
from rollbook.students import extracts
from rollbook.students.extracts import CURRENT_LOAD_TIME, Extract
from rollbook.students.offences import offences
from rollbook.students.publishing import (
    CleanExtract,
    to_utc,
    publish,
    publish_extract,
    read_table,
)
from rollbook.students.schemas import (
    LOAD_TIME_COLUMN,
    QUARANTINE_TABLE,
    TIMESTAMPED_TABLES,
    STUDENT_COLUMNS,
    STUDENT_TABLES,
    TARGET_SCHEMAS,
)

log = logging.getLogger(__name__)


class LoadBlockedError(Exception):
    """Raised when an extract fails the quality gate. The target is left unchanged."""

    def __init__(self, report: QualityReport):
        super().__init__(str(report))
        self.report = report


def run_load(
    extract: Extract, target: Store, loaded_at: datetime, earlier: Extract | None = None
) -> QualityReport:
    """Overwrite the seven target tables with the extract, or raise `LoadBlockedError`.

    See `loading` for details.
    """
    with loading(extract, target, loaded_at, earlier) as (_, report):
        report.log()
    if not report.passed:
        raise LoadBlockedError(report)
    return report


@contextmanager
def loading(
    extract: Extract, target: Store, loaded_at: datetime, earlier: Extract | None = None
) -> Iterator[tuple[CleanExtract, QualityReport]]:
    """Validate the extract, publish it if it passes, and yield the staged data and quality report.

    If an `earlier` extract is given, incomplete students recovered from it are also loaded.

    The source is read once into a staging area, which feeds both the checks and the writes. The
    seven writes are not one atomic transaction. If the job is interrupted between them, rerun it
    with the same arguments: it publishes all seven tables from the staged data, even if the source
    has since changed.
    """
    source_ids = [source.identity() for source in (extract, earlier) if source]
    staging = StagingArea(
        target.spark, repr((source_ids, target.location, to_utc(loaded_at)))
    )
    if staging.resumed:
        log.info("Resuming an unfinished load from %s", staging.location)
        schemas = dict.fromkeys(staging.table_names())
    else:
        cleaned = CleanExtract.of(extract)
        tables = vars(
            with_recovered_rows(cleaned, earlier.students()) if earlier else cleaned
        )
        staging.fill(tables)
        schemas = {name: df.schema for name, df in tables.items()}
    staged = CleanExtract(
        **{name: staging.read(name, schema) for name, schema in schemas.items()}
    )

    report = staged.check()
    if report.passed:
        publish(staged.target_tables(loaded_at), target)
    yield staged, report
    staging.release()


def _status_column(report: QualityReport) -> Column:
    return F.lit("loaded" if report.passed else "blocked").alias("status")


def summarize_target(target: Store) -> DataFrame:
    """Compute control totals for the seven target tables, reporting zeros for missing tables.

    The totals are the row count, the sum of the id column, and the earliest and latest load times.
    """
    dfs = [
        create_small_df(
            target.spark, [(name,) for name in TARGET_SCHEMAS], "table_name string"
        )
    ]
    for name, schema in TARGET_SCHEMAS.items():
        table = target.read_or_empty(name, schema)
        timestamp_columns = [LOAD_TIME_COLUMN] if name in TIMESTAMPED_TABLES else []
        dfs.append(
            table.selectExpr(
                f"'{name}' AS table_name",
                "true AS stored",
                f"{schema.names[0]} AS id",
                *timestamp_columns,
            )
        )
    return (
        union_all(dfs)
        .groupBy("table_name")
        .agg(
            F.count("stored").alias("row_count"),
            F.expr("coalesce(sum(CAST(id AS decimal(38, 0))), 0) AS id_sum"),
            F.min(LOAD_TIME_COLUMN).alias("oldest_load"),
            F.max(LOAD_TIME_COLUMN).alias("newest_load"),
        )
    )


def load_and_summarize(
    extract: Extract,
    target: Store,
    loaded_at: datetime,
    on_verdict: ReportHandler = QualityReport.log,
) -> DataFrame:
    """Attempt a load and return the target's control totals with `status` and `failed_checks`."""
    with loading(extract, target, loaded_at) as (_, report):
        failed_checks = F.lit(len(report.errors)).cast("bigint").alias("failed_checks")
    on_verdict(report)
    return summarize_target(target).select("*", _status_column(report), failed_checks)


def student_etl_run(
    spark: SparkSession,
    data_dir: str,
    target: Store | None = None,
    loaded_at: datetime = CURRENT_LOAD_TIME,
    on_verdict: ReportHandler = QualityReport.log,
) -> DataFrame:
    """Load the current extract if it passes the quality gate; return per-table control totals."""
    extract = extracts.current(spark, data_dir)
    summary = load_and_summarize(
        extract, target or create_scratch_store(spark), loaded_at, on_verdict
    )
    return summary.select("table_name", "status", "row_count", "id_sum")


def explain_blocked_load(
    spark: SparkSession,
    data_dir: str,
    loaded_at: datetime = CURRENT_LOAD_TIME,
    on_verdict: ReportHandler = QualityReport.log,
) -> DataFrame:
    """Attempt to load the current and legacy extracts and report the rows violating each check."""
    sources = {
        "raw": extracts.current(spark, data_dir),
        "legacy": extracts.legacy(spark, data_dir),
    }

    def explain_load(name: str) -> DataFrame:
        with loading(sources[name], create_scratch_store(spark), loaded_at) as (
            cleaned,
            report,
        ):
            violations = materialize(offences(cleaned, report))
        on_verdict(report)
        return violations.select(
            F.lit(name).alias("extract_name"), _status_column(report), "*"
        )

    return union_all(map_concurrently(spark, explain_load, sources))


def load_recovered_students(
    spark: SparkSession,
    data_dir: str,
    target: Store | None = None,
    loaded_at: datetime = CURRENT_LOAD_TIME,
    on_verdict: ReportHandler = QualityReport.log,
) -> DataFrame:
    """Load the current extract, including quarantined students recovered from the prior extract.

    Returns every row checked by the quality gate, with the load status and the target's row counts.
    """
    target, extract = target or create_scratch_store(spark), extracts.current(
        spark, data_dir
    )
    with loading(extract, target, loaded_at, extracts.prior(spark, data_dir)) as (
        cleaned,
        report,
    ):
        checked = materialize(
            cleaned.students.filter("complete").drop("complete", "as_text")
        )
    on_verdict(report)

    def count_stored_rows(name: str) -> Column:
        return F.lit(target.read_or_empty(name, TARGET_SCHEMAS[name]).count()).cast(
            "bigint"
        )

    return checked.select(
        "*",
        _status_column(report),
        count_stored_rows("student_information").alias("stored_students"),
        count_stored_rows(QUARANTINE_TABLE).alias("stored_quarantine"),
    )


def publish_tables(
    spark: SparkSession,
    data_dir: str,
    target: Store | None = None,
    loaded_at: datetime = CURRENT_LOAD_TIME,
) -> DataFrame:
    """Publish the current extract without quality checks and read back the four student tables."""
    target = target or create_scratch_store(spark)
    publish_extract(extracts.current(spark, data_dir), target, loaded_at)
    published = union_all(
        read_table(target, name).withColumn("table_name", F.lit(name))
        for name in STUDENT_TABLES
    )
    return published.select("table_name", *STUDENT_COLUMNS, LOAD_TIME_COLUMN)
