"""Scheduled loads and their audit log."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rollbook.operators.checks import QualityReport, ReportHandler
from rollbook.plans.etl import loading
from rollbook.runtime import checkpoint, create_small_df
from rollbook.sources.store import Store, create_scratch_store
from rollbook.students import extracts
from rollbook.students.extracts import PRIOR_LOAD_TIME, Extract
from rollbook.students.publishing import CleanExtract, to_utc
from rollbook.students.schemas import LOAD_TIME_COLUMN, TARGET_SCHEMAS

LOAD_LOG_TABLE = "load_log"
RUN_SCHEMA = (
    "run_no int, status string, failed_checks bigint, clean_rows bigint, quarantined_rows bigint, "
    "started_at timestamp, ended_at timestamp, loaded_at timestamp"
)
LOG_SCHEMA = f"{RUN_SCHEMA}, stored_rows bigint, stamped_by int, stamp_in_run boolean"


def run_logged_load(
    extract: Extract, target: Store, reports: Store, loaded_at: datetime | None = None
) -> QualityReport:
    """Load an extract if it passes the quality checks, log the run and return the quality report.

    `loaded_at` defaults to the run's start time.
    """
    started_at = datetime.now(UTC)
    loaded_at = loaded_at or started_at
    with loading(extract, target, loaded_at) as (cleaned, report):
        record_load(cleaned, report, target, reports, started_at, loaded_at)
    return report


def record_load(
    cleaned: CleanExtract,
    report: QualityReport,
    target: Store,
    reports: Store,
    started_at: datetime,
    loaded_at: datetime,
) -> None:
    """Append the run that just finished, loaded or blocked, to the `load_log` table in `reports`.

    The entry also records the current state of `student_information`: its row count, the run that
    wrote its latest load timestamp, and whether that timestamp falls within this run.
    """
    spark = target.spark
    timestamps = (started_at, datetime.now(UTC), to_utc(loaded_at))
    row_counts = cleaned.students.selectExpr(
        "count_if(complete)", "count_if(NOT complete)"
    ).first()
    previous_runs = reports.read_or_empty(
        LOAD_LOG_TABLE, StructType.fromDDL(LOG_SCHEMA)
    )
    run_no = 1 + (previous_runs.agg(F.max("run_no")).first()[0] or 0)
    outcome = "loaded" if report.passed else "blocked", len(report.errors)
    current_run = create_small_df(
        spark, [(run_no, *outcome, *row_counts, *timestamps)], RUN_SCHEMA
    )

    published = target.read_or_empty(
        "student_information", TARGET_SCHEMAS["student_information"]
    )
    stored_rows, latest_load_micros = published.agg(
        F.count("*"), F.unix_micros(F.max(LOAD_TIME_COLUMN))
    ).first()
    latest_load_time = F.timestamp_micros(F.lit(latest_load_micros).cast("bigint"))
    all_runs = previous_runs.select(current_run.columns).union(current_run)
    matching_runs = all_runs.filter(
        (F.col("status") == "loaded") & (F.col("loaded_at") == latest_load_time)
    )
    entry = current_run.withColumns(
        {
            "stored_rows": F.lit(stored_rows).cast("bigint"),
            "stamped_by": matching_runs.agg(F.max("run_no")).scalar(),
            "stamp_in_run": F.coalesce(
                latest_load_time.between(*timestamps[:2]), F.lit(False)
            ),
        }
    )
    reports.append(LOAD_LOG_TABLE, checkpoint(entry.coalesce(1)))


def run_scheduled_loads(
    spark: SparkSession,
    data_dir: str,
    target: Store | None = None,
    reports: Store | None = None,
    on_verdict: ReportHandler = QualityReport.log,
) -> DataFrame:
    """Load the prior, legacy and current extracts in order, and return the load log.

    The prior extract uses `PRIOR_LOAD_TIME` as its load time; the others use their run's start time.
    """
    target = target or create_scratch_store(spark)
    reports = reports or create_scratch_store(spark)
    schedule = (
        (extracts.prior, PRIOR_LOAD_TIME),
        (extracts.legacy, None),
        (extracts.current, None),
    )
    for get_extract, loaded_at in schedule:
        on_verdict(
            run_logged_load(get_extract(spark, data_dir), target, reports, loaded_at)
        )
    return reports.read(LOAD_LOG_TABLE).drop("started_at", "ended_at", "loaded_at")
