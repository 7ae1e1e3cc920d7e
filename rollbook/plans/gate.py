"""Standalone quality gate jobs and diagnostics for failed checks."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.operators.checks import (
    WARN,
    Check,
    ForeignKey,
    QualityReport,
    HasMinimum,
    NonNegative,
    NotNull,
    ReportHandler,
    run_checks,
)
from rollbook.operators.schema import compare_schemas
from rollbook.runtime import map_concurrently, create_small_df
from rollbook.sources.store import ParquetStore
from rollbook.students import cleaning, extracts
from rollbook.students.extracts import Extract
from rollbook.students.publishing import CleanExtract
from rollbook.students.rules import build_student_checks
from rollbook.students.schemas import (
    CLEAN_STUDENTS_SCHEMA,
    CAST_COLUMNS,
    CAREER_PATH_COLUMN,
)

ORDER_TABLES = ("customer", "orders", "lineitem")


def _emit_report(
    spark: SparkSession, report: QualityReport, on_verdict: ReportHandler
) -> DataFrame:
    on_verdict(report)
    return report.to_frame(spark)


def quality_gate(
    spark: SparkSession, data_dir: str, on_verdict: ReportHandler = QualityReport.log
) -> DataFrame:
    """Run all null, range, type and foreign key checks on the cleaned legacy extract.

    The gate passes if no check with severity 'error' has violations. `on_verdict` is called with
    the report, whose `passed` attribute holds the outcome.
    """
    return _emit_report(
        spark, CleanExtract.of(extracts.legacy(spark, data_dir)).check(), on_verdict
    )


def _run_gate_subset(
    spark: SparkSession,
    data_dir: str,
    on_verdict: ReportHandler,
    *check_types: type[Check],
) -> DataFrame:
    tables = CleanExtract.of(extracts.legacy(spark, data_dir)).checked_tables()
    checks = [
        check
        for check in build_student_checks(tables)
        if isinstance(check, check_types)
    ]
    return _emit_report(spark, run_checks(tables, checks), on_verdict)


def check_not_null(
    spark: SparkSession, data_dir: str, on_verdict: ReportHandler = QualityReport.log
) -> DataFrame:
    """Run only the null checks on the cleaned legacy extract."""
    return _run_gate_subset(spark, data_dir, on_verdict, NotNull)


def check_non_negative(
    spark: SparkSession, data_dir: str, on_verdict: ReportHandler = QualityReport.log
) -> DataFrame:
    """Run only the range checks on the legacy students' course counts and hours."""
    return _run_gate_subset(spark, data_dir, on_verdict, NonNegative, HasMinimum)


def check_foreign_key(
    spark: SparkSession, data_dir: str, on_verdict: ReportHandler = QualityReport.log
) -> DataFrame:
    """Run only the foreign key checks on the legacy students' job and career path ids."""
    return _run_gate_subset(spark, data_dir, on_verdict, ForeignKey)


def build_order_checks(tables: Mapping[str, DataFrame]) -> list[Check]:
    """Build the checks for the order tables. A negative account balance is only a warning."""
    return [
        *(
            NotNull(name, column)
            for name, table in tables.items()
            for column in table.columns
        ),
        NonNegative("customer", "c_acctbal", severity=WARN),
        NonNegative("orders", "o_totalprice"),
        NonNegative("lineitem", "l_quantity"),
        NonNegative("lineitem", "l_extendedprice"),
        ForeignKey("orders", "o_custkey", "customer", "c_custkey"),
        ForeignKey("lineitem", "l_orderkey", "orders", "o_orderkey"),
    ]


def validate_order_tables(
    spark: SparkSession, data_dir: str, on_verdict: ReportHandler = QualityReport.log
) -> DataFrame:
    """Run the quality gate on customers, orders and line items. Parent tables are large too."""
    dfs = map_concurrently(spark, ParquetStore(spark, data_dir).read, ORDER_TABLES)
    tables = dict(zip(ORDER_TABLES, dfs, strict=True))
    return _emit_report(
        spark, run_checks(tables, build_order_checks(tables)), on_verdict
    )


def check_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing, extra and mistyped columns in the raw, legacy and clean student tables."""
    store = ParquetStore(spark, data_dir)
    tables = {
        "raw_students": store.read("raw_students"),
        "legacy_students": store.read("legacy_students"),
        "clean_students": cleaning.clean(extracts.current(spark, data_dir).students()),
    }
    rows = [
        (name, *comparison)
        for name, table in tables.items()
        for comparison in compare_schemas(CLEAN_STUDENTS_SCHEMA, table.schema)
    ]
    columns = ("table_name", "column_name", "expected_type", "actual_type", "status")
    return create_small_df(
        spark, rows, ", ".join(f"{column} string" for column in columns)
    )


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the clean legacy students' job and career path ids that are missing from the lookups."""
    return orphan_keys_of(extracts.legacy(spark, data_dir))


def orphan_keys_of(extract: Extract) -> DataFrame:
    """Return each orphaned foreign key in an extract's clean students, with its row count."""
    raw, courses, jobs = extract.tables()
    referenced_ids = (
        cleaning.clean(raw)
        .unpivot("uuid", ["job_id", CAREER_PATH_COLUMN], "column_name", "orphan_id")
        .groupBy("column_name", "orphan_id")
        .agg(F.count("*").alias("student_rows"), F.min("uuid").alias("first_uuid"))
    )
    job_ids = jobs.selectExpr("'job_id' AS referrer", "job_id AS id")
    path_ids = courses.selectExpr(
        f"'{CAREER_PATH_COLUMN}' AS referrer", "career_path_id AS id"
    )
    join_condition = F.expr("column_name = referrer AND orphan_id <=> id")
    return referenced_ids.join(
        job_ids.unionByName(path_ids), join_condition, "left_anti"
    )


def find_cast_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find and count the raw values in complete legacy rows that fail to cast."""
    return cast_failures_of(extracts.legacy(spark, data_dir))


def cast_failures_of(extract: Extract) -> DataFrame:
    """Return each raw value in an extract's complete rows that fails to cast, with its count."""
    cast_df = cleaning.cast_keeping_text(
        cleaning.parse(extract.students()).filter("complete")
    )
    failure_exprs = (
        f"if({name} IS NULL, as_text.{name}, NULL) AS {name}" for name in CAST_COLUMNS
    )
    return (
        cast_df.selectExpr("uuid", *failure_exprs)
        .unpivot("uuid", CAST_COLUMNS, "column_name", "raw_value")
        .filter("raw_value IS NOT NULL")
        .groupBy("column_name", "raw_value")
        .agg(F.count("*").alias("row_count"), F.min("uuid").alias("first_uuid"))
    )
