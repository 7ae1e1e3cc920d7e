"""Row-level violation details for failed data quality checks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.operators.checks import (
    CheckResult,
    ForeignKey,
    QualityReport,
    NonNegative,
    NotNull,
)
from rollbook.runtime import create_small_df, union_all
from rollbook.students.publishing import CleanExtract
from rollbook.students.rules import with_foreign_key_flags
from rollbook.students.schemas import CAST_COLUMNS

VIOLATIONS_SCHEMA = (
    "check_name string, table_name string, column_name string, severity string, "
    "row_id bigint, raw_value string, orphan_id int, row_count bigint"
)
ROW_CHECKS = (NotNull.name, NonNegative.name, ForeignKey.name)


def offences(extract: CleanExtract, report: QualityReport) -> DataFrame:
    """Return one `VIOLATIONS_SCHEMA` row per failed check, violating ID and raw (pre-cast) value.

    Warnings are included. A failed check that is not row-level yields one row with `row_count` 0.
    Each table is scanned once, or skipped if it has no row-level findings.
    """
    findings = report.errors + report.warnings
    students = with_foreign_key_flags(
        extract.students.filter("complete"), extract.courses, extract.jobs
    )
    tables = {"students": students, "courses": extract.courses, "jobs": extract.jobs}
    empty_details = None, None, None, 0
    table_violations = [
        (*_finding_key(f), *empty_details)
        for f in findings
        if f.check_name not in ROW_CHECKS
    ]
    violation_dfs = [
        create_small_df(
            extract.students.sparkSession, table_violations, VIOLATIONS_SCHEMA
        )
    ]
    for name, df in tables.items():
        row_findings = [
            f for f in findings if f.table_name == name and f.check_name in ROW_CHECKS
        ]
        if row_findings:
            violation_array = F.array(
                *(_build_violation(finding, df.columns[0]) for finding in row_findings)
            )
            violations = df.select(F.inline(F.array_compact(violation_array)))
            violation_dfs.append(
                violations.groupBy(violations.columns)
                .count()
                .toDF(*violation_dfs[0].columns)
            )
    return union_all(violation_dfs)


def _finding_key(finding: CheckResult) -> tuple[str, str, str, str]:
    return finding.check_name, finding.table_name, finding.column_name, finding.severity


def _build_violation(finding: CheckResult, id_column: str) -> Column:
    """Build a struct column describing the violation, null for rows that pass the check."""
    column_name = finding.column_name
    value = F.col(finding.column_name)
    is_violation = {
        NotNull.name: value.isNull(),
        NonNegative.name: value < 0,
        ForeignKey.name: ~F.col(
            "job_known" if column_name == "job_id" else "path_known"
        ),
    }[finding.check_name]
    has_raw_value = finding.table_name == "students" and column_name in CAST_COLUMNS
    raw_value = F.col("as_text")[column_name] if has_raw_value else F.lit(None)
    orphan_id = value if finding.check_name == ForeignKey.name else F.lit(None)
    violation = F.struct(
        *map(F.lit, _finding_key(finding)),
        F.col(id_column),
        raw_value.cast("string").alias("raw_value"),
        orphan_id.cast("int").alias("orphan_id"),
    )
    return F.when(is_violation, violation)
