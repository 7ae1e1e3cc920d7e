from math import nan

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from rollbook.operators.checks import (
    WARN,
    ColumnType,
    ForeignKey,
    HasMinimum,
    NonNegative,
    NotNull,
    run_checks,
)
from rollbook.runtime import create_small_df
from rollbook.students import extracts
from rollbook.students.publishing import CleanExtract
from rollbook.students.rules import build_student_checks
from tests.support import COURSE_ROWS, make_contact_json, student, write_data_folder


def violations(tables, *checks):
    return [finding.violations for finding in run_checks(tables, checks).findings]


def get_failed_checks(findings):
    return {(finding.check_name, finding.column_name) for finding in findings}


def test_value_checks_count_violations(spark):
    rows = [(-1.0, nan), (-1.0, None), (-0.0, nan), (None, None), (nan, None)]
    tables = {"t": create_small_df(spark, rows, "a double, b float")}
    checks = [
        cls("t", column)
        for cls in (NotNull, NonNegative, HasMinimum)
        for column in "ab"
    ]
    assert violations(tables, *checks) == [1, 3, 2, 0, 0, 1]


def test_foreign_key_counts_distinct_orphans_with_null_safe_matching(spark):
    child_df = create_small_df(
        spark, [(1, "a"), (2, "A"), (2, "a"), (None, None)], "n int, s string"
    )
    parent_df = create_small_df(
        spark, [(1, "a"), (1, None), (2**32 + 2, "b")], "n bigint, s string"
    )
    checks = [ForeignKey("child", column, "parent", column) for column in "ns"]
    assert violations({"child": child_df, "parent": parent_df}, *checks) == [2, 1]


def test_supports_self_referencing_foreign_key(spark):
    staff_df = create_small_df(spark, [(1, 1), (2, 1), (3, 9)], "id int, boss int")
    assert violations(
        {"staff": staff_df}, ForeignKey("staff", "boss", "staff", "id")
    ) == [1]


def test_type_checks_do_not_scan_rows(spark):
    unreadable_df = spark.range(1).filter(F.raise_error(F.lit("was read")).isNull())
    assert violations({"t": unreadable_df}, ColumnType("t", "id", LongType())) == [0]


def test_only_error_severity_fails_quality_gate(spark):
    tables = {"t": create_small_df(spark, [(-1,)], "a int")}
    warning_report = run_checks(tables, [NonNegative("t", "a", severity=WARN)])
    assert warning_report.passed and "warn: non_negative on t.a (1)" in str(
        warning_report
    )
    assert not run_checks(tables, [NonNegative("t", "a")]).passed
    with pytest.raises(ValueError, match="Severity"):
        NotNull("t", "a", severity="fatal")


@pytest.mark.parametrize(
    ("fields", "errors"),
    [
        ({"time_spent_hrs": "NaN"}, set()),
        ({"num_course_taken": "-1.0"}, set()),
        ({"job_id": None, "dob": "unknown"}, set()),
        ({"time_spent_hrs": "-2.5"}, {("non_negative", "time_spent_hrs")}),
        (
            {"contact_info": make_contact_json("1 Elm St, Avon")},
            {("not_null", "zipcode")},
        ),
        ({"current_career_path_id": "9"}, {("foreign_key", "current_career_path_id")}),
        ({"job_id": "1e2"}, {("not_null", "job_id"), ("foreign_key", "job_id")}),
    ],
)
def test_student_checks_report_expected_errors_for_edge_case_row(
    spark, tmp_path, fields, errors
):
    folder = write_data_folder(
        tmp_path, raw_students=[student(1), student(2, **fields)]
    )
    assert (
        get_failed_checks(
            CleanExtract.of(extracts.current(spark, folder)).check().errors
        )
        == errors
    )


def test_null_in_lookup_table_fails_student_checks(spark, tmp_path):
    courses = [*COURSE_ROWS, (9, None, 5)]
    folder = write_data_folder(tmp_path, raw_students=[student()], raw_courses=courses)
    report = CleanExtract.of(extracts.current(spark, folder)).check()
    assert len(report.findings) == 40
    assert get_failed_checks(report.errors) == {("not_null", "career_path_name")}


def test_missing_extra_and_mistyped_student_columns_are_errors(spark, tmp_path):
    folder = write_data_folder(tmp_path, raw_students=[student()])
    tables = CleanExtract.of(extracts.current(spark, folder)).checked_tables()
    renamed_df = tables["students"].withColumnRenamed("job_id", "job")
    tables["students"] = renamed_df.withColumn(
        "zipcode", F.col("zipcode").cast("string")
    )
    errors = run_checks(tables, build_student_checks(tables)).errors
    assert get_failed_checks(errors) == {
        ("column_type", name) for name in ("job_id", "job", "zipcode")
    }
