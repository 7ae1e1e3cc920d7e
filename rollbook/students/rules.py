"""Data quality rules for student data, as table-level checks and row-level validation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions.text import concat_matching_labels
from rollbook.operators.checks import (
    WARN,
    Check,
    ColumnType,
    ForeignKey,
    HasMinimum,
    NonNegative,
    NotNull,
)
from rollbook.operators.lookups import flag_lookup_matches
from rollbook.students.schemas import (
    CLEAN_STUDENTS_SCHEMA,
    COURSE_COUNT_COLUMN,
    HOURS_COLUMN,
    CAREER_PATH_COLUMN,
    STUDENT_COLUMNS,
)


def build_student_checks(tables: dict[str, DataFrame]) -> list[Check]:
    """Build the data quality checks for the cleaned 'students', 'courses' and 'jobs' tables.

    A missing or unexpected student column fails its type check and gets no value checks.
    """
    columns = tables["students"].columns
    value_checks = [
        NonNegative("students", COURSE_COUNT_COLUMN, severity=WARN),
        NonNegative("students", HOURS_COLUMN),
        HasMinimum("students", COURSE_COUNT_COLUMN),
        HasMinimum("students", HOURS_COLUMN),
        ForeignKey("students", "job_id", "jobs", "job_id"),
        ForeignKey("students", CAREER_PATH_COLUMN, "courses", "career_path_id"),
    ]
    expected_types = dict.fromkeys(columns) | {
        field.name: field.dataType for field in CLEAN_STUDENTS_SCHEMA
    }
    return [
        *(
            NotNull(name, column)
            for name, table in tables.items()
            for column in table.columns
        ),
        *(check for check in value_checks if check.column in columns),
        *(
            ColumnType("students", column, expected)
            for column, expected in expected_types.items()
        ),
    ]


def with_foreign_key_flags(
    students: DataFrame, courses: DataFrame, jobs: DataFrame
) -> DataFrame:
    """Add `path_known` and `job_known` to typed rows. A null id matches only a null id."""
    flagged_df = flag_lookup_matches(
        students, CAREER_PATH_COLUMN, courses, "career_path_id", "path_known"
    )
    return flag_lookup_matches(flagged_df, "job_id", jobs, "job_id", "job_known")


def with_validation_results(
    students: DataFrame, courses: DataFrame, jobs: DataFrame
) -> DataFrame:
    """Validate each typed row, adding `accepted`, any rejection `reasons` and `warned`."""
    rejection_rules = {
        f"null_{name}": f"{name} IS NULL" for name in STUDENT_COLUMNS
    } | {
        "negative_hours": f"{HOURS_COLUMN} < 0",
        "unknown_path": f"{CAREER_PATH_COLUMN} IS NOT NULL AND NOT path_known",
        "unknown_job": "job_id IS NOT NULL AND NOT job_known",
    }
    return (
        with_foreign_key_flags(students, courses, jobs)
        .withColumn("reasons", concat_matching_labels(rejection_rules))
        .withColumns(
            {
                "accepted": F.expr("reasons = ''"),
                "warned": F.expr(f"coalesce({COURSE_COUNT_COLUMN} < 0, false)"),
            }
        )
        .drop("path_known", "job_known")
    )
