"""Build the seven published tables from cleaned data, write them, and audit the target."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass, replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.operators.checks import QualityReport, run_checks
from rollbook.operators.schema import split_columns
from rollbook.runtime import materialize
from rollbook.sources.appending import JOURNAL_TABLE
from rollbook.sources.store import Store
from rollbook.students import cleaning
from rollbook.students.extracts import Extract
from rollbook.students.rules import build_student_checks
from rollbook.students.schemas import (
    LOAD_TIME_COLUMN,
    QUARANTINE_TABLE,
    TIMESTAMPED_TABLES,
    STUDENT_COLUMNS,
    STUDENT_TABLES,
    TARGET_SCHEMAS,
)

log = logging.getLogger(__name__)

# Tables small enough to write through a single connection or to a single file.
SINGLE_WRITER_TABLES = ("course_info",)


@dataclass(frozen=True)
class CleanExtract:
    """An extract after cleaning.

    `students` contains every input row, with the 14 typed columns, a `complete` flag, and an
    `as_text` struct holding the original strings of the cast columns.
    """

    students: DataFrame
    courses: DataFrame
    jobs: DataFrame

    @classmethod
    def of(cls, extract: Extract) -> "CleanExtract":
        """Clean the students and deduplicate the jobs. Courses pass through unchanged."""
        raw_students, courses, jobs = extract.tables()
        parsed = cleaning.parse(raw_students).select(*STUDENT_COLUMNS, "complete")
        return cls(cleaning.cast_keeping_text(parsed), courses, jobs.distinct())

    def stored(self) -> "CleanExtract":
        """Return a copy with `students` materialized to Parquet, so reads can prune columns."""
        return replace(self, students=materialize(self.students))

    def parsed(self) -> DataFrame:
        """Return all student rows with the 14 pre-cast columns and the `complete` flag."""
        return cleaning.restore_text_columns(self.students).select(
            *STUDENT_COLUMNS, "complete"
        )

    def clean(self) -> DataFrame:
        """Return the complete student rows with typed columns."""
        return self.students.filter("complete").select(*STUDENT_COLUMNS)

    def checked_tables(self) -> dict[str, DataFrame]:
        """Return the tables the quality gate validates, excluding incomplete student rows."""
        return {"students": self.clean(), "courses": self.courses, "jobs": self.jobs}

    def check(self) -> QualityReport:
        """Run all quality gate checks."""
        tables = self.checked_tables()
        return run_checks(tables, build_student_checks(tables))

    def target_tables(self, loaded_at: datetime) -> dict[str, DataFrame]:
        """Build the seven target tables, keyed by table name."""
        return build_student_tables(self.clean(), loaded_at) | {
            "course_info": self.courses,
            "job_info": self.jobs,
            QUARANTINE_TABLE: add_load_time(
                cleaning.incomplete_rows(self.parsed()), loaded_at
            ),
        }


def add_load_time(df: DataFrame, loaded_at: datetime) -> DataFrame:
    """Add the load timestamp shared by all tables in a load. Naive datetimes are treated as UTC."""
    return df.withColumn(LOAD_TIME_COLUMN, F.lit(to_utc(loaded_at)))


def to_utc(timestamp: datetime) -> datetime:
    return (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )


def build_student_tables(
    students: DataFrame, loaded_at: datetime
) -> dict[str, DataFrame]:
    """Split clean students by column into four narrow tables, each with one row per input row."""
    return {
        name: add_load_time(df, loaded_at) if name in TIMESTAMPED_TABLES else df
        for name, df in split_columns(students, STUDENT_TABLES).items()
    }


def get_table_statuses(target: Store) -> dict[str, str]:
    """Classify each expected or existing table as 'present', 'missing' or 'unexpected'.

    Matching is case-insensitive. Existing table names keep the casing used in the target.
    """
    existing = {
        name: "present" if name.lower() in TARGET_SCHEMAS else "unexpected"
        for name in target.table_names()
        if name.lower() != JOURNAL_TABLE
    }
    missing = TARGET_SCHEMAS.keys() - {name.lower() for name in existing}
    return existing | dict.fromkeys(sorted(missing), "missing")


def publish(tables: Mapping[str, DataFrame], target: Store) -> None:
    """Overwrite the tables' data and schemas. Missing or unexpected tables only log a warning."""
    statuses = get_table_statuses(target)
    for status in ("missing", "unexpected"):
        if names := [name for name in statuses if statuses[name] == status]:
            log.warning("Tables %s in the target: %s", status, ", ".join(names))
    target.overwrite_all(tables, single_writer=SINGLE_WRITER_TABLES)


def publish_extract(extract: Extract, target: Store, loaded_at: datetime) -> None:
    """Clean an extract and overwrite all seven tables, skipping the quality gate."""
    publish(CleanExtract.of(extract).stored().target_tables(loaded_at), target)


def publish_students(raw: DataFrame, target: Store, loaded_at: datetime) -> None:
    """Clean raw students and overwrite only the four student tables, skipping the quality gate."""
    target.overwrite_all(
        build_student_tables(materialize(cleaning.clean(raw)), loaded_at)
    )


def read_table(target: Store, name: str) -> DataFrame:
    """Read one of the seven published tables from the target."""
    return target.read(name, TARGET_SCHEMAS[name])
