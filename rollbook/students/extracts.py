"""Readers for the extracts in a data directory, using their declared schemas."""

from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from rollbook.runtime import run_concurrently
from rollbook.sources.store import ParquetStore, Store
from rollbook.students.schemas import (
    CHANGES_SCHEMA,
    COURSES_SCHEMA,
    JOBS_SCHEMA,
    RAW_STUDENTS_SCHEMA,
)

# Default load timestamps for the two monthly extracts.
CURRENT_LOAD_TIME = datetime(2024, 3, 1, 2, tzinfo=UTC)
PRIOR_LOAD_TIME = datetime(2024, 2, 1, 2, tzinfo=UTC)


@dataclass(frozen=True)
class Extract:
    """A student table and the two lookup tables it references. Columns are matched by position."""

    store: Store
    students_table: str = "raw_students"
    courses_table: str = "raw_courses"
    jobs_table: str = "raw_jobs"

    def identity(self) -> tuple[str, ...]:
        """Return a unique identifier for this extract that is stable across sessions."""
        return (
            self.store.location,
            self.students_table,
            self.courses_table,
            self.jobs_table,
        )

    def students(self) -> DataFrame:
        return self.store.scan(self.students_table, RAW_STUDENTS_SCHEMA)

    def courses(self) -> DataFrame:
        return self.store.scan(self.courses_table, COURSES_SCHEMA)

    def jobs(self) -> DataFrame:
        return self.store.scan(self.jobs_table, JOBS_SCHEMA)

    def tables(self) -> list[DataFrame]:
        """Return the students, courses and jobs tables, opened concurrently to reduce latency."""
        return run_concurrently(
            self.store.spark, self.students, self.courses, self.jobs
        )


def current(spark: SparkSession, data_dir: str) -> Extract:
    """Return this month's full extract."""
    return Extract(ParquetStore(spark, data_dir))


def prior(spark: SparkSession, data_dir: str) -> Extract:
    """Return last month's full extract, with the same accounts and lookups as the current one."""
    return Extract(ParquetStore(spark, data_dir), "prior_students")


def legacy(spark: SparkSession, data_dir: str) -> Extract:
    """Return the legacy system's extract, which has its own uuids and lookup tables."""
    store = ParquetStore(spark, data_dir)
    return Extract(store, "legacy_students", "legacy_courses", "legacy_jobs")


def changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the change feed since the current extract. Rows sharing a change_id are duplicates."""
    return ParquetStore(spark, data_dir).read("student_changes", CHANGES_SCHEMA)
