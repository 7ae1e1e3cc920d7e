"""Cleaning jobs for individual tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from rollbook.operators.bags import count_row_occurrences
from rollbook.operators.skew import join_many_to_many
from rollbook.runtime import materialize, new_scratch_path
from rollbook.sources.csv_files import parse_lines, restore_files
from rollbook.sources.store import ParquetStore, Store, create_scratch_store
from rollbook.students import cleaning, extracts
from rollbook.students.extracts import CURRENT_LOAD_TIME
from rollbook.students.publishing import add_load_time
from rollbook.students.schemas import (
    ADDRESS_PARTS,
    QUARANTINE_TABLE,
    RAW_STUDENTS_SCHEMA,
    STUDENT_COLUMNS,
)


def clean_students(
    spark: SparkSession,
    data_dir: str,
    target: Store | None = None,
    loaded_at: datetime = CURRENT_LOAD_TIME,
) -> DataFrame:
    """Return the current extract's complete student rows, parsed and cast to their target types.

    If `target` is given, also overwrite its quarantine table with the incomplete rows.
    """
    parsed = cleaning.parse(extracts.current(spark, data_dir).students())
    if target is None:
        return cleaning.complete_rows(parsed)
    clean, incomplete = cleaning.split(
        materialize(parsed.select(*STUDENT_COLUMNS, "complete"))
    )
    target.overwrite(QUARANTINE_TABLE, add_load_time(incomplete, loaded_at))
    return clean


def quarantine_students(
    spark: SparkSession,
    data_dir: str,
    target: Store | None = None,
    loaded_at: datetime = CURRENT_LOAD_TIME,
) -> DataFrame:
    """Quarantine incomplete student rows, parsed but not cast, for missing-value analysis."""
    parsed = cleaning.parse(extracts.current(spark, data_dir).students())
    incomplete = add_load_time(cleaning.incomplete_rows(parsed), loaded_at)
    return (target or create_scratch_store(spark)).save(QUARANTINE_TABLE, incomplete)


def clean_courses(
    spark: SparkSession, data_dir: str, target: Store | None = None
) -> DataFrame:
    """Write the career path lookup unchanged, using a single writer."""
    courses = extracts.current(spark, data_dir).courses()
    return (target or create_scratch_store(spark)).save(
        "course_info", courses, writers=1
    )


def clean_jobs(
    spark: SparkSession, data_dir: str, target: Store | None = None
) -> DataFrame:
    """Write the job lookup without exact duplicates. Distinct rows with the same id are kept."""
    jobs = extracts.current(spark, data_dir).jobs()
    return (target or create_scratch_store(spark)).save("job_info", jobs.distinct())


def dedup_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the clean student rows and count the occurrences of each."""
    return count_row_occurrences(
        cleaning.clean(extracts.current(spark, data_dir).students())
    )


def join_on_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join a separately parsed contact table to the student rows on uuid.

    A uuid with n rows fans out to n^2 rows, and null uuids are dropped. The main load avoids this
    by parsing in place.
    """
    raw = extracts.current(spark, data_dir).students()
    students = raw.select("uuid", "name", "dob", "sex")
    contacts = cleaning.parse(raw).select("uuid", "email_address", *ADDRESS_PARTS)
    return join_many_to_many(students, contacts, ["uuid"])


def ingest_lines(lines: DataFrame, target: Store) -> DataFrame:
    """Parse CSV (file_name, line) rows into `enrolments`, routing bad lines to `malformed_lines`.

    `enrolments` has the nine raw columns, so it can be loaded like any other student table.
    Returns each line with its file name and either its parsed fields or its `bad_line`.
    """
    records = materialize(parse_lines(lines, RAW_STUDENTS_SCHEMA))
    valid = records.filter("bad_line IS NULL")
    malformed = records.filter("bad_line IS NOT NULL")
    target.overwrite_all(
        {
            "enrolments": valid.select(RAW_STUDENTS_SCHEMA.names),
            "malformed_lines": malformed.select("file_name", "bad_line"),
        }
    )
    return records


def ingest_csv_files(
    spark: SparkSession, data_dir: str, target: Store | None = None
) -> DataFrame:
    """Restore and ingest the schools' archived CSV files, storing malformed lines separately."""
    archive = ParquetStore(spark, data_dir).read("export_lines")
    lines = restore_files(archive, new_scratch_path(spark, "csv"))
    return ingest_lines(lines, target or create_scratch_store(spark))
