"""Incrementally load the schools' CSV files into the published tables, exactly once per file."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rollbook.plans.recovery import validate_rows, split_by_validation_result
from rollbook.runtime import materialize, new_scratch_path, create_small_df
from rollbook.sources import files
from rollbook.sources.appending import append_with_journal
from rollbook.sources.csv_files import parse_lines, read_lines, restore_files
from rollbook.sources.store import ParquetStore, Store, create_scratch_store
from rollbook.students import extracts
from rollbook.students.extracts import CURRENT_LOAD_TIME, Extract
from rollbook.students.schemas import RAW_STUDENTS_SCHEMA

LEDGER_TABLE = "loaded_files"
MALFORMED_TABLE = "malformed_lines"

# SQL predicates that classify the lines that aren't skipped.
LINE_CLASSES = {
    "malformed_lines": "bad_line IS NOT NULL",
    "incomplete_rows": "bad_line IS NULL AND NOT complete",
    "rejected_rows": "complete AND NOT accepted",
    "loaded_rows": "accepted",
}
LEDGER_COUNTS = ("line_count", "skipped_lines", *LINE_CLASSES)
LEDGER_SCHEMA = (
    f"file_name string, {', '.join(f'{name} bigint' for name in LEDGER_COUNTS)}, "
    "id_sum decimal(38, 0)"
)

BACKFILL_RUNS = 3


def load_folder(
    folder: str, lookups: Extract, target: Store, loaded_at: datetime
) -> DataFrame:
    """Run `load_lines` on a folder of CSV files, without opening files already in the ledger.

    Following Spark's convention, files whose names start with '_' or '.' are ignored.
    """
    spark = target.spark
    file_names = [(name,) for name in files.list_names(spark, folder)]
    files_df = create_small_df(spark, file_names, "file_name string")
    new_files = [
        name
        for (name,) in files_df.join(
            read_ledger(target), "file_name", "left_anti"
        ).collect()
    ]
    lines = read_lines(spark, folder).filter(F.col("file_name").isin(new_files))
    return load_lines(lines, lookups, target, loaded_at)


def load_lines(
    lines: DataFrame, lookups: Extract, target: Store, loaded_at: datetime
) -> DataFrame:
    """Load (file_name, line) rows from files not yet in the ledger, and return the updated ledger.

    Valid rows are appended to the four student tables and incomplete rows to the quarantine table.
    Rejected rows and malformed lines are stored with their file name. The ledger accounts for every
    line. All appends are journaled together, so a run can safely be interrupted or repeated.
    """

    def build_appends() -> dict[str, DataFrame]:
        new_lines = lines.join(
            materialize(read_ledger(target).select("file_name")),
            "file_name",
            "left_anti",
        )
        validated = validate_rows(
            parse_lines(new_lines, RAW_STUDENTS_SCHEMA),
            lookups.courses(),
            lookups.jobs(),
        )
        is_malformed = F.isnotnull("bad_line")
        return split_by_validation_result(
            validated.filter(~is_malformed), loaded_at, "file_name"
        ) | {
            MALFORMED_TABLE: validated.filter(is_malformed).select(
                "file_name", "bad_line"
            ),
            LEDGER_TABLE: _build_ledger_entries(new_lines, validated),
        }

    append_with_journal(target, build_appends)
    return read_ledger(target)


def read_ledger(target: Store) -> DataFrame:
    """Return one row per loaded file, with line counts by class and the sum of its loaded uuids."""
    return target.read_or_empty(LEDGER_TABLE, StructType.fromDDL(LEDGER_SCHEMA))


def _build_ledger_entries(lines: DataFrame, validated: DataFrame) -> DataFrame:
    counts = validated.groupBy("file_name").agg(
        *(
            F.expr(f"count_if({condition}) AS {name}")
            for name, condition in LINE_CLASSES.items()
        ),
        F.expr("sum(CAST(uuid AS decimal(38, 0))) FILTER (WHERE accepted) AS id_sum"),
    )
    return (
        lines.groupBy("file_name")
        .agg(F.count("*").alias("line_count"))
        .join(counts, "file_name", "left")
        .fillna(0)
        .withColumn("skipped_lines", F.expr(" - ".join(["line_count", *LINE_CLASSES])))
        .select("file_name", *LEDGER_COUNTS, "id_sum")
    )


def load_enrolment_files(
    spark: SparkSession,
    data_dir: str,
    target: Store | None = None,
    loaded_at: datetime = CURRENT_LOAD_TIME,
) -> DataFrame:
    """Backfill the published tables from the archived CSV files and return the file ledger.

    Files are loaded in incremental batches, so an interruption loses at most one batch of work.
    """
    target = target or create_scratch_store(spark)
    lookups = extracts.current(spark, data_dir)
    archive = ParquetStore(spark, data_dir).read("export_lines")
    lines = restore_files(archive, new_scratch_path(spark, "csv"))
    for run in range(BACKFILL_RUNS):
        available_lines = lines.filter(
            F.pmod(F.hash("file_name"), F.lit(BACKFILL_RUNS)) <= run
        )
        load_lines(available_lines, lookups, target, loaded_at)
    return read_ledger(target)
