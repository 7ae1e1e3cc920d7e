"""Individual load steps, run in isolation to show their input alongside their output.

When an extract fails the quality gate, use these to find the step that produces bad values. They
read the legacy extract, which has every known kind of data quality issue, and use the same
expressions as the load.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.convert import to_date, to_float, to_integer
from rollbook.functions.missing import all_present, is_missing
from rollbook.functions.text import extract_json_fields, leading_year, pieces
from rollbook.operators.bags import count_row_occurrences
from rollbook.operators.schema import conform_to_schema, split_columns
from rollbook.runtime import materialize, union_all
from rollbook.sources.store import Store, create_scratch_store
from rollbook.students import cleaning, extracts
from rollbook.students.extracts import CURRENT_LOAD_TIME
from rollbook.students.publishing import build_student_tables
from rollbook.students.schemas import (
    ADDRESS_PARTS,
    ANALYST_COLUMN_ALIASES,
    CLEAN_STUDENTS_SCHEMA,
    COURSE_COUNT_COLUMN,
    HOURS_COLUMN,
    PARSED_STUDENTS_SCHEMA,
    CAREER_PATH_COLUMN,
    STUDENT_COLUMNS,
    STUDENT_TABLES,
)


def _read_raw_students(spark: SparkSession, data_dir: str) -> DataFrame:
    return extracts.legacy(spark, data_dir).students()


def _read_parsed_students(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.parse(_read_raw_students(spark, data_dir))


def _read_clean_students(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean(_read_raw_students(spark, data_dir))


def _split_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    addresses_df = json_extract(spark, data_dir).filter("mailing_address IS NOT NULL")
    return addresses_df.withColumn("pieces", F.split("mailing_address", ","))


def _extract_extra_address_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    extra_parts = F.slice("pieces", len(ADDRESS_PARTS) + 1, F.size("pieces"))
    return _split_addresses(spark, data_dir).withColumn("surplus", extra_parts)


# Reading


def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the current extract's students as the load does, to compare with the legacy extract."""
    return extracts.current(spark, data_dir).students()


def rename_positional(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the legacy students, assigning the schema's column names by position."""
    return _read_raw_students(spark, data_dir)


# Parsing


def json_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the email and mailing address from each row's contact JSON."""
    return _read_raw_students(spark, data_dir).select(
        "uuid", extract_json_fields("contact_info", cleaning.CONTACT_KEYS)
    )


def string_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each address into its comma-separated parts, numbered from 1."""
    exploded_df = _split_addresses(spark, data_dir).select(
        "uuid", F.posexplode("pieces")
    )
    return exploded_df.selectExpr("uuid", "pos + 1 AS piece_number", "col AS piece")


def array_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the address parts after the fourth, which cleaning drops."""
    return _extract_extra_address_parts(spark, data_dir).select(
        "uuid", F.explode("surplus").alias("lost_piece")
    )


def array_to_string(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each address with the text that cleaning drops, or '' if nothing is dropped."""
    lost_text = F.array_join("surplus", ",").alias("lost_text")
    return _extract_extra_address_parts(spark, data_dir).select(
        "uuid", "mailing_address", lost_text
    )


def parse_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each address with its parsed street, city, state and zip code."""
    addresses_df = json_extract(spark, data_dir).select("uuid", "mailing_address")
    return addresses_df.withColumns(pieces("mailing_address", ",", ADDRESS_PARTS))


def extract_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each date of birth with its extracted year string."""
    return _read_raw_students(spark, data_dir).select(
        "uuid", "dob", leading_year("dob").alias("birth_year")
    )


def derive_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the columns derived during parsing, with the source date of birth and address."""
    derived_columns = ("birth_year", *ADDRESS_PARTS, "complete")
    return _read_parsed_students(spark, data_dir).select(
        "uuid", "dob", "mailing_address", *derived_columns
    )


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the composite source columns and the completeness flag from the parsed rows."""
    return _read_parsed_students(spark, data_dir).drop(
        "contact_info", "mailing_address", "complete"
    )


# Quarantining incomplete rows


def flag_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the values in each clean row that are null or NaN after casting."""
    flags = (
        is_missing(field).alias(f"{field.name}_missing")
        for field in CLEAN_STUDENTS_SCHEMA[1:]
    )
    return _read_clean_students(spark, data_dir).select("uuid", *flags)


def profile_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single row with the missing value count for each parsed column."""
    return _read_parsed_students(spark, data_dir).select(
        *(
            F.count_if(is_missing(f)).alias(f"{f.name}_Missing_Count")
            for f in PARSED_STUDENTS_SCHEMA
        )
    )


def quarantine_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each parsed row with its destination: clean or quarantine."""
    destination = F.expr("if(complete, 'clean', 'quarantine') AS destination")
    return _read_parsed_students(spark, data_dir).select(destination, *STUDENT_COLUMNS)


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return only the complete rows, before casting."""
    return (
        _read_parsed_students(spark, data_dir)
        .select(*STUDENT_COLUMNS)
        .filter(all_present(PARSED_STUDENTS_SCHEMA))
    )


def count_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the input, complete and incomplete rows."""
    return _read_parsed_students(spark, data_dir).selectExpr(
        "count(*) AS input_rows",
        "count_if(complete) AS complete_rows",
        "count_if(NOT complete) AS incomplete_rows",
    )


# Type casting


def cast_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw course count with its value cast to an integer."""
    converted = to_integer(COURSE_COUNT_COLUMN).alias("converted")
    return _read_raw_students(spark, data_dir).select(
        "uuid", COURSE_COUNT_COLUMN, converted
    )


def cast_float(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's raw hours with the value cast to a float."""
    return _read_raw_students(spark, data_dir).select(
        "uuid", HOURS_COLUMN, to_float(HOURS_COLUMN).alias("converted")
    )


def cast_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw date of birth with its value cast to a date."""
    return _read_raw_students(spark, data_dir).select(
        "uuid", "dob", to_date("dob").alias("converted")
    )


def cast_string(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the clean rows' dates and integers back to strings in canonical format."""
    strings_df = conform_to_schema(
        _read_clean_students(spark, data_dir), PARSED_STUDENTS_SCHEMA
    )
    return strings_df.select(
        "uuid",
        "dob",
        "birth_year",
        "zipcode",
        "job_id",
        COURSE_COUNT_COLUMN,
        CAREER_PATH_COLUMN,
    )


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform all parsed rows, complete or not, to the student schema's column order and types."""
    return conform_to_schema(
        _read_parsed_students(spark, data_dir), CLEAN_STUDENTS_SCHEMA
    )


# Inspecting values and keys


def filter_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clean rows whose zip code failed to cast, the most common cause of nulls."""
    return _read_clean_students(spark, data_dir).filter(F.isnull("zipcode"))


def column_min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum course count and minimum hours across the clean rows."""
    min_exprs = (
        F.min(name).alias(f"min_{name}") for name in (COURSE_COUNT_COLUMN, HOURS_COLUMN)
    )
    return _read_clean_students(spark, data_dir).select(*min_exprs)


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the clean rows per career path id."""
    return count_row_occurrences(
        _read_clean_students(spark, data_dir).select(CAREER_PATH_COLUMN), "row_count"
    )


def distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct job ids in the clean rows."""
    return _read_clean_students(spark, data_dir).select("job_id").distinct()


def except_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the job ids in the clean rows that are missing from the job lookup table."""
    lookup_keys_df = extracts.legacy(spark, data_dir).jobs().select("job_id")
    return distinct_keys(spark, data_dir).subtract(lookup_keys_df)


def dedup_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop exact duplicates from the raw rows. Distinct rows with the same uuid are all kept."""
    return _read_raw_students(spark, data_dir).distinct()


# Publishing


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the clean rows' study columns with the aliases used by exploratory loads."""
    aliased_columns = (
        F.col(name).alias(alias) for name, alias in ANALYST_COLUMN_ALIASES.items()
    )
    return _read_clean_students(spark, data_dir).select("uuid", *aliased_columns)


def split_vertical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the clean rows into the four student tables and union them, labeled by table name."""
    tables = split_columns(
        materialize(_read_clean_students(spark, data_dir)), STUDENT_TABLES
    )
    combined_df = union_all(
        df.withColumn("table_name", F.lit(name)) for name, df in tables.items()
    )
    return combined_df.select("table_name", *STUDENT_COLUMNS)


def stamp_load_time(
    spark: SparkSession, data_dir: str, loaded_at: datetime = CURRENT_LOAD_TIME
) -> DataFrame:
    """Build the student_information rows, including the load timestamp."""
    return build_student_tables(_read_clean_students(spark, data_dir), loaded_at)[
        "student_information"
    ]


def write_overwrite(
    spark: SparkSession, data_dir: str, target: Store | None = None
) -> DataFrame:
    """Overwrite `students` with the clean rows and read it back to inspect the round trip."""
    return (target or create_scratch_store(spark)).save(
        "students", _read_clean_students(spark, data_dir)
    )


def write_single_partition(
    spark: SparkSession, data_dir: str, target: Store | None = None
) -> DataFrame:
    """Write the career path counts from a single partition, as one file or one transaction."""
    counts_df = value_counts(spark, data_dir)
    return (target or create_scratch_store(spark)).save(
        "path_counts", counts_df, writers=1
    )
