"""Data profiling for the extracts: column statistics, keys and conflicting rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.text import normalize_text
from rollbook.operators import bags, profiling, sketches
from rollbook.operators.candidate_keys import find_minimal_keys
from rollbook.operators.groups import with_group_totals
from rollbook.operators.skew import filter_by_keys
from rollbook.runtime import union_all
from rollbook.students import cleaning, extracts
from rollbook.students.schemas import (
    ADDRESS_PARTS,
    COURSE_COUNT_COLUMN,
    HOURS_COLUMN,
    CAREER_PATH_COLUMN,
    STUDENT_ATTRIBUTES,
    STUDENT_COLUMNS,
)

# A value that occurs in more than this share of rows is probably a placeholder or a hot key.
FREQUENT_SHARE = 1 / 500

# Minimum distinctness of a candidate key, as a percentage of the distinct rows.
CANDIDATE_KEY_MIN_PERCENT = 90


def cleaning_stages(parsed: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Return each row as 'parsed', 'quarantined' and 'clean' structs, null where not applicable."""
    row_struct = F.struct(*STUDENT_COLUMNS)
    is_complete = F.col("complete")
    as_text = parsed.withColumns(
        {"parsed": row_struct, "quarantined": F.when(~is_complete, row_struct)}
    )
    typed = cleaning.cast_columns(as_text).withColumn(
        "clean", F.when(is_complete, row_struct)
    )
    return typed.select(*passthrough_columns, "parsed", "quarantined", "clean")


def profile_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each column's type and missing count for the sources and every cleaning stage."""
    extract = extracts.current(spark, data_dir)
    parsed = cleaning.parse(
        extract.students().withColumn("raw_students", F.struct("*"))
    )
    student_profile = profiling.missing_counts_of_views(
        cleaning_stages(parsed, "raw_students")
    )
    lookups = {"raw_courses": extract.courses(), "raw_jobs": extract.jobs()}
    return student_profile.unionByName(profiling.missing_counts(lookups)).drop(
        "position"
    )


def text_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile text issues that null counts miss: empty, padded, unusual or overlong values."""
    parsed = cleaning.parse(extracts.current(spark, data_dir).students())
    return profiling.text_profile(parsed.select(*STUDENT_ATTRIBUTES))


def numeric_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for the numeric columns of the clean legacy students."""
    students = cleaning.clean(extracts.legacy(spark, data_dir).students())
    return profiling.numeric_profile(
        students.select("birth_year", COURSE_COUNT_COLUMN, HOURS_COLUMN)
    )


def value_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the legacy extract's date, zip code and number formats to guide type conversion."""
    parsed = cleaning.parse(extracts.legacy(spark, data_dir).students())
    columns = [
        "dob",
        "zipcode",
        "job_id",
        COURSE_COUNT_COLUMN,
        CAREER_PATH_COLUMN,
        HOURS_COLUMN,
    ]
    return profiling.format_profile(parsed.select(columns))


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each parsed column's cardinality, for extracts too large for exact counts."""
    parsed = cleaning.parse(extracts.current(spark, data_dir).students())
    counts = sketches.approx_distinct_counts(parsed.select(*STUDENT_COLUMNS))
    return profiling.fill_missing_profile_rows(
        counts, STUDENT_COLUMNS, zeroed=counts.columns[1:]
    )


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unusually frequent values, which may be placeholders or hot keys."""
    parsed = cleaning.parse(extracts.current(spark, data_dir).students())
    columns = ["name", "dob", "email_address", "street", "zipcode", "job_id"]
    return sketches.frequent_values(parsed.select(columns), FREQUENT_SHARE)


def key_multiplicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per key in each source table, distinguishing exact duplicates from conflicts."""
    extract = extracts.current(spark, data_dir)
    students, courses, jobs = extract.tables()
    counts_by_table = {
        "raw_students": bags.near_unique_key_multiplicity(students, "uuid"),
        "raw_courses": bags.key_multiplicity(courses, "career_path_id"),
        "raw_jobs": bags.key_multiplicity(jobs, "job_id"),
    }
    return union_all(
        df.select(F.lit(name).alias("table_name"), "*")
        for name, df in counts_by_table.items()
    )


def discover_candidate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find minimal column sets that are nearly unique across student rows."""
    parsed = cleaning.parse(extracts.current(spark, data_dir).students())
    personal_details = parsed.select(
        "uuid", "name", "dob", "sex", "email_address", *ADDRESS_PARTS
    )
    return find_minimal_keys(personal_details, CANDIDATE_KEY_MIN_PERCENT)


def conflicting_student_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find columns with conflicting values among rows that share a uuid.

    Duplicate uuids are detected from the uuid column alone, and only their rows are parsed.
    """
    raw = extracts.current(spark, data_dir).students()
    duplicate_key_rows = filter_by_keys(raw, bags.find_duplicate_keys(raw, "uuid"))
    return (
        cleaning.parse(duplicate_key_rows)
        .unpivot("uuid", STUDENT_ATTRIBUTES, "column_name", "value")
        .distinct()
        .groupBy("uuid", "column_name")
        .agg(
            F.count("*").alias("variants"),
            F.max(F.isnull("value")).alias("has_null"),
            F.min("value").alias("least_value"),
            F.max("value").alias("greatest_value"),
        )
        .filter("variants > 1")
    )


def zipcode_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find zip codes that map to multiple (city, state) pairs and flag the most frequent pair."""
    students = cleaning.clean(extracts.current(spark, data_dir).students())
    location_counts = (
        students.groupBy(
            "zipcode",
            normalize_text("city").alias("city"),
            normalize_text("state").alias("state"),
        )
        .agg(F.count("*").alias("row_count"))
        .filter("zipcode IS NOT NULL")
    )
    sort_key = F.struct((-F.col("row_count")).alias("fewer_rows"), "city", "state")
    aggregates = {"zipcode_rows": F.sum("row_count"), "best": F.min(sort_key)}
    return (
        with_group_totals(location_counts, ["zipcode"], **aggregates)
        .filter("row_count < zipcode_rows")
        .select(
            *location_counts.columns,
            "zipcode_rows",
            (sort_key == F.col("best")).alias("is_usual")
        )
    )
