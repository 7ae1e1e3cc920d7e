"""Missing data analysis: null patterns, missing rates by segment and bias correction."""

from itertools import product

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.functions.calendar import decade
from rollbook.functions.missing import null_pattern
from rollbook.functions.text import normalize_text
from rollbook.operators.groups import (
    sample_per_group,
    fill_missing_groups,
    with_group_totals,
)
from rollbook.operators.raking import rake
from rollbook.students import cleaning, extracts
from rollbook.students.schemas import (
    COURSE_COUNT_COLUMN,
    HOURS_COLUMN,
    CAREER_PATH_COLUMN,
    STUDENT_COLUMNS,
)

DIMENSIONS = ("sex", "state", "job_id", "birth_decade")
OFTEN_MISSING_COLUMNS = (
    COURSE_COUNT_COLUMN,
    CAREER_PATH_COLUMN,
    HOURS_COLUMN,
    "email_address",
)

SAMPLE_ROWS_PER_PATTERN = 50
RAKING_ITERATIONS = 10


def _read_parsed_students(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.parse(extracts.current(spark, data_dir).students())


def missing_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequency of each combination of missing fields."""
    counts = (
        _read_parsed_students(spark, data_dir)
        .groupBy(
            F.when(~F.col("complete"), null_pattern(STUDENT_COLUMNS)).alias("pattern")
        )
        .agg(F.count("*").alias("row_count"))
    )
    # 14 columns allow at most 2^14 patterns, so an unpartitioned window is safe.
    global_window = Window.partitionBy()
    quarantined_count = F.sum(F.when(F.isnotnull("pattern"), F.col("row_count"))).over(
        global_window
    )
    return counts.select(
        "pattern",
        F.size(F.split("pattern", ",")).alias("missing_columns"),
        "row_count",
        F.try_divide("row_count", quarantined_count).alias("share_of_quarantine"),
        F.try_divide("row_count", F.sum("row_count").over(global_window)).alias(
            "share_of_input"
        ),
    ).filter("pattern IS NOT NULL")


def _count_by_segment(parsed: DataFrame, **conditions: str) -> DataFrame:
    """Count total rows and rows matching each SQL condition, per dimension and segment."""
    segment_exprs = {
        "state": normalize_text("state"),
        "job_id": F.col("job_id").cast("string"),
        "birth_decade": decade("birth_year").cast("string"),
    }
    flags = F.struct(
        *(F.expr(condition).alias(name) for name, condition in conditions.items())
    )
    count_exprs = (F.count_if(f"flags.{name}").alias(name) for name in conditions)
    return (
        cleaning.cast_columns(parsed.withColumn("flags", flags))
        .withColumns(segment_exprs)
        .unpivot("flags", DIMENSIONS, "dimension", "segment")
        .groupBy("dimension", "segment")
        .agg(F.count("*").alias("row_count"), *count_exprs)
    )


def missing_rate_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of quarantined rows by sex, state, job and birth decade."""
    counts = _count_by_segment(
        _read_parsed_students(spark, data_dir),
        incomplete_rows="NOT complete",
        no_path_rows=f"{CAREER_PATH_COLUMN} IS NULL",
    )
    return counts.withColumn("incomplete_share", F.expr("incomplete_rows / row_count"))


def missingness_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a chi-square test of independence between each field's missingness and each dimension."""
    counts = _count_by_segment(
        _read_parsed_students(spark, data_dir),
        **{name: f"{name} IS NULL" for name in OFTEN_MISSING_COLUMNS},
    )
    cells = counts.filter("segment IS NOT NULL").unpivot(
        ["dimension", "row_count"], OFTEN_MISSING_COLUMNS, "column_name", "missing"
    )
    keys = ["column_name", "dimension"]
    with_missing_rate = with_group_totals(
        cells, keys, rate=F.sum("missing") / F.sum("row_count")
    )

    # A segment's null and non-null counts deviate equally from expected, so one term covers both.
    chi_square_term = (
        "try_divide(pow(missing - row_count * rate, 2), row_count * rate * (1 - rate))"
    )
    test_stats = (
        with_missing_rate.groupBy(keys)
        .agg(
            F.sum("row_count").alias("row_count"),
            F.count("*").alias("segments"),
            F.expr(
                f"CASE WHEN count(*) > 1 THEN sum({chi_square_term}) END AS chi_square"
            ),
        )
        .withColumn("cramers_v", F.expr("sqrt(chi_square / row_count)"))
    )
    expected_groups = list(product(OFTEN_MISSING_COLUMNS, DIMENSIONS))
    return fill_missing_groups(
        test_stats, keys, expected_groups, zeroed=["row_count", "segments"]
    )


def quarantine_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of quarantined rows, stratified by null pattern."""
    quarantined = (
        cleaning.incomplete_rows(_read_parsed_students(spark, data_dir))
        .distinct()
        .withColumn("pattern", null_pattern(STUDENT_COLUMNS))
    )
    # There are at most 2^14 patterns, so the counts are safe to broadcast.
    pattern_counts = quarantined.groupBy("pattern").agg(
        F.count("*").alias("pattern_rows")
    )
    sample = sample_per_group(quarantined, ["pattern"], SAMPLE_ROWS_PER_PATTERN)
    return sample.join(F.broadcast(pattern_counts), "pattern").select(
        *pattern_counts.columns, *STUDENT_COLUMNS
    )


def reweight_complete_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute raking weights so complete rows match all students by sex, birth decade and job."""
    margins = ["sex", "birth_decade", "job_id"]
    cells = (
        cleaning.cast_columns(_read_parsed_students(spark, data_dir))
        .withColumn("birth_decade", decade("birth_year"))
        .groupBy(margins)
        .agg(
            F.count("*").alias("all_rows"),
            F.count_if("complete").alias("complete_rows"),
        )
        .dropna()
    )
    return rake(cells, margins, "complete_rows", "all_rows", RAKING_ITERATIONS)
