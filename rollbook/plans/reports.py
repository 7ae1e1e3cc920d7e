"""Listings and reports on the clean students of the current extract."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.missing import finite_or_null
from rollbook.functions.text import normalize_text
from rollbook.operators.bags import count_row_occurrences
from rollbook.operators.groups import top_per_group, with_share_and_rank
from rollbook.operators.lookups import join_lookup, deduplicate_lookup
from rollbook.operators.ordering import top_n_rows, with_row_number
from rollbook.operators.quantiles import values_at_ranks
from rollbook.runtime import checkpoint, materialize
from rollbook.sources.store import Store, create_scratch_store
from rollbook.students import cleaning, extracts
from rollbook.students.schemas import (
    COURSE_COUNT_COLUMN,
    HOURS_COLUMN,
    CAREER_PATH_COLUMN,
    STUDENT_COLUMNS,
)

PREVIEW_ROWS = 20
TOP_STUDENTS = 10

# Hours more than this many interquartile ranges below Q1 or above Q3 are outliers.
IQR_MULTIPLIER = 1.5

HOURS_PERCENTILES = (5, 25, 50, 75, 95, 99)

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def _read_clean_students(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean(extracts.current(spark, data_dir).students())


def _read_student_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return (uuid, career path, hours) for students with a career path and finite hours."""
    students = _read_clean_students(spark, data_dir).select(
        "uuid", CAREER_PATH_COLUMN, finite_or_null(HOURS_COLUMN).alias(HOURS_COLUMN)
    )
    return students.dropna()


def count_per_path(students: DataFrame) -> DataFrame:
    """Count rows per career path, sorted by ascending id with nulls first."""
    return count_row_occurrences(
        students.select(CAREER_PATH_COLUMN), "student_count"
    ).orderBy(CAREER_PATH_COLUMN)


def students_per_career_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count complete student records per career path."""
    return count_per_path(_read_clean_students(spark, data_dir))


def sort_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign row numbers to all students, ordered by career path, uuid and name."""
    sort_columns = [CAREER_PATH_COLUMN, "uuid", "name"]
    return with_row_number(
        _read_clean_students(spark, data_dir).select(sort_columns), sort_columns
    )


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 students in a deterministic order, independent of the input layout."""
    return top_n_rows(
        _read_clean_students(spark, data_dir), PREVIEW_ROWS, STUDENT_COLUMNS
    )


def student_roster(
    spark: SparkSession, data_dir: str, target: Store | None = None
) -> DataFrame:
    """Write a denormalized table of student rows joined to their job and career path."""
    raw, courses, jobs = extracts.current(spark, data_dir).tables()
    with_job = join_lookup(cleaning.clean(raw), "job_id", jobs, "job_id")
    roster = join_lookup(
        with_job, CAREER_PATH_COLUMN, courses, "career_path_id"
    ).select(
        *("uuid", "name", "birth_year", "sex"),
        *("job_id", "job_category", "avg_salary"),
        *(CAREER_PATH_COLUMN, "career_path_name", "hours_to_complete"),
        *(COURSE_COUNT_COLUMN, HOURS_COLUMN),
    )
    return (target or create_scratch_store(spark)).save("student_roster", roster)


def career_path_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare hours studied with hours required per career path, including paths with no students."""
    extract = extracts.current(spark, data_dir)
    courses = extract.courses()
    students = cleaning.clean(extract.students()).select(
        CAREER_PATH_COLUMN, finite_or_null(HOURS_COLUMN).alias("hours")
    )
    progress = (
        join_lookup(students, CAREER_PATH_COLUMN, courses, "career_path_id")
        .groupBy(F.col(CAREER_PATH_COLUMN).alias("career_path_id"))
        .agg(
            F.count("*").alias("student_count"),
            F.count("hours").alias("timed_count"),
            F.avg("hours").alias("mean_hours"),
            F.expr("count_if(double(hours) >= hours_to_complete) AS finished_count"),
        )
    )
    return (
        deduplicate_lookup(courses, "career_path_id")
        .join(progress, "career_path_id", "left")
        .fillna(0, ["student_count", "timed_count", "finished_count"])
        .withColumn("finished_share", F.try_divide("finished_count", "timed_count"))
    )


def job_path_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate student counts, salary and hours by job category and career path, with subtotals."""
    extract = extracts.current(spark, data_dir)
    students = join_lookup(
        cleaning.clean(extract.students()), "job_id", extract.jobs(), "job_id"
    )
    measures = {
        "student_count": F.count("*"),
        "distinct_students": F.count_distinct("uuid"),
        "mean_salary": F.avg("avg_salary"),
        "mean_hours": F.avg(finite_or_null(HOURS_COLUMN)),
    }
    grouping_level = F.expr(
        "elt(int(grouping_id()) + 1, 'job_and_path', 'job', 'path', 'all') AS level"
    )
    return (
        students.cube("job_category", CAREER_PATH_COLUMN)
        .agg(
            grouping_level, *(measure.alias(name) for name, measure in measures.items())
        )
        .select("level", "job_category", CAREER_PATH_COLUMN, *measures)
    )


def birth_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report mean courses, mean hours and the most common career path per birth year and sex."""
    per_path = (
        _read_clean_students(spark, data_dir)
        .withColumn(HOURS_COLUMN, finite_or_null(HOURS_COLUMN))
        .groupBy("birth_year", "sex", CAREER_PATH_COLUMN)
        .agg(
            F.count("*").alias("students"),
            F.sum(COURSE_COUNT_COLUMN).alias("courses"),
            F.count(COURSE_COUNT_COLUMN).alias("with_courses"),
            F.sum(HOURS_COLUMN).alias("hours"),
            F.count(HOURS_COLUMN).alias("with_hours"),
        )
    )
    sort_key = F.when(
        F.isnotnull(CAREER_PATH_COLUMN),
        F.struct(-F.col("students"), CAREER_PATH_COLUMN),
    )
    return per_path.groupBy("birth_year", "sex").agg(
        F.sum("students").alias("student_count"),
        F.try_divide(F.sum("courses"), F.sum("with_courses")).alias("mean_courses"),
        F.try_divide(F.sum("hours"), F.sum("with_hours")).alias("mean_hours"),
        F.min_by(CAREER_PATH_COLUMN, sort_key).alias("top_path_id"),
    )


def students_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count students and households per city, with each city's share and rank within its state."""
    city_counts = (
        _read_clean_students(spark, data_dir)
        .withColumns(
            {name: normalize_text(name) for name in ("street", "city", "state")}
        )
        .groupBy("state", "city")
        .agg(
            F.count_distinct("uuid").alias("student_count"),
            F.count_distinct(F.struct("street", "zipcode")).alias("household_count"),
        )
    )
    return with_share_and_rank(
        city_counts,
        ["state"],
        "student_count",
        share="share_of_state",
        rank="rank_in_state",
    )


def top_students_per_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten students by study hours for each career path."""
    max_hours = (
        _read_student_hours(spark, data_dir)
        .groupBy(CAREER_PATH_COLUMN, "uuid")
        .agg(F.max(HOURS_COLUMN).alias(HOURS_COLUMN))
    )
    top_students = top_per_group(
        max_hours, [CAREER_PATH_COLUMN], [F.desc(HOURS_COLUMN), "uuid"], TOP_STUDENTS
    )
    return top_students.select(CAREER_PATH_COLUMN, "position", "uuid", HOURS_COLUMN)


def hours_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find study hours that pass validation but are IQR outliers, using exact quartiles per path."""
    students = checkpoint(_read_student_hours(spark, data_dir))
    quartiles = values_at_ranks(
        count_row_occurrences(
            students.select(CAREER_PATH_COLUMN, F.col(HOURS_COLUMN).cast("double"))
        ),
        CAREER_PATH_COLUMN,
        HOURS_COLUMN,
        "copies",
        q1=lambda size: F.ceil(size / 4),
        q3=lambda size: F.ceil(3 * size / 4),
    )
    outlier_side = F.expr(
        f"""CASE WHEN {HOURS_COLUMN} < q1 - {IQR_MULTIPLIER}D * (q3 - q1) THEN 'low'
                 WHEN {HOURS_COLUMN} > q3 + {IQR_MULTIPLIER}D * (q3 - q1) THEN 'high' END"""
    )
    return (
        students.join(materialize(quartiles), CAREER_PATH_COLUMN)
        .select(
            "uuid",
            CAREER_PATH_COLUMN,
            HOURS_COLUMN,
            "q1",
            "q3",
            outlier_side.alias("side"),
        )
        .filter("side IS NOT NULL")
    )


def approx_hours_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of study hours per career path, as a basis for range checks."""
    probabilities = [percent / 100 for percent in HOURS_PERCENTILES]
    return (
        _read_student_hours(spark, data_dir)
        .groupBy(CAREER_PATH_COLUMN)
        .agg(
            F.count("*").alias("value_count"),
            F.percentile_approx(HOURS_COLUMN, probabilities, QUANTILE_ACCURACY).alias(
                "approx_hours"
            ),
        )
        .withColumn("percent", F.lit(list(HOURS_PERCENTILES)))
        .select(
            CAREER_PATH_COLUMN,
            "value_count",
            F.inline(F.arrays_zip("percent", "approx_hours")),
        )
        .select(CAREER_PATH_COLUMN, "percent", "value_count", "approx_hours")
    )
