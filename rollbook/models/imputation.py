"""Impute the two most frequently missing fields: study hours and career path."""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.missing import finite_or_null
from rollbook.functions.text import normalize_text
from rollbook.models.evaluation import Learned, is_held_out
from rollbook.operators.classifiers import with_likeliest_label
from rollbook.operators.groups import join_null_safe
from rollbook.operators.lookups import join_lookup, flag_lookup_matches
from rollbook.operators.quantiles import medians
from rollbook.runtime import checkpoint, materialize
from rollbook.sources.store import Store
from rollbook.students import cleaning, extracts
from rollbook.students.changes import drop_null_uuids
from rollbook.students.schemas import (
    COURSE_COUNT_COLUMN,
    HOURS_COLUMN,
    CAREER_PATH_COLUMN,
)

# Bucket birth years into five-year bands. Implausible years map to null.
AGE_BAND = (
    "CASE WHEN birth_year BETWEEN 1920 AND 2030 THEN (birth_year - 1980) DIV 5 END"
)

HOURS_FEATURES = ("courses", "path_length", "age_band")

# Regression terms for ln(1 + hours). Null terms are filled with 0, and missing-value indicators
# compensate.
HOURS_TERMS = (
    "ln(1 + courses)",
    "1 / (1 + courses)",
    "int(courses IS NULL)",
    "ln(path_length)",
    "ln(path_length) / (1 + courses)",
    "int(path_length IS NULL)",
    "int(path_length IS NULL) / (1 + courses)",
    "tanh(age_band / 4)",
)

# The log of the largest 32-bit float. Capping at this value keeps predictions finite.
MAX_LOG_HOURS = 88


def _prepare_students(raw_df: DataFrame) -> DataFrame:
    typed_df = cleaning.cast_without_contact(drop_null_uuids(raw_df))
    return typed_df.withColumns(
        {"held_out": is_held_out(), "age_band": F.expr(AGE_BAND)}
    )


def train_study_hours_model(raw_df: DataFrame, courses_df: DataFrame) -> Learned:
    """Train a model and predict hours from course count and path length, falling back to age."""
    features_df = checkpoint(
        join_lookup(
            _prepare_students(raw_df), CAREER_PATH_COLUMN, courses_df, "career_path_id"
        ).select(
            "uuid",
            "held_out",
            F.when(F.col(HOURS_COLUMN) >= 0, finite_or_null(HOURS_COLUMN)).alias(
                "observed_hours"
            ),
            COURSE_COUNT_COLUMN,
            F.expr(
                f"CASE WHEN {COURSE_COUNT_COLUMN} >= 0 THEN double({COURSE_COUNT_COLUMN}) END AS courses"
            ),
            F.expr(
                "CASE WHEN hours_to_complete > 0 THEN hours_to_complete END AS path_length"
            ),
            "age_band",
        )
    )
    train_df = checkpoint(
        features_df.filter("NOT held_out AND observed_hours IS NOT NULL")
        .groupBy(
            COURSE_COUNT_COLUMN, *HOURS_FEATURES, F.col("observed_hours").alias("hours")
        )
        .agg(F.count("*").alias("copies"))
    )
    scored_df = features_df.withColumn("predicted_hours", _fit_hours_model(train_df))
    filled_hours = F.coalesce("observed_hours", "predicted_hours").alias("filled_hours")
    return Learned(
        scored_df.select(
            "uuid", "held_out", "observed_hours", "predicted_hours", filled_hours
        ),
        {"study_hours_error": _evaluate_hours_model(scored_df, train_df)},
    )


def _median_hours(train_df: DataFrame, *group_keys: Column) -> DataFrame:
    """Return exact median hours as (group, median, size). Each row counts under every group key."""
    exploded_df = train_df.withColumn("group", F.explode(F.array(*group_keys)))
    counts_df = exploded_df.groupBy("group", "hours").agg(
        F.sum("copies").alias("copies")
    )
    return medians(checkpoint(counts_df), "group", "hours", "copies")


def _fit_hours_model(train_df: DataFrame) -> Column:
    """Fit a log-linear model and return its prediction expression.

    The target is the median hours per feature combination, which is robust to outliers. Unlike
    the training rows, rows with missing hours usually have no path either, so each row is also
    used with its path masked, its course count masked, and both masked.
    """
    feature_subsets = [
        ("courses", "path_length"),
        ("courses", "age_band"),
        ("path_length",),
        ("age_band",),
    ]
    group_keys = (
        F.struct(
            *(
                F.when(F.lit(name in subset), F.col(name)).alias(name)
                for name in HOURS_FEATURES
            )
        )
        for subset in feature_subsets
    )
    terms = [f"coalesce(double({term}), 0)" for term in HOURS_TERMS]
    medians_df = checkpoint(
        _median_hours(train_df, *group_keys)
        .selectExpr("group.*", "size AS weight", "log1p(median) AS label")
        .withColumn("features", array_to_vector(F.array(*map(F.expr, terms))))
    )
    min_label, max_label = medians_df.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        return F.expm1(F.lit(min_label))
    model = LinearRegression(weightCol="weight", solver="normal", regParam=1e-4).fit(
        medians_df
    )
    coefficients = model.coefficients.toArray().tolist()
    weighted_sum_sql = " + ".join(
        f"{coef!r}D * {term}" for coef, term in zip(coefficients, terms, strict=True)
    )
    return F.expr(
        f"expm1(greatest(0, least({MAX_LOG_HOURS}, {model.intercept!r}D + {weighted_sum_sql})))"
    )


def _evaluate_hours_model(scored_df: DataFrame, train_df: DataFrame) -> DataFrame:
    """Compute held-out mean absolute error for the model and a median-per-course-count baseline."""
    group_keys = (
        F.expr(f"struct(false AS is_overall, {COURSE_COUNT_COLUMN})"),
        F.expr(f"struct(true AS is_overall, int(NULL) AS {COURSE_COUNT_COLUMN})"),
    )
    medians_df = materialize(
        _median_hours(train_df, *group_keys).select("group.*", "median")
    )
    overall_median = medians_df.filter("is_overall").agg(F.min("median")).scalar()
    held_out_df = scored_df.filter("held_out AND observed_hours IS NOT NULL")
    return (
        join_null_safe(
            held_out_df,
            medians_df.filter("NOT is_overall"),
            [COURSE_COUNT_COLUMN],
            "left",
        )
        .withColumn("baseline", F.coalesce("median", overall_median))
        .selectExpr(
            "count(*) AS held_out_rows",
            "avg(abs(observed_hours - predicted_hours)) AS model_error",
            "avg(abs(double(observed_hours) - baseline)) AS baseline_error",
        )
    )


def impute_study_hours(
    spark: SparkSession, data_dir: str, report_store: Store | None = None
) -> DataFrame:
    """Impute missing study hours so the affected students don't have to be dropped."""
    extract = extracts.current(spark, data_dir)
    return train_study_hours_model(extract.students(), extract.courses()).reported(
        report_store
    )


def train_career_path_model(
    raw_df: DataFrame, courses_df: DataFrame, jobs_df: DataFrame
) -> Learned:
    """Train a classifier and predict each row's career path from job category and age band."""
    flagged_df = flag_lookup_matches(
        _prepare_students(raw_df),
        CAREER_PATH_COLUMN,
        courses_df,
        "career_path_id",
        "path_known",
    )
    features_df = checkpoint(
        join_lookup(flagged_df, "job_id", jobs_df, "job_id").select(
            "uuid",
            "held_out",
            F.expr(
                f"CASE WHEN path_known THEN {CAREER_PATH_COLUMN} END AS observed_path_id"
            ),
            "job_id",
            normalize_text("job_category").alias("job_category"),
            "age_band",
        )
    )
    train_df = features_df.filter("NOT held_out AND observed_path_id IS NOT NULL")
    scored_df = with_likeliest_label(
        features_df,
        train_df,
        ["job_category", "age_band"],
        "observed_path_id",
        "predicted_path_id",
    )
    return Learned(
        scored_df.select("uuid", "held_out", "observed_path_id", "predicted_path_id"),
        {"career_path_accuracy": _evaluate_path_model(scored_df, train_df)},
    )


def _evaluate_path_model(scored_df: DataFrame, train_df: DataFrame) -> DataFrame:
    """Compute held-out accuracy for the model and a baseline of the most frequent path per job."""
    most_frequent_path = F.mode("observed_path_id", deterministic=True).alias(
        "commonest"
    )
    confusion_counts_df = (
        scored_df.filter("held_out AND observed_path_id IS NOT NULL")
        .groupBy("job_id", "observed_path_id", "predicted_path_id")
        .agg(F.count("*").alias("rows"))
    )
    return (
        join_null_safe(
            confusion_counts_df,
            train_df.groupBy("job_id").agg(most_frequent_path),
            ["job_id"],
            "left",
        )
        .withColumn(
            "baseline",
            F.coalesce("commonest", train_df.agg(most_frequent_path).scalar()),
        )
        .selectExpr(
            "coalesce(sum(rows), 0) AS held_out_rows",
            "sum(rows * int(observed_path_id = predicted_path_id)) / sum(rows) AS model_accuracy",
            "sum(rows * int(observed_path_id = baseline)) / sum(rows) AS baseline_accuracy",
        )
    )


def impute_career_path(
    spark: SparkSession, data_dir: str, report_store: Store | None = None
) -> DataFrame:
    """Suggest a career path for students without a valid one, based on similar students."""
    return train_career_path_model(
        *extracts.current(spark, data_dir).tables()
    ).reported(report_store)
