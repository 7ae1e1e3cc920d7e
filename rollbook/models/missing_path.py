"""Model which students tend to have a missing career path, the leading cause of quarantine."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.calendar import decade
from rollbook.functions.text import normalize_text
from rollbook.models.evaluation import Learned, is_held_out
from rollbook.operators.classifiers import fit_logit
from rollbook.operators.lookups import join_lookup
from rollbook.sources.store import Store
from rollbook.students import cleaning, extracts
from rollbook.students.changes import drop_null_uuids
from rollbook.students.schemas import CAREER_PATH_COLUMN


def train_missing_path_model(raw_df: DataFrame, jobs_df: DataFrame) -> Learned:
    """Fit a logistic regression on sex, birth decade and job category, and score every row."""
    label_columns = {
        "held_out": is_held_out(),
        "path_missing": F.isnull(CAREER_PATH_COLUMN),
    }
    features = {
        "sex": normalize_text("sex"),
        "birth_decade": decade("birth_year"),
        "job_category": normalize_text("job_category"),
    }
    students_df = cleaning.cast_without_contact(
        drop_null_uuids(raw_df).withColumns(label_columns)
    )
    features_df = join_lookup(students_df, "job_id", jobs_df, "job_id").withColumns(
        features
    )

    model = fit_logit(
        features_df.filter("NOT held_out"), list(features), "path_missing", penalty=4.0
    )
    scored_df = model.scored(features_df, "probability")
    odds_ratios_df = model.effects.selectExpr(
        "input", "value", "exp(effect) AS odds_ratio"
    )
    return Learned(
        scored_df.select("uuid", "held_out", "path_missing", "probability"),
        {
            "missing_path_log_loss": _evaluate_log_loss(scored_df),
            "missing_path_effects": odds_ratios_df,
        },
    )


def _evaluate_log_loss(scored_df: DataFrame) -> DataFrame:
    """Compute held-out log loss for the model and a baseline.

    The baseline predicts each birth decade's smoothed missing rate in the training set.
    """
    held_out = F.col("held_out")
    missing = F.col("path_missing")
    likelihood = F.when(missing, F.col("probability")).otherwise(
        1 - F.col("probability")
    )
    smoothed_rate = (F.count_if(~held_out & missing) + 1) / (F.count_if(~held_out) + 2)
    baseline_log_likelihood = F.count_if(held_out & missing) * F.ln(smoothed_rate)
    baseline_log_likelihood += F.count_if(held_out & ~missing) * F.ln(1 - smoothed_rate)
    decade_stats_df = scored_df.groupBy("birth_decade").agg(
        F.count_if(held_out).alias("rows"),
        F.sum(F.when(held_out, F.ln(likelihood))).alias("model"),
        baseline_log_likelihood.alias("baseline"),
    )

    def log_loss(name: str) -> Column:
        return F.try_divide(-F.sum(name), F.sum("rows")).alias(f"{name}_log_loss")

    return decade_stats_df.agg(
        F.sum("rows").alias("held_out_rows"), log_loss("model"), log_loss("baseline")
    )


def missingness_model(
    spark: SparkSession, data_dir: str, report_store: Store | None = None
) -> DataFrame:
    """Predict the probability of a missing career path from each student's job, age and sex."""
    extract = extracts.current(spark, data_dir)
    return train_missing_path_model(extract.students(), extract.jobs()).reported(
        report_store
    )
