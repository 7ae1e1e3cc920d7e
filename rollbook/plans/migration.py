"""Migration of legacy students into the published student tables."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.operators.skew import find_hot_keys, salted_join
from rollbook.plans.identity import find_name_matches
from rollbook.plans.incremental import append_clean_students, bootstrap_if_empty
from rollbook.plans.recovery import validate_rows
from rollbook.runtime import materialize, run_concurrently
from rollbook.sources.store import Store, create_scratch_store
from rollbook.students import extracts
from rollbook.students.extracts import CURRENT_LOAD_TIME, Extract
from rollbook.students.publishing import CleanExtract, read_table
from rollbook.students.schemas import STUDENT_COLUMNS

OUTCOMES_TABLE = "legacy_outcomes"
REVIEW_TABLE = "legacy_review"

MIGRATION_TIME = CURRENT_LOAD_TIME + timedelta(days=1)


def migrate(
    legacy: DataFrame, current: Extract, target: Store, loaded_at: datetime
) -> DataFrame:
    """Append new, valid legacy students and record an outcome for every legacy uuid.

    A uuid's best matches are the current uuids with the same birth date and the closest names. Its
    outcome is 'matched' with one best match, 'ambiguous' with several, 'rejected' if none of its
    rows pass validation, 'id_taken' if a current student has that uuid, and otherwise 'added'.

    Returns the `legacy_outcomes` table. Legacy rows that are not added are written unmodified to
    `legacy_review`. The migration is safe to interrupt or rerun at any point.
    """
    students, courses, jobs = current.tables()
    validated, best_matches, hot_keys = run_concurrently(
        target.spark,
        lambda: validate_rows(
            legacy.withColumn("original", F.struct("*")), courses, jobs
        ),
        lambda: materialize(_find_best_matches(find_name_matches(legacy, students))),
        lambda: find_hot_keys(legacy, "uuid"),
    )
    outcomes = materialize(_classify_outcomes(validated, best_matches, students))
    with_outcome = salted_join(
        validated, outcomes.select("uuid", "outcome"), "uuid", hot_keys, "left"
    )
    is_added = F.expr("accepted AND outcome <=> 'added'")
    append_clean_students(
        with_outcome.filter(is_added).select(*STUDENT_COLUMNS), target, loaded_at
    )

    target_counts = read_table(target, "student_information").groupBy("uuid").count()
    outcome_report = outcomes.join(target_counts, "uuid", "left").selectExpr(
        "uuid AS legacy_uuid",
        "outcome",
        "CASE outcome WHEN 'matched' THEN partner WHEN 'added' THEN uuid END AS uuid",
        "partner_count",
        "if(outcome = 'added', zeroifnull(count), 0) AS added_rows",
    )
    review_rows = with_outcome.filter(~is_added).select(
        "original.*", "outcome", "reasons"
    )
    target.overwrite_all({OUTCOMES_TABLE: outcome_report, REVIEW_TABLE: review_rows})
    return target.read(OUTCOMES_TABLE, outcome_report.schema)


def _find_best_matches(matches: DataFrame) -> DataFrame:
    """Return (uuid, partner_count, partner) per matched legacy uuid, at its minimum edit distance."""
    return (
        matches.groupBy("legacy_uuid", "distance")
        .agg(F.count("*").alias("partner_count"), F.min("uuid").alias("partner"))
        .groupBy(F.col("legacy_uuid").alias("uuid"))
        .agg(
            *(
                F.min_by(name, "distance").alias(name)
                for name in ("partner_count", "partner")
            )
        )
    )


def _classify_outcomes(
    validated: DataFrame, best_matches: DataFrame, students: DataFrame
) -> DataFrame:
    existing_uuids = (
        students.select("uuid").distinct().withColumn("is_taken", F.lit(True))
    )
    return (
        validated.filter("uuid IS NOT NULL")
        .groupBy("uuid")
        .agg(F.bool_or("accepted").alias("is_sound"))
        .join(best_matches, "uuid", "left")
        .join(existing_uuids, "uuid", "left")
        .selectExpr(
            "uuid",
            "partner",
            "zeroifnull(partner_count) AS partner_count",
            """CASE WHEN partner_count = 1 THEN 'matched'
                    WHEN partner_count > 1 THEN 'ambiguous'
                    WHEN NOT is_sound THEN 'rejected'
                    WHEN is_taken THEN 'id_taken'
                    ELSE 'added' END AS outcome""",
        )
    )


def migrate_legacy_students(
    spark: SparkSession,
    data_dir: str,
    target: Store | None = None,
    loaded_at: datetime = MIGRATION_TIME,
) -> DataFrame:
    """Migrate legacy students into the published tables and return the outcome per legacy uuid.

    An empty target is bootstrapped from the current extract.
    """
    target = target or create_scratch_store(spark)
    current = extracts.current(spark, data_dir)
    cleaned = CleanExtract.of(current)
    bootstrap_if_empty(
        target, lambda: cleaned.stored().target_tables(CURRENT_LOAD_TIME)
    )
    return migrate(
        extracts.legacy(spark, data_dir).students(), current, target, loaded_at
    )
