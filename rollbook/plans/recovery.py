"""Row-level validation and repair for extracts with invalid or incomplete records."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.missing import null_count
from rollbook.operators.skew import find_hot_keys, salted_join, filter_by_keys
from rollbook.runtime import map_concurrently, materialize
from rollbook.sources.store import Store, create_scratch_store
from rollbook.students import cleaning, extracts
from rollbook.students.extracts import CURRENT_LOAD_TIME, Extract
from rollbook.students.publishing import (
    CleanExtract,
    add_load_time,
    build_student_tables,
)
from rollbook.students.rules import with_validation_results
from rollbook.students.schemas import (
    QUARANTINE_TABLE,
    RAW_STUDENTS_SCHEMA,
    STUDENT_ATTRIBUTES,
    STUDENT_COLUMNS,
)

REJECTS_TABLE = "rejected_students"
RECOVERED_TABLE = "recovered_students"

# Five-digit ZIP or ZIP+4.
ZIP_CODE_PATTERN = r"^[0-9]{5}(-[0-9]{4})?\z"


def validate_rows(raw: DataFrame, courses: DataFrame, jobs: DataFrame) -> DataFrame:
    """Return materialized, typed student rows with a `complete` flag and validation results.

    Rows that are not accepted also keep their `raw` values. Extra columns are passed through.
    """
    passthrough_columns = [
        name for name in raw.columns if name not in RAW_STUDENTS_SCHEMA.names
    ]
    parsed = cleaning.parse(raw.withColumn("raw", F.struct(*RAW_STUDENTS_SCHEMA.names)))
    return materialize(
        with_validation_results(
            cleaning.cast_columns(parsed), courses, jobs
        ).selectExpr(
            *STUDENT_COLUMNS,
            "accepted",
            "reasons",
            "warned",
            "complete",
            "CASE WHEN NOT accepted THEN raw END AS raw",
            *passthrough_columns,
        )
    )


def split_by_validation_result(
    validated: DataFrame, loaded_at: datetime, *lineage_columns: str
) -> dict[str, DataFrame]:
    """Split rows into the four student tables, the quarantine, and rejects with `lineage_columns`."""
    # An incomplete row contains a null, so it is never accepted.
    rejected = validated.filter("complete AND NOT accepted").select(
        *lineage_columns, "raw.*", "reasons"
    )
    incomplete = cleaning.parse(validated.filter("NOT complete").select("raw.*"))
    return build_student_tables(validated.filter("accepted"), loaded_at) | {
        REJECTS_TABLE: add_load_time(rejected, loaded_at),
        QUARANTINE_TABLE: add_load_time(
            cleaning.incomplete_rows(incomplete), loaded_at
        ),
    }


def load_sound_rows(extract: Extract, target: Store, loaded_at: datetime) -> DataFrame:
    """Load an extract with row-level validation, so a few invalid rows don't block the load.

    Accepted rows go to the four student tables, rejected rows to `rejected_students` with their
    raw values and rejection reasons, and incomplete rows to the quarantine. Returns the validation
    results for all complete rows. Raises RuntimeError if input and output row counts differ.
    """
    raw, courses, jobs = extract.tables()
    validated = validate_rows(raw, courses, jobs)
    tables = split_by_validation_result(validated, loaded_at)
    target.overwrite_all(tables)

    output_names = ("student_information", REJECTS_TABLE, QUARANTINE_TABLE)
    outputs = [target.read(name, tables[name].schema) for name in output_names]
    input_count, *output_counts = map_concurrently(
        target.spark, lambda df: df.count(), [raw, *outputs]
    )
    if sum(output_counts) != input_count:
        raise RuntimeError(
            f"{input_count} rows came in, but {output_names} hold {output_counts}"
        )
    return validated.filter("complete").drop("complete", "raw")


def load_with_rejects(
    spark: SparkSession,
    data_dir: str,
    target: Store | None = None,
    loaded_at: datetime = CURRENT_LOAD_TIME,
) -> DataFrame:
    """Load the legacy extract's valid rows and route the rest to the reject and quarantine tables."""
    extract = extracts.legacy(spark, data_dir)
    return load_sound_rows(extract, target or create_scratch_store(spark), loaded_at)


def fill_missing_values(incomplete: DataFrame, prior_raw: DataFrame) -> DataFrame:
    """Fill each null for which the uuid's prior rows have exactly one distinct non-null value.

    `incomplete` should be parsed and materialized. `filled_columns` counts the nulls filled, and
    `recovered` is true if none remain. Only prior rows for uuids in `incomplete` are parsed.
    """
    fill_value_exprs = (
        F.expr(
            f"CASE WHEN min({name}) = max({name}) THEN min({name}) END AS earlier_{name}"
        )
        for name in STUDENT_ATTRIBUTES
    )
    prior_matches = filter_by_keys(prior_raw, incomplete.select("uuid").distinct())
    fill_values = cleaning.parse(prior_matches).groupBy("uuid").agg(*fill_value_exprs)

    missing_count = null_count(STUDENT_COLUMNS)
    return (
        salted_join(
            incomplete, fill_values, "uuid", find_hot_keys(incomplete, "uuid"), "left"
        )
        .withColumn("gaps_before", missing_count)
        .withColumns(
            {name: F.coalesce(name, f"earlier_{name}") for name in STUDENT_ATTRIBUTES}
        )
        .select(
            *incomplete.columns,
            (F.col("gaps_before") - missing_count).alias("filled_columns"),
            (missing_count == 0).alias("recovered"),
        )
    )


def with_recovered_rows(cleaned: CleanExtract, prior_raw: DataFrame) -> CleanExtract:
    """Return the extract with rows repaired by `fill_missing_values` marked complete and `recovered`.

    A filled row that fails validation keeps its original values, so it cannot block a load.
    """
    cleaned = cleaned.stored()
    incomplete = cleaning.incomplete_rows(cleaned.parsed())
    filled = fill_missing_values(
        incomplete.withColumn("unfilled", F.struct("*")), prior_raw
    )
    validated = with_validation_results(
        cleaning.cast_keeping_text(filled), cleaned.courses, cleaned.jobs
    )
    filled_or_original = F.when(
        F.col("accepted"), F.struct(*STUDENT_COLUMNS)
    ).otherwise(F.col("unfilled"))
    reprocessed = (
        cleaning.restore_text_columns(validated)
        .withColumn("chosen", filled_or_original)
        .selectExpr("chosen.*", "accepted AS complete", "accepted AS recovered")
    )
    already_complete = cleaned.students.filter("complete").withColumn(
        "recovered", F.lit(False)
    )
    return replace(
        cleaned,
        students=already_complete.unionByName(cleaning.cast_keeping_text(reprocessed)),
    )


def repair_from_prior_extract(
    spark: SparkSession,
    data_dir: str,
    target: Store | None = None,
    loaded_at: datetime = CURRENT_LOAD_TIME,
) -> DataFrame:
    """Recover quarantined students by filling missing values from the prior extract.

    Recovered rows are stored for the next load, and the rest overwrite the quarantine table.
    """
    raw = extracts.current(spark, data_dir).students()
    incomplete = materialize(cleaning.incomplete_rows(cleaning.parse(raw)))
    repaired = materialize(
        fill_missing_values(incomplete, extracts.prior(spark, data_dir).students())
    )
    (target or create_scratch_store(spark)).overwrite_all(
        {
            RECOVERED_TABLE: repaired.filter("recovered").select(*STUDENT_COLUMNS),
            QUARANTINE_TABLE: add_load_time(
                repaired.filter("NOT recovered").select(*STUDENT_COLUMNS), loaded_at
            ),
        }
    )
    return repaired


def realign_address_parts(addresses: DataFrame) -> DataFrame:
    """Add street, city, state, zipcode and status columns by parsing `mailing_address`.

    The address is parsed backwards from its last zip code, so an apartment number stays in the
    street instead of shifting the other parts. The zip code stays a string to keep leading zeros.
    """
    parts = F.expr("transform(split(mailing_address, ','), piece -> trim(piece))")
    zip_indices = F.transform(
        "pieces",
        lambda part, index: F.when((index >= 3) & part.rlike(ZIP_CODE_PATTERN), index),
    )
    return (
        addresses.withColumn("pieces", parts)
        .withColumn("zip_at", F.array_max(zip_indices))
        .selectExpr(
            *addresses.columns,
            "array_join(slice(pieces, 1, zip_at - 2), ', ') AS street",
            "pieces[zip_at - 2] AS city",
            "pieces[zip_at - 1] AS state",
            "left(pieces[zip_at], 5) AS zipcode",
            """CASE WHEN zip_at IS NULL THEN 'unparsed'
                    WHEN zip_at = 3 AND length(pieces[zip_at]) = 5 THEN 'plain'
                    ELSE 'repaired' END AS status""",
        )
    )


def realign_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair legacy addresses that a plain comma split parses incorrectly."""
    parsed = cleaning.parse(extracts.legacy(spark, data_dir).students())
    return realign_address_parts(
        parsed.filter("mailing_address IS NOT NULL").select("uuid", "mailing_address")
    )
