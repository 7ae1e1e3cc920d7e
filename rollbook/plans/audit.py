"""Audit a target store: check which tables exist and reconcile their contents."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.operators.bags import compare_bags
from rollbook.operators.checks import WARN
from rollbook.operators.schema import split_columns
from rollbook.plans.explore import describe_target
from rollbook.runtime import map_concurrently, create_small_df, union_all
from rollbook.sources.store import Store, create_scratch_store
from rollbook.students import extracts
from rollbook.students.extracts import CURRENT_LOAD_TIME
from rollbook.students.publishing import (
    publish_students,
    read_table,
    get_table_statuses,
)
from rollbook.students.schemas import STUDENT_COLUMNS, STUDENT_TABLES, TARGET_SCHEMAS


def audit_target(target: Store) -> DataFrame:
    """Compare the target's table list with the seven expected. Mismatches are only warnings."""
    statuses = get_table_statuses(target)

    def audit_table(name: str) -> tuple:
        status = statuses[name]
        row_count = None if status == "missing" else target.read(name).count()
        return name.lower(), status, None if status == "present" else WARN, row_count

    results = map_concurrently(target.spark, audit_table, statuses)
    schema = "table_name string, status string, severity string, row_count bigint"
    return create_small_df(target.spark, results, schema)


def create_target_tables(target: Store) -> DataFrame:
    """Create any missing target tables, then describe all seven."""
    created = target.declare(TARGET_SCHEMAS)
    return describe_target(target).select(
        "table_name",
        "column_name",
        "position",
        "dtype",
        F.col("table_name").isin(created).alias("created"),
        "row_count",
    )


def verify_students(students: DataFrame, targets: Mapping[str, Store]) -> DataFrame:
    """Count missing and extra rows per target and student table against the clean `students`.

    Load times are not compared. `students` is read once per table, so it should be materialized.
    """
    comparisons = []
    for table, expected in split_columns(students, STUDENT_TABLES).items():
        actual = {name: read_table(target, table) for name, target in targets.items()}
        comparisons.append(
            compare_bags(expected, actual).withColumn("table_name", F.lit(table))
        )
    count_columns = ["expected_rows", "stored_rows", "missing_rows", "extra_rows"]
    return union_all(comparisons).select(
        "target_name", "table_name", *count_columns, "matches"
    )


def rejoin_students(target: Store) -> DataFrame:
    """Denormalize the four student tables into one record per uuid.

    A direct join would fan out a uuid with n rows to n^4 rows, so each table is first aggregated
    to one row per uuid. If a uuid has conflicting rows in a table, that table's columns are null
    and the record is flagged as `ambiguous`.
    """
    deduplicated = []
    for table, (_, *columns) in STUDENT_TABLES.items():
        min_row = F.min(F.struct(*columns))
        max_row = F.max(F.struct(*columns))
        agg_exprs = [F.when(min_row == max_row, min_row).alias(table)]
        if table == "student_information":
            agg_exprs.append(F.count("*").alias("source_rows"))
        deduplicated.append(read_table(target, table).groupBy("uuid").agg(*agg_exprs))

    is_ambiguous = F.greatest(*map(F.isnull, STUDENT_TABLES))
    return (
        reduce(lambda acc, df: acc.join(df, "uuid", "left"), deduplicated)
        .select(
            "*",
            *(f"{table}.*" for table in STUDENT_TABLES),
            is_ambiguous.alias("ambiguous"),
        )
        .select(*STUDENT_COLUMNS, "source_rows", "ambiguous")
    )


def rejoin_student_tables(
    spark: SparkSession, data_dir: str, target: Store | None = None
) -> DataFrame:
    """Publish the four student tables, then join them back into one record per student."""
    target = target or create_scratch_store(spark)
    publish_students(
        extracts.current(spark, data_dir).students(), target, CURRENT_LOAD_TIME
    )
    return rejoin_students(target)
