"""Change feed transformations shared by batch and streaming jobs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.operators.groups import latest_per_key
from rollbook.students.cleaning import parse

# Sort key for a student's changes, by event time. Arrival order is irrelevant.
CHANGE_ORDER = ("changed_at", "change_id")

IS_DELETE = "change_type = 'delete'"


def drop_null_uuids(df: DataFrame) -> DataFrame:
    """Drop rows with a null `uuid`, which can't be linked to an account."""
    return df.filter("uuid IS NOT NULL")


def drop_deletes(changes: DataFrame) -> DataFrame:
    """Drop delete events, which have no student payload."""
    return changes.filter(f"NOT {IS_DELETE}")


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change for each student."""
    return latest_per_key(drop_null_uuids(changes), ["uuid"], CHANGE_ORDER)


def with_status(changes: DataFrame) -> DataFrame:
    """Parse the changes and add the resulting `status`: deleted, clean or quarantined."""
    status = F.when(F.expr(IS_DELETE), "deleted").when(F.col("complete"), "clean")
    return parse(changes).withColumn("status", status.otherwise("quarantined"))
