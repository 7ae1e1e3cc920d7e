"""Helpers for comparing results with reference SQL and building small test tables."""

import json
import math
import os
from collections.abc import Iterable, Iterator, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rollbook.runtime import create_small_df
from rollbook.students.schemas import (
    CHANGES_SCHEMA,
    COURSES_SCHEMA,
    JOBS_SCHEMA,
    RAW_STUDENTS_SCHEMA,
)

FEED_START = datetime(2024, 3, 1, tzinfo=UTC)

# Disable auto-broadcast joins and partition coalescing so small tables are planned like large ones.
CLUSTER_LIKE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def data_folder(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale))


def run_sql(query: str, folder: str) -> pa.Table:
    """Run a DuckDB query with each Parquet table in the folder registered as a view."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(folder).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return pa.table(connection.sql(query))


def _sort_key(row: tuple) -> tuple:
    """Build a sort key with non-float values first, so rounding differences can't reorder rows."""
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    floats = [
        (math.isnan(v), 0.0 if math.isnan(v) else v)
        for v in row
        if isinstance(v, float)
    ]
    return non_floats, [isinstance(value, float) for value in row], floats


def _same_value(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def _normalize_table(table: DataFrame | pa.Table) -> pa.Table:
    table = table.toArrow() if isinstance(table, DataFrame) else table
    utc_type = pa.timestamp("us", "UTC")
    fields = [
        (f.name, utc_type if pa.types.is_timestamp(f.type) else f.type)
        for f in table.schema
    ]
    return table.cast(pa.schema(fields))


def to_sorted_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows in a deterministic order, with timestamps normalized to UTC."""

    def to_utc(value: object) -> object:
        return value.astimezone(UTC) if isinstance(value, datetime) else value

    columns = (
        map(to_utc, column.to_pylist()) for column in _normalize_table(table).columns
    )
    return sorted(zip(*columns, strict=True), key=_sort_key)


def assert_rows(table: DataFrame | pa.Table, expected_rows: Iterable[tuple]) -> None:
    """Assert that the table contains exactly the expected rows, ignoring order."""
    actual = to_sorted_rows(table)
    expected = sorted(map(tuple, expected_rows), key=_sort_key)
    for left, right in zip(actual, expected, strict=False):
        assert len(left) == len(right) and all(
            map(_same_value, left, right)
        ), f"{left} != {right}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_same(actual: DataFrame | pa.Table, expected: DataFrame | pa.Table) -> None:
    """Assert that both tables have the same schema and rows, ignoring row order."""
    actual = _normalize_table(actual)
    expected = _normalize_table(expected)
    assert actual.schema == expected.schema, f"{actual.schema}\n!=\n{expected.schema}"
    assert_rows(actual, to_sorted_rows(expected))


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def iter_plan_nodes(df: DataFrame) -> Iterator:
    """Yield every node of the physical plan, using the initial plan for adaptive (AQE) queries."""
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            node = node.initialPlan()
        yield node
        stack += map(node.children().apply, range(node.children().size()))


# All people, addresses and emails in the tests are synthetic.


def make_contact_json(
    address: str | None = "1 Elm St, Avon, Ohio, 01234",
    email: str | None = "ann@mail.test",
) -> str:
    return json.dumps({"mailing_address": address, "email": email})


def student(uuid: int | None = 1, **fields: str | None) -> tuple:
    """Build a raw student row from defaults that pass the quality gate, overridden by `fields`."""
    defaults = {
        "uuid": uuid,
        "name": "Ann Lee",
        "dob": "1990-05-17",
        "sex": "F",
        "contact_info": make_contact_json(),
        "job_id": "1.0",
        "num_course_taken": "6.0",
        "current_career_path_id": "2.0",
        "time_spent_hrs": "12.5",
    }
    assert fields.keys() <= defaults.keys()
    return tuple((defaults | fields).values())


def change(
    change_id: int,
    hour: float,
    uuid: int | None = 1,
    kind: str = "update",
    delay: float = 0,
    **fields: str | None,
) -> tuple:
    """Build a change event that occurs `hour` hours into the feed and is logged `delay` hours later."""
    changed_at = FEED_START + timedelta(hours=hour)
    row = (uuid, *[None] * 8) if kind == "delete" else student(uuid, **fields)
    return (change_id, kind, changed_at, changed_at + timedelta(hours=delay), *row)


COURSE_ROWS = [(1, "maps", 20), (2, "charts", 40), (3, "ledgers", 80)]
JOB_ROWS = [(1, "lab", 50_000), (1, "lab", 50_000), (2, "shop", 40_000)]


def create_students_df(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    return create_small_df(spark, rows, RAW_STUDENTS_SCHEMA)


def create_changes_df(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    return create_small_df(spark, rows, CHANGES_SCHEMA)


def write_parquet_table(path: Path, rows: Sequence[tuple], schema: StructType) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(schema)), path)


def write_data_folder(folder: Path, **tables: Sequence[tuple]) -> str:
    """Write a data folder and return its path. Lookups default to valid rows, other tables to empty."""
    defaults = {
        "raw_students": (RAW_STUDENTS_SCHEMA, []),
        "prior_students": (RAW_STUDENTS_SCHEMA, []),
        "legacy_students": (RAW_STUDENTS_SCHEMA, []),
        "student_changes": (CHANGES_SCHEMA, []),
        "raw_courses": (COURSES_SCHEMA, COURSE_ROWS),
        "legacy_courses": (COURSES_SCHEMA, COURSE_ROWS),
        "raw_jobs": (JOBS_SCHEMA, JOB_ROWS),
        "legacy_jobs": (JOBS_SCHEMA, JOB_ROWS),
    }
    assert tables.keys() <= defaults.keys()
    for name, (schema, rows) in defaults.items():
        write_parquet_table(folder / f"{name}.parquet", tables.get(name, rows), schema)
    return str(folder)
