"""Data quality checks that scan each table once, regardless of the number of checks.

Each check tags its matching rows, and a foreign key check also records their key. A single
aggregation counts the tagged rows of all tables. Foreign keys need no join: child and parent keys
are grouped in that aggregation, so hot keys are partially aggregated before the shuffle and a
parent table can be as large as its child.
"""

import logging
from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import ClassVar, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from rollbook.functions.missing import is_missing_sql
from rollbook.functions.quoting import quote_identifier
from rollbook.runtime import create_small_df, union_all

log = logging.getLogger(__name__)

ERROR = "error"
WARN = "warn"

REPORT_SCHEMA = "check_name string, table_name string, column_name string, violations bigint, severity string"


class RowSelector(NamedTuple):
    """Selects the rows of a table that match a SQL condition, optionally grouped by a key."""

    table: str
    condition: str = "true"
    key: str | None = None
    is_parent: bool = False


class CheckCounts(NamedTuple):
    """Counts of the rows a check matched and of their distinct keys missing from the parent."""

    rows: int = 0
    orphan_keys: int = 0


@dataclass(frozen=True)
class Check(ABC):
    """A validation rule for one column. Only 'error' violations fail the quality gate."""

    name: ClassVar[str]

    table: str
    column: str
    severity: str = field(default=ERROR, kw_only=True)

    def __post_init__(self) -> None:
        if self.severity not in (ERROR, WARN):
            raise ValueError(
                f"Severity must be '{ERROR}' or '{WARN}', not {self.severity!r}"
            )

    @abstractmethod
    def marks(self, schema: StructType) -> list[RowSelector]:
        """Return selectors for the rows to count, given the schema of the checked table."""

    def violations(self, counts: CheckCounts, schema: StructType) -> int:
        """Return the number of violations to report."""
        return counts.rows


class NotNull(Check):
    """Counts null values. NaN and '' pass."""

    name = "not_null"

    def marks(self, schema: StructType) -> list[RowSelector]:
        return [RowSelector(self.table, f"{quote_identifier(self.column)} IS NULL")]


class NonNegative(Check):
    """Counts negative values. Null and NaN pass."""

    name = "non_negative"

    def marks(self, schema: StructType) -> list[RowSelector]:
        return [RowSelector(self.table, f"{quote_identifier(self.column)} < 0")]


class HasMinimum(Check):
    """Requires at least one non-missing value, so an empty extract can't overwrite a target."""

    name = "has_minimum"

    def marks(self, schema: StructType) -> list[RowSelector]:
        missing_sql = is_missing_sql(
            quote_identifier(self.column), schema[self.column].dataType
        )
        return [RowSelector(self.table, f"NOT {missing_sql}")]

    def violations(self, counts: CheckCounts, schema: StructType) -> int:
        return int(counts.rows == 0)


@dataclass(frozen=True)
class ColumnType(Check):
    """Requires the column to have the expected type, or to be absent if `expected` is None."""

    name = "column_type"

    expected: DataType | None

    def marks(self, schema: StructType) -> list[RowSelector]:
        return []

    def violations(self, counts: CheckCounts, schema: StructType) -> int:
        actual = schema[self.column].dataType if self.column in schema.names else None
        return int(actual != self.expected)


@dataclass(frozen=True)
class ForeignKey(Check):
    """Counts distinct values missing from the parent column, using null-safe equality."""

    name = "foreign_key"

    parent_table: str
    parent_column: str

    def marks(self, schema: StructType) -> list[RowSelector]:
        return [
            RowSelector(self.table, key=self.column),
            RowSelector(self.parent_table, key=self.parent_column, is_parent=True),
        ]

    def violations(self, counts: CheckCounts, schema: StructType) -> int:
        return counts.orphan_keys


class CheckResult(NamedTuple):
    check_name: str
    table_name: str
    column_name: str
    violations: int
    severity: str

    def __str__(self) -> str:
        return f"{self.check_name} on {self.table_name}.{self.column_name} ({self.violations})"


@dataclass(frozen=True)
class QualityReport:
    """The results of all checks, including those that passed, and the overall status."""

    findings: tuple[CheckResult, ...]

    @property
    def errors(self) -> list[CheckResult]:
        return [f for f in self.findings if f.violations and f.severity == ERROR]

    @property
    def warnings(self) -> list[CheckResult]:
        return [f for f in self.findings if f.violations and f.severity == WARN]

    @property
    def passed(self) -> bool:
        return not self.errors

    def log(self) -> None:
        level = logging.WARNING if self.warnings else logging.INFO
        log.log(level if self.passed else logging.ERROR, "%s", self)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        return create_small_df(spark, self.findings, REPORT_SCHEMA)

    def __str__(self) -> str:
        lines = [f"Quality gate {'passed' if self.passed else 'failed'}"]
        lines += [f"  {f.severity}: {f}" for f in self.errors + self.warnings]
        return "\n".join(lines)


# Callback that receives the report of each quality gate a job runs, separately from its output.
ReportHandler = Callable[[QualityReport], None]


def run_checks(
    tables: Mapping[str, DataFrame], checks: Sequence[Check]
) -> QualityReport:
    """Run all checks in one Spark query and return a report with a result for each."""
    counts = _compute_check_counts(tables, checks)
    results = []
    for index, check in enumerate(checks):
        violations = check.violations(
            counts.get(index, CheckCounts()), tables[check.table].schema
        )
        results.append(
            CheckResult(
                check.name, check.table, check.column, violations, check.severity
            )
        )
    return QualityReport(tuple(results))


def _compute_check_counts(
    tables: Mapping[str, DataFrame], checks: Sequence[Check]
) -> dict[int, CheckCounts]:
    """Return the counts for each check that matched any rows, keyed by its index in `checks`."""
    by_table: dict[str, list[tuple[int, RowSelector]]] = defaultdict(list)
    for index, check in enumerate(checks):
        for selector in check.marks(tables[check.table].schema):
            by_table[selector.table].append((index, selector))
    if not by_table:
        return {}

    tagged_df = union_all(
        _tag_matching_rows(tables[name], selectors)
        for name, selectors in by_table.items()
    )
    counts_df = (
        tagged_df.groupBy([name for name in tagged_df.columns if name != "is_parent"])
        .agg(F.count("*").alias("rows"), F.max("is_parent").alias("in_parent"))
        .groupBy("check_number")
        .agg(F.sum("rows"), F.count_if(~F.col("in_parent")))
    )
    return {
        index: CheckCounts(rows, orphans)
        for index, rows, orphans in counts_df.collect()
    }


def _tag_matching_rows(
    df: DataFrame, selectors: Sequence[tuple[int, RowSelector]]
) -> DataFrame:
    """Return one row per input row and matching selector, with a typed key column per keyed check.

    Each tag is encoded as one integer, odd for a parent, to keep the exploded array primitive.
    """
    tag_exprs = []
    key_cases: dict[int, str] = defaultdict(str)
    for index, selector in selectors:
        tag = 2 * index + selector.is_parent
        tag_exprs.append(f"if({selector.condition}, {tag}, -1)")
        if selector.key is not None:
            key_cases[index] += f" WHEN {tag} THEN {quote_identifier(selector.key)}"
    return (
        df.selectExpr("*", f"explode(array({', '.join(tag_exprs)})) AS _mark")
        .filter("_mark >= 0")
        .selectExpr(
            "_mark DIV 2 AS check_number",
            "_mark % 2 = 1 AS is_parent",
            *(
                f"CASE _mark{cases} END AS key_{index}"
                for index, cases in key_cases.items()
            ),
        )
    )
