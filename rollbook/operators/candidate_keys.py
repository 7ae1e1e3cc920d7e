"""Find approximate candidate keys: minimal column sets that almost uniquely identify a row."""

import math
from collections.abc import Callable, Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.operators.sketches import approx_distinct_counts
from rollbook.runtime import map_concurrently, materialize, create_small_df

ColumnSet = tuple[str, ...]
DistinctCounts = dict[ColumnSet, int]

RESULT_SCHEMA = (
    "column_set string, set_size int, distinct_values bigint, distinct_rows bigint"
)


def find_minimal_keys(df: DataFrame, threshold_percent: int) -> DataFrame:
    """Return the minimal column sets with cardinality >= `threshold_percent` of the distinct rows.

    The result is exact, and null counts as a value. Each exact count shuffles its columns, so
    sketches first estimate the border: the minimal qualifying sets and the maximal non-qualifying
    sets. Only these need exact counts, since a subset never has more distinct values than its
    superset. If an exact count contradicts its estimate, the search reruns with the known counts.
    """
    distinct_df = materialize(df.distinct())
    row_count = distinct_df.count()
    min_cardinality = math.ceil(row_count * threshold_percent / 100)
    approx_counts: DistinctCounts = {}
    exact_counts: DistinctCounts = {}

    def filter_qualifying(column_sets: Sequence[ColumnSet]) -> list[ColumnSet]:
        approx_counts.update(
            _estimated_counts(
                distinct_df, [s for s in column_sets if s not in approx_counts]
            )
        )
        return [
            s
            for s in column_sets
            if exact_counts.get(s, approx_counts[s]) >= min_cardinality
        ]

    keys = []
    while row_count:
        keys, maximal_non_keys = _find_border_sets(df.columns, filter_qualifying)
        unverified_sets = [
            columns
            for columns in keys + maximal_non_keys
            if columns not in exact_counts
        ]
        if not unverified_sets:
            break
        exact_counts.update(_exact_distinct_counts(distinct_df, unverified_sets))

    result_rows = [
        (",".join(columns), len(columns), exact_counts[columns], row_count)
        for columns in keys
    ]
    return create_small_df(df.sparkSession, result_rows, RESULT_SCHEMA)


def _find_border_sets(
    columns: Sequence[str],
    filter_qualifying: Callable[[Sequence[ColumnSet]], list[ColumnSet]],
) -> tuple[list[ColumnSet], list[ColumnSet]]:
    """Find the minimal keys and maximal non-keys with a level-wise search by set size."""
    keys, non_keys = [], {()}
    for size in range(1, len(columns) + 1):
        column_sets = combinations(columns, size)
        candidates = [
            s for s in column_sets if non_keys.issuperset(combinations(s, size - 1))
        ]
        keys += filter_qualifying(candidates)
        non_keys.update(s for s in candidates if s not in keys)
    maximal_non_keys = [
        s for s in non_keys if s and not any(set(s) < set(other) for other in non_keys)
    ]
    return keys, sorted(maximal_non_keys)


def _estimated_counts(
    df: DataFrame, column_sets: Sequence[ColumnSet]
) -> DistinctCounts:
    """Estimate the distinct count of every column set in a single pass."""
    if not column_sets:
        return {}
    column_hashes_df = df.select(*(F.xxhash64(name).alias(name) for name in df.columns))
    set_hashes_df = column_hashes_df.select(
        *(F.xxhash64(*s).alias(str(i)) for i, s in enumerate(column_sets))
    )
    estimates = approx_distinct_counts(set_hashes_df).collect()
    return {column_sets[int(row.column_name)]: row.approx_distinct for row in estimates}


def _exact_distinct_counts(
    df: DataFrame, column_sets: Sequence[ColumnSet]
) -> DistinctCounts:
    """Compute each column set's exact distinct count in a separate pass over its columns.

    A single aggregation would make every task hold a copy of its rows for each column set.
    """
    counts = map_concurrently(
        df.sparkSession, lambda s: df.select(*s).distinct().count(), column_sets
    )
    return dict(zip(column_sets, counts, strict=True))
