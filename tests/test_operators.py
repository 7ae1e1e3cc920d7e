"""Test operators against brute-force results on skewed synthetic data with cluster-like plans."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise, product
from math import ceil, nan

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from rollbook.operators import skew
from rollbook.operators.bags import bag_difference, repeat_rows
from rollbook.operators.candidate_keys import find_minimal_keys
from rollbook.operators.components import connected_components
from rollbook.operators.groups import top_per_group
from rollbook.operators.lookups import join_lookup, flag_lookup_matches
from rollbook.operators.ordering import (
    SLICE,
    NearestNonNull,
    SkewSafeWindow,
    RunningTotal,
    with_row_number,
)
from rollbook.operators.profiling import compute_drift
from rollbook.operators.quantiles import values_at_ranks
from rollbook.operators.raking import rake
from rollbook.operators.skew import (
    find_skewed_join_keys,
    find_hot_keys,
    join_many_to_many,
    salted_join,
)
from rollbook.plans import identity
from rollbook.runtime import create_small_df
from tests.support import assert_rows, assert_same, get_physical_plan, iter_plan_nodes

pytestmark = pytest.mark.usefixtures("like_a_cluster")


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows have key 7 and a sixth have a null key."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 6 != 1 THEN id % 500 END AS key"
    return spark.range(3000, numPartitions=6).selectExpr(key_expr, "id")


def largest_partition_share(df):
    partition_sizes = Counter(
        row[0] for row in df.select(F.spark_partition_id(), "*").collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.fixture
def few_pairs_crowd(monkeypatch, configure):
    """Lower the skew threshold so small joins exceed it, and enable AQE partition coalescing."""
    monkeypatch.setattr(skew, "PAIRS_PER_PIECE", 8)
    configure("spark.sql.adaptive.coalescePartitions.enabled", True)


def test_detects_hot_keys_and_skewed_join_keys(spark, skewed):
    assert find_hot_keys(skewed, "key") == {7: 22}
    assert_rows(
        find_skewed_join_keys(skewed, skewed, ["key"], pairs_per_piece=400_000),
        [(7, 2, 2)],
    )
    assert_rows(
        find_skewed_join_keys(skewed.filter("id = 0"), skewed, ["key"], 400),
        [(7, 1, 3)],
    )
    assert find_hot_keys(skewed.filter("id < 0"), "key") == {}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join_and_balances_partitions(spark, skewed, how):
    lookup_df = spark.range(1, 500, 2).selectExpr("id AS key", "-id AS value")
    joined_df = salted_join(skewed, lookup_df, "key", {7: 22, 2**40: 2}, how)
    assert_same(joined_df, skewed.join(lookup_df, "key", how))
    assert largest_partition_share(joined_df) < 0.3


def test_salted_join_handles_int_hot_key_in_bigint_column(spark):
    df = create_small_df(spark, [(7,), (2**32 + 7,), (None,)], "key bigint")
    assert_rows(salted_join(df, df, "key", {7: 4}), [(7,), (2**32 + 7,)])


def test_many_to_many_join_distributes_skewed_key_across_partitions(
    skewed, few_pairs_crowd
):
    left_df = skewed.filter("id < 450").selectExpr("key", "1 AS copy").coalesce(1)
    right_df = skewed.filter("id < 450")
    joined_df = join_many_to_many(left_df, right_df, ["key"])
    assert_same(joined_df, left_df.join(right_df, "key"))
    assert largest_partition_share(joined_df) < 0.3


def test_many_to_many_join_distributes_key_with_high_pair_cost(spark):
    df = spark.range(40, numPartitions=1).selectExpr("0 AS key", "id")
    joined_df = join_many_to_many(
        df, df.toDF("key", "other"), ["key"], pair_cost=50_000
    )
    assert_rows(
        joined_df,
        [(0, left_id, right_id) for left_id in range(40) for right_id in range(40)],
    )
    assert largest_partition_share(joined_df) < 0.5


def test_many_to_many_join_distributes_all_skewed_keys(spark, few_pairs_crowd):
    df = spark.range(1100 * 16, numPartitions=1).selectExpr("id % 1100 AS key", "id")
    joined_df = join_many_to_many(df, df.withColumnRenamed("id", "other"), ["key"])
    by_key = joined_df.withColumn("task", F.spark_partition_id()).groupBy("key")
    key_stats_df = by_key.agg(F.count_distinct("task") > 1, F.count("*"))
    assert_rows(key_stats_df, [(key, True, 256) for key in range(1100)])


def test_lookup_uses_aqe_skew_join_when_too_large_to_broadcast(spark, configure):
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    df = spark.range(9000, numPartitions=6).selectExpr(
        "int(if(id % 4 > 0, 7, id)) AS job", "id"
    )
    lookup_df = spark.range(100).selectExpr("id % 50 AS job_id", "id AS pay")
    join_args = (df, "job", lookup_df, "job_id")
    for joined_df in (
        join_lookup(*join_args),
        flag_lookup_matches(*join_args, "known"),
    ):
        assert len(joined_df.collect()) == 9000
        assert "skew=true" in get_physical_plan(joined_df)


def test_bag_difference_matches_except_all(spark):
    rng = random.Random(1)
    rows = list(product([None, "", "a"], [None, nan, 0.0, 1.5]))
    left_df = create_small_df(spark, rng.choices(rows, k=80), "s string, f float")
    right_df = create_small_df(spark, rng.choices(rows, k=50), "s string, f float")
    assert_same(bag_difference(left_df, right_df), left_df.exceptAll(right_df))


def test_repeat_rows_distributes_large_counts_across_partitions(spark):
    counts_df = create_small_df(
        spark, [("hot", 1003), ("one", 1), ("none", 0)], "s string, n bigint"
    )
    repeated_df = repeat_rows(counts_df, "n", chunk_size=10)
    assert_rows(repeated_df, [("hot",)] * 1003 + [("one",)])
    assert largest_partition_share(repeated_df) < 0.3


def test_repeat_rows_preserves_partitioning_for_small_counts(spark):
    counts_df = spark.range(40, numPartitions=4).selectExpr(
        "id DIV 10 AS origin", "id % 3 AS n"
    )
    assert (
        repeat_rows(counts_df, "n")
        .filter(F.spark_partition_id() != F.col("origin"))
        .count()
        == 0
    )


def test_row_numbers_are_consecutive_and_ties_span_partitions(skewed):
    keys_df = skewed.select("key")
    numbered_df = with_row_number(keys_df, [F.desc("key")])
    expected = sorted(
        (row.key for row in keys_df.collect()), key=lambda k: 1 if k is None else -k
    )
    assert numbered_df.collect() == list(enumerate(expected, start=1))
    assert largest_partition_share(numbered_df) < 0.3


@pytest.mark.parametrize("hot", [[], [7, 8]])
def test_skew_safe_window_matches_builtin_window_functions(skewed, hot):
    sparse_value_expr = "if(id % 451 = 0, id, NULL) AS v"
    df = skewed.dropna().selectExpr("key", "id % 11 AS time", "id", sparse_value_expr)
    skew_safe_window = SkewSafeWindow("key", ["time", "id"], hot)
    sliced_df = skew_safe_window.cut(df)
    result_df = skew_safe_window.scan(
        sliced_df,
        last=NearestNonNull(F.col("v")),
        next=NearestNonNull(F.col("v"), ahead=True),
        before=RunningTotal(F.col("v")),
        after=RunningTotal(F.lit(1), ahead=True),
    )

    window = Window.partitionBy("key").orderBy("time", "id")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    following_window = window.rowsBetween(1, Window.unboundedFollowing)
    expected_columns = {
        "last": F.last("v", ignorenulls=True).over(preceding_window),
        "next": F.first("v", ignorenulls=True).over(following_window),
        "before": F.zeroifnull(F.sum("v").over(preceding_window)),
        "after": F.count("*").over(following_window),
    }
    assert_same(result_df.drop(SLICE), df.withColumns(expected_columns))
    assert sliced_df.filter("key = 7").select(SLICE).distinct().count() == (
        8 if hot else 1
    )


def test_top_per_group_applies_partial_limit_before_shuffle(skewed):
    plan = get_physical_plan(top_per_group(skewed, ["key"], ["id"], 3))
    assert plan.index("Exchange") < plan.index("row_number(), 3, Partial")


def test_values_at_ranks_matches_full_sort(spark):
    rng = random.Random(2)
    groups = {
        "wide": [rng.choice([-1, 1]) * 10 ** rng.uniform(-30, 30) for _ in range(301)],
        "narrow": [1000 + rng.randrange(50) / 1000 for _ in range(400)],
        "zeros": [-1.0, 0.0, 0.0, 0.0, 5e-324],
        None: [4.0],
    }
    rows = [
        (name, *item)
        for name, values in groups.items()
        for item in Counter(values).items()
    ]
    result_df = values_at_ranks(
        create_small_df(spark, rows, "name string, value double, copies bigint"),
        "name",
        "value",
        "copies",
        first=lambda size: F.lit(1),
        third=lambda size: F.ceil(size / 3),
        last=lambda size: size,
    )
    assert_rows(
        result_df,
        [
            (name, min(v), sorted(v)[ceil(len(v) / 3) - 1], max(v))
            for name, v in groups.items()
        ],
    )


def test_drift_distance_is_null_for_empty_baseline(spark):
    current_df = create_small_df(spark, [("a",), (None,)], "c string")
    assert_rows(
        compute_drift(current_df.limit(0), current_df), [("c", None, 0.5, 1, 0, None)]
    )


def test_connected_components_handles_long_chains_and_large_stars(spark):
    nodes = random.Random(3).sample(range(-(10**6), 10**6), 700)
    chain = nodes[:300]
    star = nodes[300:650]
    cycle = nodes[650:698]
    pair = nodes[698:]
    edges = [*pairwise(chain), *((max(star), leaf) for leaf in star)]
    edges += [*pairwise([*cycle, cycle[0]]), tuple(pair), tuple(pair[::-1])]

    nodes_by_component = defaultdict(list)
    for row in connected_components(
        create_small_df(spark, edges, "a bigint, b bigint")
    ).collect():
        nodes_by_component[row.component].append(row.node)
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, [chain, star, cycle, pair])
    )


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for a in left:
        prev_row, row = row, [row[0] + 1]
        for j, b in enumerate(right):
            row.append(min(row[-1] + 1, prev_row[j + 1] + 1, prev_row[j] + (a != b)))
    return row[-1]


@pytest.mark.parametrize("max_cells_in_one_partition", [0, 100])
def test_raking_matches_iterative_matrix_scaling(spark, max_cells_in_one_partition):
    sample = np.array([[5, 0, 2], [1, 7, 3]])
    population = sample + np.array([[1, 4, 0], [9, 2, 5]])
    weights = np.ones(sample.shape)
    for axis in (1, 0, 1, 0):
        weights *= population.sum(axis, keepdims=True) / (weights * sample).sum(
            axis, keepdims=True
        )

    indices = list(np.ndindex(sample.shape))
    rows = [(*index, int(sample[index]), int(population[index])) for index in indices]
    cells_df = create_small_df(
        spark, rows, "a int, b int, sample bigint, population bigint"
    )
    assert_rows(
        rake(
            cells_df, ["a", "b"], "sample", "population", 2, max_cells_in_one_partition
        ),
        [
            (*index, int(sample[index]), float(weights[index]))
            for index in indices
            if sample[index]
        ],
    )


@pytest.mark.parametrize("wrong_estimate", [None, 0, 1000])
def test_minimal_keys_match_exhaustive_search(spark, monkeypatch, wrong_estimate):
    if wrong_estimate is not None:
        monkeypatch.setattr(
            "rollbook.operators.candidate_keys._estimated_counts",
            lambda df, column_sets: dict.fromkeys(column_sets, wrong_estimate),
        )
    rng = random.Random(5)
    cardinalities = {"a": 2, "b": 4, "c": 7, "d": 9, "e": 300, "f": 10**6}
    rows = {
        tuple(rng.randrange(size) or None for size in cardinalities.values())
        for _ in range(60)
    }

    expected_keys = {}
    for size in range(1, 7):
        for indices in combinations(range(6), size):
            distinct_count = len(
                {tuple(row[index] for index in indices) for row in rows}
            )
            if distinct_count >= 0.9 * len(rows) and not any(
                set(key) < set(indices) for key in expected_keys
            ):
                expected_keys[indices] = (
                    ",".join("abcdef"[i] for i in indices),
                    size,
                    distinct_count,
                    len(rows),
                )

    assert max(map(len, expected_keys)) >= 3
    input_df = create_small_df(
        spark, [*rows, *rows], ", ".join(f"{name} int" for name in cardinalities)
    )
    assert_rows(find_minimal_keys(input_df, 90), expected_keys.values())


def test_minimal_key_aggregations_never_exceed_input_row_count(
    spark, configure, monkeypatch
):
    configure("spark.sql.adaptive.enabled", "false")
    rows = [
        tuple((x + n * y) % 23 for n in range(6))
        for x, y in product(range(23), repeat=2)
    ]
    input_df = create_small_df(
        spark, rows, ", ".join(f"{name} int" for name in "abcdef")
    )
    original_collect = type(input_df).collect
    output_row_counts = []

    def collect_and_record_metrics(df):
        result = original_collect(df)
        aggregate_nodes = (
            node for node in iter_plan_nodes(df) if node.nodeName() == "HashAggregate"
        )
        output_row_counts.extend(
            node.metrics().apply("numOutputRows").value() for node in aggregate_nodes
        )
        return result

    monkeypatch.setattr(type(input_df), "collect", collect_and_record_metrics)
    monkeypatch.setattr(
        type(input_df),
        "count",
        lambda df: collect_and_record_metrics(df.groupBy().count())[0][0],
    )
    keys_df = find_minimal_keys(input_df, 90)
    assert max(output_row_counts) == len(rows)
    assert_rows(
        keys_df, [(",".join(key), 2, 529, 529) for key in combinations("abcdef", 2)]
    )
