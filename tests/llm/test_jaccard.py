import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from rollbook.llm import jaccard, prefix_tree, queries
from rollbook.llm.jaccard import find_near_duplicate_components, find_similar_pairs
from rollbook.llm.prefix_tree import PrefixTree
from rollbook.operators import skew
from tests.llm.corpora import (
    generate_edge_case_corpus,
    create_documents_df,
    load_sample_corpus,
    with_clashing_columns,
)
from tests.support import assert_rows, data_folder


def shingles(text, ngram):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - ngram + 1, 1)) if words else []
    return frozenset(tuple(words[start : start + ngram]) for start in starts)


def all_links(shingle_sets, threshold):
    for (a, left), (b, right) in combinations(shingle_sets, 2):
        if a is not None and b is not None and left and right:
            overlap = len(left & right)
            if overlap >= threshold * (union := len(left) + len(right) - overlap):
                yield min(a, b), max(a, b), overlap / union


def brute_force(rows, ngram=5, threshold=0.75):
    shingle_sets = [(doc_id, shingles(text, ngram)) for doc_id, text in rows]
    component_ids = {doc_id: doc_id for doc_id, _ in rows}
    for a, b, _ in all_links(shingle_sets, threshold):
        min_label, max_label = sorted([component_ids[a], component_ids[b]])
        component_ids = {
            node: min_label if label == max_label else label
            for node, label in component_ids.items()
        }
    return [
        (doc_id, len(shingle_set), component_ids[doc_id])
        for doc_id, shingle_set in shingle_sets
    ]


def make_near_duplicate_chain():
    """Build texts that are similar only to their neighbours, so pairs must be found across tiles."""
    words = [f"w{i}" for i in range(400)]
    return [
        (9000 - start, " ".join(words[start : start + 40]))
        for start in range(0, 360, 5)
    ]


def test_components_match_brute_force_on_edge_cases(spark, finely_divided):
    rows = generate_edge_case_corpus() + make_near_duplicate_chain()
    assert_rows(
        find_near_duplicate_components(create_documents_df(spark, rows)),
        brute_force(rows),
    )


def test_report_matches_brute_force_on_sample_data(spark):
    expected = brute_force(load_sample_corpus())
    assert any(doc_id != component_id for doc_id, _, component_id in expected)
    assert_rows(queries.near_duplicates(spark, data_folder("sf0.001")), expected)


def test_finds_all_similar_pairs_of_distinct_sets(spark, finely_divided):
    rows_at_threshold = [(7001, "p q r s"), (7002, "p q r t")]
    rows = (
        generate_edge_case_corpus(seed=1)[:-4]
        + make_near_duplicate_chain()
        + rows_at_threshold
    )
    shingle_sets = [(doc_id, shingles(text, 2)) for doc_id, text in rows]
    canonical_ids = {}
    for doc_id, shingle_set in sorted(
        row for row in shingle_sets if row[0] is not None and row[1]
    ):
        canonical_ids.setdefault(shingle_set, doc_id)
    expected = list(
        all_links(
            [(doc_id, shingle_set) for shingle_set, doc_id in canonical_ids.items()],
            0.5,
        )
    )
    assert (7001, 7002, 0.5) in expected

    pairs = find_similar_pairs(
        with_clashing_columns(create_documents_df(spark, rows)), ngram=2, threshold=0.5
    )
    assert_rows(pairs.links, expected)
    assert_rows(
        pairs.members,
        [
            (
                i,
                len(shingle_set),
                None if i is None else canonical_ids.get(shingle_set, i),
            )
            for i, shingle_set in shingle_sets
        ],
    )


def test_handles_sets_larger_than_tile_size(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "TILE_TOKENS", 50)
    rows = make_near_duplicate_chain()
    assert_rows(
        find_near_duplicate_components(create_documents_df(spark, rows)),
        brute_force(rows),
    )


def test_skewed_join_on_shared_passage_is_split_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "TILE_TOKENS", 1000)
    monkeypatch.setattr(skew, "PAIRS_PER_PIECE", 500)
    join_calls = []

    def join_spy(input_df, *args):
        join_calls.append((input_df, skew.join_many_to_many(input_df, *args)))
        return join_calls[-1][1]

    monkeypatch.setattr(jaccard, "join_many_to_many", join_spy)
    passage = " ".join(f"w{i}" for i in range(44))
    rows = [
        (n, f"{passage} a{n} b{n} c{n} d{n} e{n} f{n} g{n} h{n}") for n in range(120)
    ]
    rows += [(n, f"{passage} a{n} b{n} c{n} d{n} e{n} f{n}") for n in range(200, 230)]
    expected = brute_force(rows)
    assert 100 < len({component_id for _, _, component_id in expected}) < len(rows)
    assert_rows(
        find_near_duplicate_components(create_documents_df(spark, rows)), expected
    )

    ((input_df, pairs),) = join_calls
    assert (
        input_df.groupBy("token").count().agg(F.max("count")).first()[0] < len(rows) / 2
    )
    by_token = pairs.withColumn("task", F.spark_partition_id()).groupBy("token")
    assert max(by_token.agg(F.count_distinct("task")).drop("token").collect())[0] > 2


def test_handles_empty_input(spark):
    assert_rows(find_near_duplicate_components(create_documents_df(spark, [])), [])


@pytest.mark.parametrize("threshold", [Fraction(1, 3), Fraction(3, 4), Fraction(1)])
def test_prefix_tree_search_matches_brute_force(monkeypatch, threshold):
    monkeypatch.setattr(prefix_tree, "MAX_CELLS", 300)
    rng = random.Random(2)
    sets = [set(rng.sample(range(12), rng.randint(1, 9))) for _ in range(160)]
    sizes = np.array([len(tokens) + (rng.random() < 0.3) for tokens in sets])
    tree = PrefixTree(
        [np.array(sorted(tokens)) for tokens in sets], sizes, np.arange(100)
    )
    actual = {
        (indexed_id, probe_id, overlap)
        for indexed_id, probe_ids, overlaps in tree.search(
            np.arange(80, 160), threshold
        )
        for probe_id, overlap in zip(probe_ids.tolist(), overlaps.tolist(), strict=True)
    }
    overlaps = {
        (a, b, len(sets[a] & sets[b])) for a in range(100) for b in range(80, 160)
    }
    assert actual == {
        (a, b, n)
        for a, b, n in overlaps
        if n >= threshold * int(sizes[a] + sizes[b] - n)
    }
