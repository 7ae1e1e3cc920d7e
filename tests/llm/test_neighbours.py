from math import inf, nan

import numpy as np
import pyarrow.parquet as pq
import pytest

from rollbook.llm import neighbours, queries
from rollbook.llm.dimension_scan import RotatedSpace, l2_norms
from rollbook.llm.neighbours import IndexSettings, find_nearest_neighbours
from rollbook.runtime import create_small_df
from tests.llm.corpora import with_clashing_columns
from tests.support import assert_rows, data_folder, get_physical_plan


def create_embeddings_df(spark, rows):
    return with_clashing_columns(
        create_small_df(spark, rows, "vec_id bigint, embedding array<float>")
    )


def compute_recall(result, vectors, query_ids, k):
    """Return recall@k against brute force, asserting that scores and ranks are exact.

    A vector's id is its index in `vectors`.
    """
    rows = sorted(result.collect())
    assert [row[:2] for row in rows] == [
        (q, rank) for q in query_ids for rank in range(1, k + 1)
    ]
    hits = 0
    for i, query_id in enumerate(query_ids):
        scores = (vectors * vectors[query_id]).sum(axis=1)
        scores[query_id] = -inf
        top_k = rows[i * k : (i + 1) * k]
        assert top_k == sorted(top_k, key=lambda row: (-row.score, row.vec_id))
        assert [row.score for row in top_k] == pytest.approx(
            [scores[r.vec_id] for r in top_k], 1e-12
        )
        hits += len(
            {row.vec_id for row in top_k} & set(np.argsort(-scores, kind="stable")[:k])
        )
    return hits / len(rows)


def test_recall_on_sample_data(spark):
    table = pq.read_table(f"{data_folder('sf0.1')}/embeddings.parquet").sort_by(
        "vec_id"
    )
    vectors = np.array(table["embedding"].to_pylist())
    result = queries.similar_embeddings(spark, data_folder("sf0.1"))
    assert compute_recall(result, vectors, range(0, len(vectors), 20), 20) >= 0.95


def test_recall_with_varying_norms_and_heavily_duplicated_vector(
    spark, like_a_cluster, monkeypatch
):
    monkeypatch.setattr(neighbours, "SHARD_NUMBERS", 40 * 100)
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(3000, 40)) * rng.uniform(0.2, 3, (3000, 1))
    vectors[::3] = 3 * rng.normal(size=40)
    vectors = vectors.astype(np.float32).astype(float)
    df = create_embeddings_df(spark, list(enumerate(vectors.tolist())))
    result = find_nearest_neighbours(
        df, df.filter("vec_id % 20 = 0"), 10, IndexSettings(900)
    )
    assert compute_recall(result, vectors, range(0, 3000, 20), 10) >= 0.9


def test_preserves_double_precision_with_more_shard_groups_than_tasks(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "SHARD_NUMBERS", 8 * 20)
    monkeypatch.setattr(neighbours, "MAX_SITE_SHARDS", 2)
    vectors = np.random.default_rng(2).normal(size=(1000, 8))
    schema = "vec_id bigint, embedding array<double>"
    df = create_small_df(spark, list(enumerate(vectors.tolist())), schema)
    result = find_nearest_neighbours(df, df.filter("vec_id % 20 = 0"), 5)
    assert "hashpartitioning(site" not in get_physical_plan(result)
    assert compute_recall(result, vectors, range(0, 1000, 20), 5) >= 0.9


def test_skips_invalid_rows_and_breaks_ties_by_smaller_id(spark):
    invalid_vectors = [
        None,
        [],
        [0, -0.0],
        [1, None],
        [nan, 1],
        [1, inf],
        [1, -inf],
        [1, 2, 3],
    ]
    rows = [
        (1, [1, 0]),
        (4, [2, 1]),
        (3, [2, 5]),
        (2, [-1, 0]),
        (2, [-1, 0]),
        (None, [9, 9]),
    ]
    df = create_embeddings_df(spark, [*rows, *enumerate(invalid_vectors, start=10)])
    assert_rows(
        find_nearest_neighbours(
            df, df.filter("vec_id IS NULL OR vec_id NOT IN (3, 4)")
        ),
        [
            *((1, 1, 3, 2.0), (1, 2, 4, 2.0), (1, 3, 2, -1.0), (1, 4, 2, -1.0)),
            *((2, 1, 1, -1.0), (2, 2, 3, -2.0), (2, 3, 4, -2.0)),
        ],
    )


@pytest.mark.parametrize("rows", [[], [(1, [1.0])]])
def test_returns_no_rows_without_candidates(spark, rows):
    assert_rows(
        find_nearest_neighbours(
            create_embeddings_df(spark, rows), create_embeddings_df(spark, rows)
        ),
        [],
    )


def test_prunes_most_candidates_before_scanning_all_dimensions():
    rng = np.random.default_rng(1)
    query_vectors = rng.normal(size=(20, 255))
    nearby_vectors = query_vectors + 0.3 * rng.normal(size=(20, 255))
    vectors = np.concatenate([nearby_vectors, rng.normal(size=(900, 255))])
    space = RotatedSpace.random(255, l2_norms(vectors).max(), 32, 2.1, seed=0)
    min_scores = 0.95 * (query_vectors * vectors[:20]).sum(axis=1)
    blocks = space.column_blocks(vectors)
    assert [
        indices.tolist()
        for indices in space.survivors(blocks, query_vectors, min_scores)
    ] == [[*range(20)]] * 2

    # Drop the distant vectors' later dimensions, so the scan fails if it tries to read them.
    truncated_blocks = [*blocks[:4], *(block[:20] for block in blocks[4:])]
    assert len(space.survivors(truncated_blocks, query_vectors, min_scores)[0]) == 20
