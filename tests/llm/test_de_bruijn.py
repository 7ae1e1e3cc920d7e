import hashlib

import pytest

from rollbook.llm import queries
from rollbook.llm.de_bruijn import remove_repeated_words, find_repeated_passages
from tests.llm.corpora import (
    generate_edge_case_corpus,
    create_documents_df,
    rank,
    load_sample_corpus,
    with_clashing_columns,
)
from tests.support import assert_rows, data_folder


def brute_force(rows, window):
    tokenised_docs = [(doc_id, (text or "").encode().split()) for doc_id, text in rows]
    first_occurrence = {}
    for doc_id, words in tokenised_docs:
        for start in range(len(words) - window + 1):
            ngram = tuple(words[start : start + window])
            position = (rank(doc_id), start)
            first_occurrence[ngram] = min(
                position, first_occurrence.get(ngram, position)
            )
    for doc_id, words in tokenised_docs:
        removed_indices = set()
        for start in range(len(words) - window + 1):
            if first_occurrence[tuple(words[start : start + window])] < (
                rank(doc_id),
                start,
            ):
                removed_indices.update(range(start, start + window))
        deduplicated_text = b" ".join(
            word for index, word in enumerate(words) if index not in removed_indices
        )
        yield doc_id, len(words), len(removed_indices), deduplicated_text.decode()


@pytest.mark.parametrize("window", [20, 2])
def test_matches_brute_force_on_edge_cases(spark, finely_divided, window):
    rows = generate_edge_case_corpus()
    assert_rows(
        remove_repeated_words(create_documents_df(spark, rows), window),
        brute_force(rows, window),
    )


def test_report_matches_brute_force_on_sample_data(spark):
    expected = [
        (*counts, hashlib.sha256(deduplicated_text.encode()).hexdigest())
        for *counts, deduplicated_text in brute_force(load_sample_corpus(), 20)
    ]
    assert any(row[2] for row in expected)
    assert_rows(queries.repeated_words(spark, data_folder("sf0.001")), expected)


def test_compacts_paths_up_to_branch_points(spark):
    rows = list(enumerate(["a b c d e f g h"] * 2 + ["a b c d e x y"] * 2, start=1))
    assert_rows(
        find_repeated_passages(
            with_clashing_columns(create_documents_df(spark, rows)), window=3
        ),
        [(1, 0, 5, 4), (1, 3, 5, 2), (3, 3, 4, 2)],
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_handles_empty_or_blank_corpus_with_clashing_columns(spark, rows):
    result = remove_repeated_words(
        with_clashing_columns(create_documents_df(spark, rows))
    )
    assert_rows(
        result.select("doc_id", "n_words", "n_removed", "kept"), brute_force(rows, 20)
    )
