import hashlib
import random
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pytest

from rollbook.llm import queries
from rollbook.llm.arrays import HASH_BASE
from rollbook.llm.suffix_dedup import remove_repeated_bytes
from rollbook.llm.suffix_sort import SuffixSorter
from tests.llm.corpora import (
    generate_edge_case_corpus,
    create_documents_df,
    rank,
    load_sample_corpus,
    with_clashing_columns,
)
from tests.support import assert_rows, data_folder


def brute_force(rows, window):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_seen = {}
    for doc_id, text in sorted(texts, key=lambda row: rank(row[0])):
        for start in range(len(text) - window + 1):
            first_seen.setdefault(text[start : start + window], rank(doc_id))
    for doc_id, text in texts:
        removed = [False] * len(text)
        for start in range(len(text) - window + 1):
            if first_seen[text[start : start + window]] < rank(doc_id):
                removed[start : start + window] = [True] * window
        runs = [
            list(run)
            for is_dup, run in groupby(range(len(text)), removed.__getitem__)
            if is_dup
        ]
        spans = [{"start": run[0], "length": len(run)} for run in runs]
        deduped = bytes(
            byte for byte, is_dup in zip(text, removed, strict=True) if not is_dup
        )
        yield doc_id, len(text), sum(removed), spans, deduped


@pytest.mark.parametrize("window", [50, 7])
def test_matches_brute_force_on_edge_cases(spark, finely_divided, window):
    rows = generate_edge_case_corpus()
    assert_rows(
        remove_repeated_bytes(create_documents_df(spark, rows), window),
        brute_force(rows, window),
    )


def test_report_matches_brute_force_on_sample_data(spark):
    expected = [
        (doc_id, size, n_removed, len(spans), hashlib.sha256(deduped).hexdigest())
        for doc_id, size, n_removed, spans, deduped in brute_force(
            load_sample_corpus(), 50
        )
    ]
    assert any(row[2] for row in expected)
    assert_rows(queries.repeated_bytes(spark, data_folder("sf0.001")), expected)


def test_expands_spans_to_character_boundaries_and_preserves_extra_columns(spark):
    """The two accented characters have the same leading UTF-8 byte."""
    rows = [(1, "12345é"), (2, "x12345èy"), (3, "34"), (4, "5é")]
    docs_df = with_clashing_columns(create_documents_df(spark, rows))
    result_df = remove_repeated_bytes(docs_df, 5, whole_characters=True)
    assert result_df.columns.count("kept") == 1
    assert_rows(
        result_df.selectExpr(
            "doc_id", "CAST(kept AS string)", "n_removed", "`odd.name`", "address"
        ),
        [
            (1, "12345é", 0, "extra", "extra"),
            (2, "xy", 7, "extra", "extra"),
            (3, "34", 0, "extra", "extra"),
            (4, "5é", 0, "extra", "extra"),
        ],
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_corpus_without_text(spark, rows):
    assert_rows(
        remove_repeated_bytes(create_documents_df(spark, rows)), brute_force(rows, 50)
    )


@pytest.mark.parametrize("base", [HASH_BASE, 1], ids=["sound hash", "colliding hash"])
def test_suffix_sort_handles_hash_collisions(base):
    rng = random.Random(1)
    text = bytes(rng.choices(b"\0ab", k=900))
    starts = np.arange(860)
    lengths = np.array([rng.randint(1, 40) for _ in starts])
    boundaries = [0, 1, 3, 500, 860]
    sorter = SuffixSorter(np.frombuffer(text, np.uint8), 40, base)
    order, lcp_lengths = sorter.sort(starts, lengths, np.isin(starts, boundaries))

    suffixes = [
        text[start : start + length]
        for start, length in zip(starts, lengths, strict=True)
    ]
    for first, end in zip(boundaries, boundaries[1:], strict=False):
        assert order[first:end].tolist() == sorted(
            range(first, end), key=suffixes.__getitem__
        )
        for index in range(first + 1, end):
            adjacent_suffixes = [suffixes[order[index - 1]], suffixes[order[index]]]
            assert lcp_lengths[index] == len(commonprefix(adjacent_suffixes))
    pairs = starts[:-1], starts[1:], lengths[1:]
    extensions_match = (
        sorter.hashed_extension(*pairs) == sorter.literal_extension(*pairs)
    ).all()
    assert extensions_match == (base == HASH_BASE)
