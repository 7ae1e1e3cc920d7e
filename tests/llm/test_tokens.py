"""Validate token counts and sequence packing against the tokenizers library."""

import os
import random
import zlib
from itertools import combinations, groupby, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from rollbook.llm import packing, queries, tokenizing
from rollbook.llm.arrays import string_hashes
from rollbook.llm.packing import (
    CutPenalties,
    find_optimal_cuts,
    pack_documents,
    build_padded_sequences,
)
from rollbook.llm.queries import COUNTING_TOKENIZER, PACKING_TOKENIZER
from rollbook.llm.texts import Texts
from rollbook.llm.token_counts import count_merges, count_tokens
from rollbook.llm.tokenizing import TOKENIZER_DIR_ENV_VAR, WordCache
from tests.llm.corpora import (
    generate_edge_case_corpus,
    create_documents_df,
    rank,
    load_sample_corpus,
    with_clashing_columns,
)
from tests.support import assert_rows, assert_same, data_folder, get_physical_plan

# Synthetic edge cases for whitespace splitting: rare spaces, combining marks and special tokens.
SPACES = (
    *" \n\t\x0b\x1c\x85\xa0\N{EM SPACE}\N{LINE SEPARATOR}\N{IDEOGRAPHIC SPACE}",
    "  ",
    "\r\n",
)
WORDS = (
    *"aéİß½😀\0\N{COMBINING ACUTE ACCENT}",
    "It's",
    "'ll",
    "ΟΔΟΣ",
    "123",
    "!!",
    "漢字",
)
SPECIAL = ("<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>", "<|end")
FRAGMENTS = (*SPACES, *WORDS, *SPECIAL)


def make_edge_case_rows():
    rng = random.Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randint(1, 25))) for _ in range(600)]
    return [
        *generate_edge_case_corpus(),
        *enumerate([*texts, "ab" * 30_000], start=10_000),
    ]


def make_reference_encoder(name):
    tokenizer = Tokenizer.from_file(str(Path(os.environ[TOKENIZER_DIR_ENV_VAR], name)))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", [COUNTING_TOKENIZER, PACKING_TOKENIZER])
def test_token_counts_match_reference_tokenizer(spark, name):
    rows = make_edge_case_rows()
    encode = make_reference_encoder(name)
    counts_df = count_tokens(
        with_clashing_columns(create_documents_df(spark, rows)), name
    )
    assert_rows(
        counts_df.select("doc_id", "n_tokens"),
        [(i, len(encode(text))) for i, text in rows],
    )


def test_token_count_report_matches_reference_without_shuffle(spark):
    encode = make_reference_encoder(COUNTING_TOKENIZER)
    report_df = queries.token_counts(spark, data_folder("sf0.001"))
    sizes = [
        (i, len(text.encode()), len(encode(text))) for i, text in load_sample_corpus()
    ]
    assert_rows(report_df, [(*row, row[2] > 2048) for row in sizes])
    assert "Exchange" not in get_physical_plan(report_df)


def test_bpe_merges_lowest_rank_first_then_leftmost():
    assert (
        count_merges(list("abcd"), {("b", "c"): 0, ("a", "b"): 1, ("c", "d"): 2}) == 1
    )
    assert count_merges(list("aaa"), {("a", "a"): 0, ("a", "aa"): 1}) == 1
    assert count_merges(list("aaa"), {("a", "a"): 0, ("aa", "a"): 1}) == 2
    assert count_merges([], {}) == 0


@pytest.mark.parametrize("word_end", ["</w>", None], ids=["by word", "by text"])
def test_word_cache_handles_eviction_and_hash_collisions(monkeypatch, word_end):
    monkeypatch.setattr(tokenizing, "MAX_REMEMBERED_BYTES", 3000)
    monkeypatch.setattr(
        tokenizing, "string_hashes", lambda *ranges: string_hashes(*ranges) % 99
    )
    model = {"end_of_word_suffix": word_end}
    config = {
        "pre_tokenizer": None,
        "normalizer": None,
        "added_tokens": [],
        "model": model,
    }
    cache = WordCache(config, lambda words: pa.array(words, pa.string()))
    for seed in range(3):
        texts = [text or "" for _, text in generate_edge_case_corpus(seed)]
        words, offsets = cache.apply(Texts.of(pa.array(texts)))
        assert [
            "".join(words[start:end].to_pylist()) for start, end in pairwise(offsets)
        ] == texts


def assert_gapless(pieces, capacity):
    """Assert that each sequence is contiguous and within capacity, and return the padding ratio."""
    lengths = []
    for _, sequence in groupby(pieces, lambda piece: piece.sequence_id):
        next_offset = 0
        for piece in sequence:
            assert piece.offset == next_offset and piece.length > 0
            next_offset += piece.length
        lengths.append(next_offset)
    assert max(lengths) <= capacity
    return 1 - sum(lengths) / (capacity * len(lengths))


@pytest.mark.parametrize("capacity", [7, 256])
def test_packs_every_token_exactly_once_in_order(spark, monkeypatch, capacity):
    monkeypatch.setattr(packing, "SHARD_BYTES", 20_000)
    monkeypatch.setattr(packing, "SECTION_BYTES", 15_000)
    rows = make_edge_case_rows()
    encode = make_reference_encoder(PACKING_TOKENIZER)
    docs_df = with_clashing_columns(create_documents_df(spark, rows))
    packed_df = pack_documents(docs_df, PACKING_TOKENIZER, 1, capacity)
    pieces = sorted(
        packed_df.collect(), key=lambda piece: (piece.sequence_id, piece.offset)
    )
    assert_gapless(pieces, capacity)
    assert pieces[-1].sequence_id >> (packing.SECTION_BITS + packing.SEQUENCE_BITS) > 1

    documents = []
    for piece in pieces:
        if piece.start == 0:
            documents.append((piece.doc_id, piece.doc_tokens, []))
        assert (piece.doc_id, piece.start) == (documents[-1][0], len(documents[-1][2]))
        documents[-1][2].extend(np.frombuffer(piece.ids, "<u4").tolist())
    actual = [(rank(doc_id), size, tokens) for doc_id, size, tokens in documents]
    expected = sorted(
        (rank(i), len(encode(text)) + 1, [*encode(text), 1]) for i, text in rows
    )
    assert sorted(actual) == expected
    assert [row[0] for row in actual] == [row[0] for row in expected]

    reordered_df = create_documents_df(spark, rows[::-1]).coalesce(1)
    assert_same(pack_documents(reordered_df, PACKING_TOKENIZER, 1, capacity), packed_df)


def test_packing_report_has_low_padding_ratio_on_sample_data(spark):
    encode = make_reference_encoder(PACKING_TOKENIZER)
    tokens = {
        i: np.array([*encode(text), 1], "<u4") for i, text in load_sample_corpus()
    }
    report_rows = queries.packed_sequences(spark, data_folder("sf0.001")).collect()
    pieces = sorted(report_rows, key=lambda piece: (piece.sequence_id, piece.offset))
    assert assert_gapless(pieces, 2048) < 0.02
    assert sum(piece.length for piece in pieces) == sum(map(len, tokens.values()))
    for piece in pieces:
        expected_ids = tokens[piece.doc_id][piece.start : piece.start + piece.length]
        assert piece.ids_crc32 == zlib.crc32(expected_ids.tobytes())


def test_cuts_prefer_document_then_sentence_boundaries(spark):
    docs_df = create_documents_df(
        spark, [(1, "a b c"), (2, "a b c d. e f g h"), (3, "a b c d e")]
    )
    packed_df = pack_documents(docs_df, PACKING_TOKENIZER, 1, 7, CutPenalties(2, 50, 1))
    assert_rows(
        packed_df.select("sequence_id", "doc_id", "start", "length"),
        [(0, 1, 0, 4), (1, 2, 0, 5), (2, 2, 5, 5), (3, 3, 0, 6)],
    )


def test_padded_sequences_preserve_token_order(spark):
    rows = [(1, "a b c"), (2, None), (3, "a b c d. e f g h")]
    encode = make_reference_encoder(PACKING_TOKENIZER)
    pieces_df = pack_documents(
        create_documents_df(spark, rows),
        PACKING_TOKENIZER,
        1,
        7,
        CutPenalties(2, 50, 1),
    )
    tokens = [token for _, text in rows for token in (*encode(text), 1)]
    pad_id = 50_256
    for capacity, padding in ((7, [pad_id, pad_id]), (3, [])):
        sequences = sorted(
            build_padded_sequences(pieces_df, pad_id, capacity).collect()
        )
        assert [row[:3] for row in sequences] == [
            (0, 5, [0, 4]),
            (1, 5, [0]),
            (2, 5, [0]),
        ]
        actual_ids = [np.frombuffer(row.ids, "<u4").tolist() for row in sequences]
        assert actual_ids == [
            tokens[start : start + 5] + padding for start in (0, 5, 10)
        ]
    assert_rows(build_padded_sequences(pieces_df.limit(0), pad_id), [])


@pytest.mark.parametrize("seed", range(20))
def test_optimal_cuts_minimize_cost(seed):
    rng, capacity = random.Random(seed), 12
    positions = np.cumsum([0, *(rng.randint(1, 8) for _ in range(10))]).tolist()
    penalties = {position: rng.choice([0, 3, 20]) for position in positions}

    def compute_cost(cuts):
        if any(end - start > capacity for start, end in pairwise(cuts)):
            return float("inf")
        return sum(
            capacity - (end - start) + penalties[end] for start, end in pairwise(cuts)
        )

    candidates = (
        inner for size in range(10) for inner in combinations(positions[1:-1], size)
    )
    best_cuts = find_optimal_cuts(positions, list(penalties.values()), capacity)
    assert (best_cuts[0], best_cuts[-1]) == (0, positions[-1])
    assert compute_cost(best_cuts) == min(
        compute_cost([0, *inner, positions[-1]]) for inner in candidates
    )


def test_handles_empty_input(spark):
    assert_rows(count_tokens(create_documents_df(spark, []), COUNTING_TOKENIZER), [])
    assert_rows(
        pack_documents(create_documents_df(spark, []), PACKING_TOKENIZER, 1), []
    )
