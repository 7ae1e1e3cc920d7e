from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from rollbook.llm import arrays, exchange
from rollbook.llm.blocks import MAX_COUNT, Census, Corpus
from rollbook.llm.exchange import (
    MESSAGES_SCHEMA,
    Exchange,
    make_duplicate_key_combiner,
    take,
)
from rollbook.llm.tasks import with_library_shipped
from rollbook.llm.texts import Texts, Words
from tests.llm.corpora import generate_edge_case_corpus, create_documents_df


def test_pack_unpack_round_trip():
    rng = np.random.default_rng(0)
    records = {
        "to": np.sort(rng.integers(0, 5, 300)),
        "rank": rng.integers(-(2**63), 2**63 - 1, 300),
        "text": rng.integers(0, 256, (300, 3), np.uint8),
    }
    shuffle = Exchange.among(5, rank="i8", text="(3,)u1")
    messages = shuffle.pack(records)
    assert messages["address"].to_pylist() == list(range(5))
    np.testing.assert_equal(shuffle.unpack(messages["parcel"]), records)


def test_retry_with_reordered_records_uses_same_relays():
    records = {"to": np.arange(5000), "key": np.arange(5000) ** 2}
    shuffle = Exchange.among(5000, key="u8")
    original, retried = (
        shuffle.pack(take(records, slice(None, None, step))) for step in (1, -1)
    )
    assert original["parcel"] != retried["parcel"]
    assert (
        original["relay"] == retried["relay"]
        and len(set(original["relay"].to_pylist())) > 20
    )


@pytest.mark.parametrize("addresses", [1, 1024, 1025, 50_000_000])
def test_fan_out_per_hop_stays_within_limit(addresses):
    strides = [addresses, *Exchange.among(addresses).strides]
    assert strides[-1] == 1
    assert all(
        a <= b * exchange.MAX_FAN_OUT
        for a, b in zip(strides, strides[1:], strict=False)
    )


@pytest.mark.parametrize("crowd", [3, 1000])
def test_counts_keys_across_blocks_and_relays(
    spark, finely_divided, monkeypatch, crowd
):
    monkeypatch.setattr(exchange, "CROWD", crowd)
    rows = generate_edge_case_corpus()
    corpus = Corpus.store(create_documents_df(spark, rows), "doc_id", "text")
    key_counter = Census.of(corpus)
    assert len(key_counter.reports.strides) > 1 and len(key_counter.replies.strides) > 1

    def get_word_counts(block, messages):
        words = Words.of(block.texts)
        counts = key_counter.counts(words.hashes(), messages).astype(np.int64)
        return pa.table(
            {"word": words.spelled.to_arrow().cast(pa.binary()), "count": counts}
        )

    counts = key_counter.take(corpus, lambda block: Words.of(block.texts).hashes())
    result_rows = (
        corpus.scan(get_word_counts, "word binary, count bigint", counts)
        .distinct()
        .collect()
    )
    expected = Counter(
        word for _, text in rows for word in (text or "").encode().split()
    )
    actual = {bytes(word[:-1]): count for word, count in result_rows}
    saturated = {word: MAX_COUNT for word in actual if actual[word] == MAX_COUNT}
    assert len(actual) == len(result_rows) and actual == dict(expected) | saturated
    assert bool(saturated) == (crowd == 3) and all(
        expected[word] >= 3 for word in saturated
    )


def test_hot_key_is_spread_across_reducers(spark, monkeypatch):
    monkeypatch.setattr(exchange, "MAX_FAN_OUT", 10)
    key_shuffle = Exchange.among(100, key="u8", block="u4", hot="u1")
    count_shuffle = Exchange.among(1, n="i8")

    def emit_hot_key(batches):
        for block in (block for batch in batches for block in batch["id"].to_pylist()):
            record = {"to": 42, "key": 7, "block": block, "hot": 0}
            yield from key_shuffle.pack(
                {name: np.array([record[name]]) for name in record}
            ).to_batches()

    def count_hot_records(records):
        return count_shuffle.pack(
            {"to": np.zeros(1), "n": np.array([records["hot"].sum()])}
        )

    messages = with_library_shipped(spark.range(2000)).mapInArrow(
        emit_hot_key, MESSAGES_SCHEMA
    )
    result = key_shuffle.reduce(
        messages, count_hot_records, make_duplicate_key_combiner("key", "hot", 1)
    ).toArrow()
    reducer_counts = count_shuffle.unpack(result["parcel"])["n"]
    assert reducer_counts.sum() == 2000 and reducer_counts.max() < 300


def test_equal_windows_have_equal_anchors_at_any_offset():
    rng = np.random.default_rng(1)
    lengths = [40_000, 3, 0, 30_000]
    texts = Texts(
        rng.integers(0, 2, sum(lengths), np.uint8), arrays.lengths_to_offsets(lengths)
    )
    starts, run_lengths, anchors = arrays.anchored_runs(
        texts.data, texts.offsets, 12, 5
    )
    positions = arrays.expand_ranges(starts, run_lengths)
    assert positions.tolist() == [*range(40_000 - 11), *range(40_003, 70_003 - 11)]
    assert run_lengths.max() == 8
    window_bytes = [texts.data[start : start + 12].tobytes() for start in positions]
    assert len(set(zip(window_bytes, anchors.repeat(run_lengths), strict=True))) == len(
        set(window_bytes)
    )
