"""Pack documents into training sequences in order, choosing cuts by dynamic programming."""

import json
from bisect import bisect_right
from collections import deque
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rollbook.llm.arrays import lengths_to_offsets, find_part_indices, expand_ranges
from rollbook.llm.blocks import MAX_RANK
from rollbook.llm.columns import column
from rollbook.llm.tasks import with_library_shipped
from rollbook.llm.texts import Texts
from rollbook.llm.tokenizing import WordCache, broadcast_tokenizer
from rollbook.runtime import materialize

SENTENCE_ENDS = (".", "!", "?", "\n", "。")

# Target shard size, increased if there would be more than MAX_SHARDS shards. The cap limits both
# the boundary list and the sample it is drawn from (SAMPLES_PER_SHARD keys per shard).
SHARD_BYTES = 4 << 20
MAX_SHARDS = 1 << 20
SAMPLES_PER_SHARD = 8

# Tasks process each shard in sections of at most roughly this size, regardless of shard size.
SECTION_BYTES = 16 << 20

# Sequence id layout, from high to low bits: shard number, section number, sequence number.
SECTION_BITS = 14
SEQUENCE_BITS = 28

PIECES_SCHEMA = (
    "id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, "
    "sequence_id bigint, offset bigint"
)


@dataclass(frozen=True)
class CutPenalties:
    """Cost of each type of cut, in padding tokens. Cuts between documents have no penalty.

    A sentence can only be truncated at multiples of `truncation_step` tokens.
    """

    sentence: int = 4
    truncation: int = 24
    truncation_step: int = 32


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    separator_id: int,
    capacity: int = 2048,
    penalties: CutPenalties = CutPenalties(),
    id_column: str = "doc_id",
    text_column: str = "text",
    order_column: str | None = None,
) -> DataFrame:
    """Concatenate tokenized documents and split them into sequences of up to `capacity` tokens.

    Documents are sorted ascending by the integer `order_column` (e.g. the mix slot), or by id if
    it is not given.

    Each document is encoded as its token ids followed by `separator_id`. The result has one row per
    document piece: (id, start, length, ids, doc_tokens, sequence_id, offset), where `ids` holds
    little-endian uint32 values. Sequence ids increase with the sort order but are not consecutive.

    Documents are range-partitioned into shards, which are packed in parallel. Within each, the cuts
    exactly minimise padding plus penalties. Shard boundaries depend only on the data, so the output
    is deterministic.

    Null or empty text produces only the separator, and long text spans multiple sequences. All rows
    are packed, including duplicates. Ties are broken by text hash and then by id, and nulls sort
    last. Other columns are ignored. Empty input returns an empty result.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    tokenizer_bc = broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    df = with_library_shipped(docs).select(
        column(id_column).cast("bigint").alias("id"),
        column(text_column).cast("string").alias("text"),
        F.ifnull(
            column(order_column or id_column).cast("bigint"), F.lit(MAX_RANK)
        ).alias("rank"),
    )
    df = df.withColumns(
        {"tie": F.xxhash64("text"), "size": F.zeroifnull(F.octet_length("text")) + 1}
    )
    boundaries_bc = docs.sparkSession.sparkContext.broadcast(
        _compute_shard_boundaries(df)
    )

    @F.arrow_udf("bigint")
    def assign_shard(ranks: pa.Array, tiebreakers: pa.Array) -> pa.Array:
        keys = zip(ranks.to_pylist(), tiebreakers.to_pylist(), strict=True)
        boundaries = boundaries_bc.value
        return pa.array([bisect_right(boundaries, key) for key in keys], pa.int64())

    def pack_section(section: pa.Table) -> pa.Table:
        section = section.sort_by("before")
        encoder = _get_encoder(tokenizer_bc.value)
        ids, offsets, ends_sentence = encoder.encode(
            Texts.of(section["text"]), separator_id
        )
        cuts = find_optimal_cuts(
            *_find_candidate_cuts(offsets, ends_sentence, capacity, penalties), capacity
        )
        return _build_pieces(section, ids, offsets, np.array(cuts))

    window = Window.partitionBy("shard").orderBy("rank", "tie", F.asc_nulls_last("id"))
    byte_offset = F.sum("size").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        df.withColumn("shard", assign_shard("rank", "tie"))
        .withColumn("before", F.zeroifnull(byte_offset))
        .withColumn(
            "section", F.expr(f"(shard << {SECTION_BITS}) + before DIV {SECTION_BYTES}")
        )
        .groupBy("shard", "section")
        .applyInArrow(pack_section, PIECES_SCHEMA)
        .withColumnRenamed("id", id_column)
    )


def build_padded_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = 2048
) -> DataFrame:
    """Concatenate the pieces from `pack_documents` into (sequence_id, n_tokens, piece_offsets, ids).

    `ids` uses the same encoding as the pieces and is right-padded to `capacity` with `pad_id`.
    `piece_offsets` holds the start of each document piece, for attention masking. Sequences are
    never truncated, even if packed for a larger capacity. Empty input returns an empty result.
    """
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces"),
    )
    pad_bytes = np.array(pad_id, "<u4").tobytes()
    concatenated = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded = F.rpad(
        concatenated,
        len(pad_bytes) * F.greatest("n_tokens", F.lit(capacity)),
        F.lit(pad_bytes),
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.expr("pieces.offset AS piece_offsets"),
        padded.alias("ids"),
    )


def find_optimal_cuts(
    positions: list[int], penalties: list[int], capacity: int
) -> list[int]:
    """Return the minimum-cost cuts among ascending `positions`, including the first and last.

    A sequence from i to j costs `capacity - (positions[j] - positions[i]) + penalties[j]`, so the
    best start for any j is the one within `capacity` that minimises `cost[i] + positions[i]`.
    A monotonic queue tracks this sliding-window minimum, with each start pushed and popped at most
    once. Adjacent positions must be at most `capacity` apart.
    """
    predecessors = [0] * len(positions)
    starts = deque([(positions[0], 0)])
    for end in range(1, len(positions)):
        while positions[starts[0][1]] < positions[end] - capacity:
            starts.popleft()
        adjusted_cost, predecessors[end] = starts[0]
        adjusted_cost += capacity + penalties[end]
        while starts[-1][0] >= adjusted_cost:
            starts.pop()
        starts.append((adjusted_cost, end))

    cut_indices = [len(positions) - 1]
    while cut_indices[-1]:
        cut_indices.append(predecessors[cut_indices[-1]])
    return [positions[cut] for cut in reversed(cut_indices)]


def _compute_shard_boundaries(df: DataFrame) -> list[tuple[int, int]]:
    """Return sort keys that split the text into evenly sized shards, using hash-based sampling."""
    keys = materialize(df.select("rank", "tie", "size"))
    total_bytes = keys.agg(F.sum("size")).first()[0] or 0
    bytes_per_sample = max(SHARD_BYTES, total_bytes // MAX_SHARDS) // SAMPLES_PER_SHARD
    sample = keys.filter(
        F.pmod(F.xxhash64("rank", "tie"), F.lit(bytes_per_sample)) < F.col("size")
    )
    sorted_sample = (
        sample.distinct()
        .toArrow()
        .sort_by([("rank", "ascending"), ("tie", "ascending")])
    )
    boundaries = sorted_sample[SAMPLES_PER_SHARD::SAMPLES_PER_SHARD]
    return list(
        zip(boundaries["rank"].to_pylist(), boundaries["tie"].to_pylist(), strict=True)
    )


class _TokenEncoder:
    def __init__(self, source: str):
        self.tokenizer = Tokenizer.from_str(source)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        vocab_ids = range(max(self.tokenizer.get_vocab().values()) + 1)
        decoded_tokens = (self.tokenizer.decode([token]) for token in vocab_ids)
        self.ends_sentence = np.array(
            [token.endswith(SENTENCE_ENDS) for token in decoded_tokens]
        )
        self.memo = WordCache(json.loads(source), self._encode_words)

    def encode(
        self, texts: Texts, separator_id: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return token ids, document offsets and a mask of tokens that end a non-final sentence."""
        ids_by_word, doc_word_offsets = self.memo.apply(texts)
        ids = ids_by_word.flatten().to_numpy()
        offsets = ids_by_word.offsets.to_numpy()[doc_word_offsets].astype(np.int64)
        ends_sentence = self.ends_sentence[ids]
        ends_sentence[offsets[offsets > 0] - 1] = False
        return (
            np.insert(ids, offsets[1:], separator_id),
            offsets + np.arange(len(offsets)),
            np.insert(ends_sentence, offsets[1:], False),
        )

    def _encode_words(self, words: list[str]) -> pa.ListArray:
        encoded = self.tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        lengths = np.bincount(
            np.array(encoded.word_ids, np.int64), minlength=len(words)
        )
        ids = np.array(encoded.ids, "<u4")
        return pa.ListArray.from_arrays(
            lengths_to_offsets(lengths).astype(np.int32), ids
        )


@lru_cache(maxsize=1)
def _get_encoder(source: str) -> _TokenEncoder:
    """Return the worker's cached encoder, so that it and its word cache are reused across tasks."""
    return _TokenEncoder(source)


def _find_candidate_cuts(
    offsets: np.ndarray,
    ends_sentence: np.ndarray,
    capacity: int,
    penalties: CutPenalties,
) -> tuple[list[int], list[int]]:
    """Return the positions where a sequence may end and the penalty for each."""
    sentence_cuts = np.flatnonzero(ends_sentence) + 1
    boundaries = np.sort(np.concatenate([offsets, sentence_cuts]))
    step = min(penalties.truncation_step, capacity)
    truncation_counts = (np.diff(boundaries) - 1) // step
    truncation_cuts = np.repeat(
        boundaries[:-1], truncation_counts
    ) + step * expand_ranges(1, truncation_counts)

    cuts_by_type = [offsets, sentence_cuts, truncation_cuts]
    costs = np.repeat(
        [0, penalties.sentence, penalties.truncation], list(map(len, cuts_by_type))
    )
    positions = np.concatenate(cuts_by_type)
    order = np.argsort(positions, kind="stable")
    return positions[order].tolist(), costs[order].tolist()


def _build_pieces(
    section: pa.Table, ids: np.ndarray, offsets: np.ndarray, cuts: np.ndarray
) -> pa.Table:
    boundaries = np.union1d(offsets, cuts)
    starts = boundaries[:-1]
    doc_idx = find_part_indices(offsets, starts)
    sequence_idx = find_part_indices(cuts, starts)
    return pa.table(
        {
            "id": section["id"].take(doc_idx),
            "start": starts - offsets[doc_idx],
            "length": np.diff(boundaries),
            "ids": Texts(ids.view(np.uint8), boundaries * ids.itemsize)
            .to_arrow()
            .cast(pa.binary()),
            "doc_tokens": np.diff(offsets)[doc_idx],
            "sequence_id": (section["section"][0].as_py() << SEQUENCE_BITS)
            + sequence_idx,
            "offset": starts - cuts[sequence_idx],
        }
    )
