"""Remove repeated passages by compacting the corpus's De Bruijn graph.

Every window of k words is an edge from the node of its first k - 1 words to the node of its last
k - 1, and a document is a walk along these edges. A 1,000-word passage that occurs twice is a
non-branching path, so it is deduplicated once instead of 1,000 times:

1. Count anchors across the corpus to filter out edges that can't be repeated.
2. Shuffle the nodes of the remaining edges into buckets. A node is a junction if a walk starts or
   ends there, or if it occurs in different contexts (the preceding and following word).
3. Join the junctions to the walks and split the walks into paths. No path has an interior
   junction, so every occurrence of one of its edges lies in an occurrence of the whole path.
4. Aggregate each path's occurrences into one row of the compacted graph, keeping the earliest
   source location. An occurrence counts only if the words at its own location have the same
   SHA-256 digest, so a node hash collision can't cause a false removal.
5. Join the compacted graph back to the occurrences and remove all but the earliest.
"""

import hashlib
from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.llm import arrays
from rollbook.llm.arrays import changes
from rollbook.llm.blocks import (
    MAX_RANK,
    Block,
    Census,
    Corpus,
    get_bucket,
    to_fingerprints,
)
from rollbook.llm.exchange import (
    MESSAGES_SCHEMA,
    Exchange,
    Records,
    make_duplicate_key_combiner,
)
from rollbook.llm.tasks import checkpoint_and_cleanup
from rollbook.llm.texts import Texts, Words

# Sentinel context (`passage` field) for a node that ends a walk or has several known contexts.
JUNCTION = 0

# Sentinel context for a hot node that occurs in thousands of blocks. It is treated as a junction
# without comparing contexts, which only costs an extra split.
REPEATED_FLAG = np.uint64(1)

DIGEST_BYTES = 16

# One row per path and block, with all occurrences in that block and the location of the earliest.
# `leading` and `trailing` are word positions in the block, at that location and after it.
PATHS_SCHEMA = (
    "path binary, n_words bigint, address bigint, rank bigint, start bigint, "
    "leading array<int>, trailing array<int>"
)
RESULT_SCHEMA = "n_words bigint, n_removed bigint, kept string"


def remove_repeated_words(
    docs: DataFrame,
    window: int = 20,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every word covered by a sequence of `window` words that also occurs earlier.

    Earlier means in a document with a smaller id, or at a smaller offset in the same document.
    Words are split on ASCII whitespace, and windows are matched against the original input. The
    text column is replaced by `n_words`, `n_removed` and `kept` (the remaining words joined by
    single spaces). Other columns are preserved.

    Null or empty text yields zero counts and '', and empty input yields empty output. Texts are
    never truncated. Rows with the same id are treated as one document with several words per
    position, so duplicate rows get identical results. Null ids sort last. An input column with the
    same name as a result column is overwritten.
    """
    corpus = Corpus.store(docs, id_column, text_column)
    paths = _build_paths(corpus, window)
    # Checkpoint first so that AQE can split the skewed join when a path occurs in every block.
    sources = checkpoint_and_cleanup(_compact_paths(paths).select("path", "source"))
    is_source = F.struct("rank", "start") == F.col("source")
    duplicates = F.when(is_source, F.col("trailing")).otherwise(
        F.concat("leading", "trailing")
    )
    repeats = (
        paths.join(sources.hint("merge"), "path")
        .select("address", "n_words", F.explode(duplicates).alias("position"))
        .groupBy("address")
        .agg(F.collect_list(F.struct("position", "n_words")))
    )
    return corpus.extend(_remove_repeats, RESULT_SCHEMA, repeats)


def find_repeated_passages(
    docs: DataFrame,
    window: int = 20,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the compacted graph's repeated paths as (id, start, n_words, occurrences).

    The id and `start`, a zero-based word offset, locate a path's first occurrence. Edge cases are
    handled as in `remove_repeated_words`. Rarely, a fingerprint collision splits one path in two.
    """
    graph = _compact_paths(
        _build_paths(Corpus.store(docs, id_column, text_column), window)
    )
    source_id = F.nullif("source.rank", F.lit(MAX_RANK)).alias(id_column)
    return graph.select(source_id, "source.start", "n_words", "occurrences")


def _build_paths(corpus: Corpus, window: int) -> DataFrame:
    if window < 2:
        raise ValueError("window must be at least 2")
    graph = _DeBruijnGraph(
        window,
        Census.of(corpus),
        Exchange.among(corpus.buckets, node="u8", passage="(8,)u1", block="u4"),
        Exchange.among(corpus.addresses, node="u8"),
    )
    counts = graph.census.take(corpus, graph.anchors)
    contexts = corpus.scan(graph.send_passages, MESSAGES_SCHEMA, counts)
    combiner = make_duplicate_key_combiner(
        "node", "passage", list(REPEATED_FLAG.tobytes())
    )
    junctions = graph.passages.reduce(contexts, graph.find_junctions, combiner)
    return checkpoint_and_cleanup(
        corpus.scan(
            graph.cut_walks, PATHS_SCHEMA, counts, graph.junctions.inboxes(junctions)
        )
    )


def _compact_paths(paths: DataFrame) -> DataFrame:
    return (
        paths.groupBy("path", "n_words")
        .agg(
            F.min(F.struct("rank", "start")).alias("source"),
            F.sum(F.size("leading") + F.size("trailing")).alias("occurrences"),
        )
        .filter("occurrences > 1")
    )


@dataclass(frozen=True)
class _DeBruijnGraph:
    """Graph construction steps that run on the executors."""

    window: int
    census: Census
    passages: Exchange
    junctions: Exchange

    def anchors(self, block: Block) -> np.ndarray:
        """Return each run's anchor, twice if a short cycle may repeat an edge within the run."""
        words = Words.of(block.texts)
        hashes = words.hashes()
        starts, lengths, anchors = self._anchored_runs(words, hashes)
        edges = arrays.window_hashes(hashes, self.window)
        is_cycle = np.zeros(len(words), bool)
        for lag in range(1, lengths.max(initial=1)):
            is_cycle[:-lag] |= edges[:-lag] == edges[lag:]
        cum_cycles = arrays.lengths_to_offsets(is_cycle)
        return np.concatenate(
            [anchors, anchors[cum_cycles[starts + lengths] > cum_cycles[starts]]]
        )

    def send_passages(self, block: Block, counts: pa.Array) -> pa.Table:
        visits = self._visits(Words.of(block.texts), counts)
        is_first = changes(visits["node"])
        nodes = visits["node"][is_first]
        contexts = visits["passage"][is_first]
        as_bytes = contexts.view(np.uint8).reshape(-1, 8)
        return self.passages.pack(
            block.signed(to=get_bucket(nodes), node=nodes, passage=as_bytes)
        )

    def find_junctions(self, bucket: Records) -> pa.Table:
        """Send each junction to the blocks that couldn't detect it locally."""
        order = np.argsort(bucket["node"])
        contexts = bucket["passage"].view(np.uint64).ravel()[order]
        has_conflict = _mark_junctions(bucket["node"][order], contexts) != contexts
        to_notify = order[has_conflict | (contexts == REPEATED_FLAG)]
        return self.junctions.pack(
            {"to": bucket["block"][to_notify], "node": bucket["node"][to_notify]}
        )

    def cut_walks(
        self, block: Block, counts: pa.Array, junctions: pa.Array
    ) -> pa.Table:
        """Split the block's walks at junctions and return PATHS_SCHEMA rows."""
        words = Words.of(block.texts)
        visits = self._visits(words, counts)
        is_reported = np.isin(visits["node"], self.junctions.unpack(junctions)["node"])
        splits = np.flatnonzero(is_reported | (visits["passage"] == JUNCTION))
        splits = splits[np.argsort(visits["position"][splits])]
        positions = visits["position"][splits]
        has_next = visits["leaves"][splits[:-1]]
        return _group_occurrences(
            block,
            words,
            positions[:-1][has_next],
            positions[1:][has_next] + self.window - 1,
        )

    def _anchored_runs(
        self, words: Words, hashes: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        return arrays.anchored_runs(
            hashes, words.offsets, self.window, 3 * self.window // 4
        )

    def _visits(self, words: Words, counts: pa.Array) -> Records:
        """Return the endpoints of all potentially repeated edges, sorted by node.

        `passage` is the context: a hash of the two adjacent words, which identify the two edges.
        """
        hashes = words.hashes()
        starts, lengths, anchors = self._anchored_runs(words, hashes)
        repeated = self.census.counts(anchors, counts) > 1
        has_next = arrays.coverage_mask(
            len(words), starts[repeated], (starts + lengths)[repeated]
        )
        has_prev = np.roll(has_next, 1)

        positions = np.flatnonzero(has_prev | has_next)
        nodes = arrays.mix(arrays.window_hashes(hashes, self.window - 1)[positions])
        order = np.argsort(nodes)
        positions = positions[order]
        nodes = to_fingerprints(nodes[order], self.census.buckets)
        next_hashes = hashes.take(positions + self.window - 1, mode="clip")
        contexts = arrays.mix(hashes[positions - 1]) + next_hashes
        contexts[~(has_prev & has_next)[positions]] = JUNCTION
        return {
            "position": positions,
            "node": nodes,
            "passage": _mark_junctions(nodes, contexts),
            "leaves": has_next[positions],
        }


def _mark_junctions(nodes: np.ndarray, contexts: np.ndarray) -> np.ndarray:
    """Return the contexts, with JUNCTION wherever a node's contexts differ. Needs sorted nodes."""
    is_first = changes(nodes)
    group_ids = np.cumsum(is_first)
    has_conflict = np.zeros(len(nodes) + 1, bool)
    has_conflict[group_ids[changes(contexts) & ~is_first]] = True
    return np.where(has_conflict[group_ids], np.uint64(JUNCTION), contexts)


def _group_occurrences(
    block: Block, words: Words, starts: np.ndarray, ends: np.ndarray
) -> pa.Table:
    """Group a block's word ranges by the digest of their text."""
    doc_idx = arrays.find_part_indices(words.offsets, starts)
    buffer = memoryview(words.spelled.data)
    byte_offsets = words.spelled.offsets
    locations = np.column_stack(
        [block.ranks[doc_idx], starts - words.offsets[doc_idx], starts]
    )
    spans = np.column_stack([byte_offsets[starts], byte_offsets[ends], ends - starts])
    by_path = defaultdict(list)
    for location, (start, end, n_words) in zip(
        locations.tolist(), spans.tolist(), strict=True
    ):
        by_path[
            hashlib.sha256(buffer[start:end]).digest()[:DIGEST_BYTES], n_words
        ].append(location)

    rows = []
    for path, occurrences in by_path.items():
        earliest = min(occurrences)[:2]
        leading = [
            position for *location, position in occurrences if location == earliest
        ]
        trailing = [
            position for *location, position in occurrences if location != earliest
        ]
        rows.append((*path, block.address, *earliest, leading, trailing))
    fields = [
        ("path", pa.binary()),
        *((name, pa.int64()) for name in ("n_words", "address", "rank", "start")),
        *((name, pa.list_(pa.int32())) for name in ("leading", "trailing")),
    ]
    return pa.Table.from_struct_array(pa.array(rows, pa.struct(fields)))


def _remove_repeats(block: Block, repeats: pa.StructArray) -> dict:
    words = Words.of(block.texts)
    starts, lengths = (
        column.to_numpy().astype(np.int64) for column in repeats.flatten()
    )
    keep_mask = ~arrays.coverage_mask(len(words), starts, starts + lengths)
    kept_offsets = arrays.lengths_to_offsets(keep_mask)[words.offsets]
    kept_words = Texts.of(words.spelled.to_arrow().filter(keep_mask))
    texts = (
        Texts(kept_words.data, kept_words.offsets[kept_offsets])
        .to_arrow()
        .cast(pa.string())
    )
    return {
        "n_words": np.diff(words.offsets),
        "n_removed": np.diff(words.offsets - kept_offsets),
        "kept": pc.ascii_rtrim(texts, " "),
    }
