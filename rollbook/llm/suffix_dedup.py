"""Exact substring deduplication across documents, using a distributed suffix sort.

Two suffixes that share their first `min_bytes` bytes (their window) have the same anchor, so the
suffix array splits into independent partitions, one per anchor, which Spark distributes:

1. `Census` counts the anchors. A suffix with a unique anchor can't match, so it isn't shuffled.
2. Adjacent suffixes with the same repeated anchor are shuffled together, as an excerpt of the text.
   Each block deduplicates its excerpts first. Suffixes of a hot anchor are sent individually and
   partitioned by their full window, so that a common phrase in many contexts doesn't skew a bucket.
3. Each bucket sorts its suffixes with `SuffixSorter`. In a run of adjacent suffixes that share a
   full window, all but those of the earliest document are reported to their blocks.
4. Each block removes the bytes covered by the reported windows.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from rollbook.llm import arrays
from rollbook.llm.arrays import (
    changes,
    lengths_to_offsets,
    find_part_indices,
    expand_ranges,
    find_runs,
)
from rollbook.llm.blocks import Block, Census, Corpus, get_bucket, to_fingerprints
from rollbook.llm.exchange import (
    MESSAGES_SCHEMA,
    Exchange,
    Records,
    find_group_leaders,
    take,
)
from rollbook.llm.suffix_sort import SuffixSorter
from rollbook.llm.tasks import checkpoint_and_cleanup
from rollbook.llm.texts import Texts

# These affect only work distribution and sort memory usage, never the result.
CROWDED_ANCHOR = 20_000
EXCERPTS_PER_SORT = 16_384
RADIX_BYTES = 8

RESULT_SCHEMA = (
    "n_bytes bigint, n_removed bigint, "
    "removed_spans array<struct<start: bigint, length: bigint>>, kept binary"
)


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = 50,
    whole_characters: bool = False,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove all substrings of `min_bytes` bytes that also occur in a document with a smaller id.

    The text column is replaced by `n_bytes`, `n_removed`, the maximal `removed_spans` (zero-based
    byte offsets) and the `kept` bytes; other columns are passed through. Matches are exact, are
    found in the original input and never cross documents. A span may split a UTF-8 character,
    unless `whole_characters` widens it so that `kept` is valid text.

    A null or empty text gives zero counts and no bytes, and empty input gives empty output. Long
    texts are not truncated. Rows with the same id aren't deduplicated against each other, and null
    ids sort last. An input column with the same name as an output column is overwritten.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be at least 1")
    corpus = Corpus.store(docs, id_column, text_column)
    search = _Search.over(corpus, min_bytes)
    counts = search.census.take(corpus, lambda block: search.anchored_runs(block)[2])
    excerpts = corpus.scan(search.send_excerpts, MESSAGES_SCHEMA, counts)
    repeats = checkpoint_and_cleanup(
        search.excerpts.reduce(excerpts, search.find_repeats, _mark_duplicate_excerpts)
    )
    return corpus.extend(
        lambda block, *inboxes: _remove_repeats(
            block.texts,
            search.repeated_windows(block, *inboxes),
            min_bytes,
            whole_characters,
        ),
        RESULT_SCHEMA,
        counts,
        search.repeats.inboxes(repeats),
    )


@dataclass(frozen=True)
class _Search:
    """Executor-side search steps. An excerpt spans `windows` windows from `start` in its block."""

    window: int
    anchor: int
    crowded: int
    census: Census
    excerpts: Exchange
    repeats: Exchange

    @classmethod
    def over(cls, corpus: Corpus, window: int) -> "_Search":
        # A shorter anchor length gives fewer anchors, but more chance matches.
        anchor = (window + 1) // 2
        excerpts = Exchange.among(
            corpus.buckets,
            key="u4",
            block="u4",
            rank="i8",
            start="i4",
            windows="i4",
            settled="u1",
            text=f"({2 * window - anchor},)u1",
        )
        repeats = Exchange.among(corpus.addresses, start="i4", windows="i4")
        return cls(window, anchor, CROWDED_ANCHOR, Census.of(corpus), excerpts, repeats)

    @property
    def width(self) -> int:
        """The maximum excerpt length in bytes."""
        return self.excerpts.layout["text"].itemsize

    def anchored_runs(self, block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return arrays.anchored_runs(
            block.texts.data, block.texts.offsets, self.window, self.anchor
        )

    def send_excerpts(self, block: Block, counts: pa.Array) -> pa.Table:
        excerpts, _ = self._excerpts(block, counts)
        keys = to_fingerprints(excerpts.pop("hash"), self.census.buckets)
        excerpts |= {
            "to": get_bucket(keys),
            "key": keys,
            "settled": np.zeros(len(keys), bool),
        }
        return self.excerpts.pack(block.signed(**excerpts))

    def find_repeats(self, bucket: Records) -> pa.Table:
        """Report to each block which windows of a bucket's excerpts occur in an earlier document."""
        order = np.argsort(bucket["key"])
        starts, sizes = find_runs(changes(bucket["key"][order]))
        repeated = np.zeros((len(order), self.width - self.window + 2), bool)
        for batch in np.split(
            order, starts[changes((starts + sizes) // EXCERPTS_PER_SORT)][1:]
        ):
            excerpts = take(bucket, batch)
            repeated[batch, :-1] = (
                self._earliest_ranks(excerpts) < excerpts["rank"][:, None]
            )
        repeated[bucket["settled"] == 1] = True
        repeated &= np.arange(repeated.shape[1]) < bucket["windows"][:, None]
        span_starts, span_ends = arrays.find_true_spans(repeated.ravel())
        excerpt_indices, window_offsets = np.divmod(span_starts, repeated.shape[1])
        return self.repeats.pack(
            {
                "to": bucket["block"][excerpt_indices],
                "start": bucket["start"][excerpt_indices] + window_offsets,
                "windows": span_ends - span_starts,
            }
        )

    def repeated_windows(
        self, block: Block, counts: pa.Array, inbox: pa.Array
    ) -> np.ndarray:
        """Return a mask of the block positions whose window occurs in an earlier document."""
        reported = self.repeats.unpack(inbox)
        repeated = np.zeros(len(block.texts.data), bool)
        repeated[expand_ranges(reported["start"], reported["windows"])] = True
        for duplicates in reversed(self._excerpts(block, counts)[1]):
            windows = duplicates["windows"]
            inherited = repeated[expand_ranges(duplicates["original"], windows)]
            repeated[expand_ranges(duplicates["start"], windows)] = (
                inherited | duplicates["later"].repeat(windows)
            )
        return repeated

    def _excerpts(self, block: Block, inbox: pa.Array) -> tuple[Records, list[Records]]:
        """Return a block's excerpts to shuffle, and the duplicates dropped locally at each step."""
        starts, windows, hashes = self.anchored_runs(block)
        counts = self.census.counts(hashes, inbox)
        candidates = {
            "start": starts,
            "windows": windows,
            "hash": hashes,
            "count": counts,
        }
        excerpts, duplicates = self._distinct(block, take(candidates, counts > 1))

        is_hot = excerpts.pop("count") > self.crowded
        starts = expand_ranges(excerpts["start"][is_hot], excerpts["windows"][is_hot])
        hashes = arrays.string_hashes(
            block.texts.data, starts, np.full(len(starts), self.window)
        )
        candidates = {"start": starts, "windows": np.ones_like(starts), "hash": hashes}
        hot_windows, hot_duplicates = self._distinct(block, candidates)
        outgoing = {
            name: np.concatenate([excerpts[name][~is_hot], hot_windows[name]])
            for name in excerpts
        }
        return outgoing, [duplicates, hot_duplicates]

    def _distinct(self, block: Block, candidates: Records) -> tuple[Records, Records]:
        """Deduplicate excerpts. Return the earliest of each with its text, and the duplicates."""
        starts = candidates["start"]
        windows = candidates["windows"]
        ranks = block.ranks[find_part_indices(block.texts.offsets, starts)]
        lengths = windows + self.window - 1
        in_excerpt = np.tri(self.width + 1, self.width, -1, bool)[lengths]
        text = sliding_window_view(
            np.pad(block.texts.data, (0, self.width)), self.width
        )[starts]
        text *= in_excerpt

        encoded = (
            Texts(text[in_excerpt], lengths_to_offsets(lengths))
            .to_arrow()
            .dictionary_encode()
        )
        group_ids = encoded.indices.to_numpy()
        order = np.lexsort([ranks, group_ids])
        originals = order[changes(group_ids[order])][group_ids]
        is_duplicate = originals != np.arange(len(starts))
        duplicates = {
            "start": starts,
            "windows": windows,
            "original": starts[originals],
            "later": ranks > ranks[originals],
        }
        return take({**candidates, "rank": ranks, "text": text}, ~is_duplicate), take(
            duplicates, is_duplicate
        )

    def _earliest_ranks(self, excerpts: Records) -> np.ndarray:
        """Return the earliest document rank for each window. Excerpts must be sorted by key.

        The first suffix of each excerpt is sorted first. If two are identical, so are all their
        later suffixes, so the remaining suffixes are sorted for only one representative per group.
        """
        sorter = SuffixSorter(excerpts["text"].ravel(), self.width)
        lengths = excerpts["windows"].astype(np.int64) + self.window - 1
        rows = np.arange(len(lengths))
        order, lcp = sorter.sort(rows * self.width, lengths, changes(excerpts["key"]))
        run_starts, sizes = find_runs(lcp < lengths[order])
        group_ids = np.empty_like(rows)
        group_ids[order] = np.repeat(np.arange(len(run_starts)), sizes)
        ranks = np.minimum.reduceat(excerpts["rank"][order], run_starts)
        earliest = np.repeat(ranks[:, None], self.width - self.window + 1, axis=1)

        representatives = order[run_starts]
        candidates = np.flatnonzero(
            _has_equal_neighbour(excerpts["key"][representatives])
        )
        windows = excerpts["windows"][representatives[candidates]]
        groups = np.repeat(candidates, windows)
        offsets = expand_ranges(0, windows)
        starts = representatives[groups] * self.width + offsets
        keys = excerpts["key"][representatives[groups]]
        earliest[groups, offsets] = self._earliest_of_equal_windows(
            sorter, starts, keys, ranks[groups]
        )
        return earliest[group_ids]

    def _earliest_of_equal_windows(
        self,
        sorter: SuffixSorter,
        starts: np.ndarray,
        keys: np.ndarray,
        ranks: np.ndarray,
    ) -> np.ndarray:
        """Find each window's minimum rank by merge-sorting suffixes grouped by key and prefix."""
        prefix_lengths = np.full(len(starts), min(RADIX_BYTES, self.window))
        group_keys = arrays.string_hashes(sorter.text, starts, prefix_lengths) + keys
        candidates = np.argsort(group_keys)
        candidates = candidates[_has_equal_neighbour(group_keys[candidates])]
        order, lcp = sorter.sort(
            starts[candidates],
            np.full(len(candidates), self.window),
            changes(group_keys[candidates]),
        )
        suffixes = candidates[order]
        run_starts, sizes = find_runs(lcp < self.window)
        earliest = ranks.copy()
        earliest[suffixes] = np.repeat(
            np.minimum.reduceat(ranks[suffixes], run_starts), sizes
        )
        return earliest


def _mark_duplicate_excerpts(excerpts: Records) -> np.ndarray:
    """Mark excerpts equal to an earlier one as fully repeated, as a fast path before the reduce."""
    leaders = take(
        excerpts, find_group_leaders(excerpts, "key", "rank", "block", "start")
    )
    is_equal = (excerpts["text"] == leaders["text"]).all(axis=1)
    is_equal &= excerpts["windows"] == leaders["windows"]
    excerpts["settled"] |= is_equal & (excerpts["rank"] > leaders["rank"])
    return excerpts["settled"] == 1


def _has_equal_neighbour(values: np.ndarray) -> np.ndarray:
    _, sizes = find_runs(changes(values))
    return np.repeat(sizes > 1, sizes)


def _remove_repeats(
    texts: Texts, repeated: np.ndarray, window: int, whole_characters: bool
) -> dict:
    """Build the RESULT_SCHEMA columns from a mask of the start positions of repeated windows."""
    match_starts, match_ends = arrays.find_true_spans(repeated)
    match_ends = match_ends + window - 1
    if whole_characters:
        is_continuation = np.append(texts.data & 0xC0 == 0x80, False)
        for _ in range(3):
            match_starts = match_starts - is_continuation[match_starts]
            match_ends = match_ends + is_continuation[match_ends]
    removed = arrays.coverage_mask(len(texts.data), match_starts, match_ends)

    is_run_start = np.append(changes(removed), False)
    is_run_start[texts.offsets] = True
    starts, lengths = find_runs(is_run_start[:-1])
    starts, lengths = starts[removed[starts]], lengths[removed[starts]]
    relative_starts = starts - texts.offsets[find_part_indices(texts.offsets, starts)]
    spans = pa.StructArray.from_arrays([relative_starts, lengths], ["start", "length"])
    span_offsets = np.searchsorted(starts, texts.offsets)
    cumulative_removed = lengths_to_offsets(lengths)[span_offsets]
    kept = Texts(texts.data[~removed], texts.offsets - cumulative_removed)
    return {
        "n_bytes": np.diff(texts.offsets),
        "n_removed": np.diff(cumulative_removed),
        "removed_spans": pa.ListArray.from_arrays(span_offsets.astype(np.int32), spans),
        "kept": kept.to_arrow().cast(pa.binary()),
    }
