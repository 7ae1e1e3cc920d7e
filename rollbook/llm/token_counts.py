"""Count byte-pair encoding (BPE) tokens without materializing them."""

import json
import re
from collections.abc import Iterator, Mapping
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rollbook.llm.arrays import lengths_to_offsets
from rollbook.llm.columns import column
from rollbook.llm.tasks import split_batch, with_library_shipped
from rollbook.llm.texts import Texts
from rollbook.llm.tokenizing import WordCache, broadcast_tokenizer

SLICE_BYTES = 4 << 20
UNSUPPORTED_SETTINGS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)


def count_tokens(
    docs: DataFrame, tokenizer_path: str, text_column: str = "text"
) -> DataFrame:
    """Add `n_tokens`, each text's token count under a BPE tokenizer in `tokenizers` JSON format.

    Normalisation and pre-tokenization follow the tokenizer file. `count_merges` applies the merges,
    and a word's token count is its symbols minus its merges. No BOS or EOS tokens are added, and a
    special token inside a text counts as one token. No shuffle is required.

    A null or empty text has 0 tokens, and long texts are not truncated. Returns one row per input
    row, including duplicates and regardless of other columns, so empty input gives empty output.
    An existing `n_tokens` column is overwritten.
    """
    definition = broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    model = json.loads(definition.value)["model"]
    if model["type"] != "BPE" or any(
        model.get(setting) for setting in UNSUPPORTED_SETTINGS
    ):
        raise ValueError(
            f"{tokenizer_path} must be BPE without {', '.join(UNSUPPORTED_SETTINGS)}"
        )

    @F.arrow_udf("bigint")
    def n_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = _get_counter(definition.value)
        for texts in batches:
            slices = split_batch(pa.record_batch({"text": texts}), "text", SLICE_BYTES)
            yield pa.array(
                np.concatenate([counter.count(Texts.of(s["text"])) for s in slices])
            )

    return with_library_shipped(docs).withColumn(
        "n_tokens", n_tokens(column(text_column).cast("string"))
    )


def count_merges(symbols: list[str], ranks: Mapping[tuple[str, str], int]) -> int:
    """Apply all BPE merges, lowest rank first and leftmost on ties, and return the merge count.

    Symbols form a linked list and candidate pairs are kept in a heap, so a word of n symbols takes
    O(n log n) time. Pairs invalidated by a merge stay in the heap and are skipped when popped.
    """
    # The empty string is a sentinel for both ends and for deleted symbols. No merge rule uses it.
    symbols = [*symbols, ""]
    next_index = list(range(1, len(symbols) + 1))
    prev_index = list(range(-1, len(symbols)))
    heap = [
        (ranks[pair], left)
        for left, pair in enumerate(pairwise(symbols))
        if pair in ranks
    ]
    heapify(heap)
    num_merges = 0
    while heap:
        rank, left = heappop(heap)
        right = next_index[left]
        if ranks.get((symbols[left], symbols[right])) != rank:
            continue
        num_merges += 1
        merged = symbols[left] = symbols[left] + symbols[right]
        symbols[right] = ""
        predecessor = prev_index[left]
        successor = next_index[right]
        next_index[left], prev_index[successor] = successor, left
        if (rank := ranks.get((symbols[predecessor], merged))) is not None:
            heappush(heap, (rank, predecessor))
        if (rank := ranks.get((merged, symbols[successor]))) is not None:
            heappush(heap, (rank, left))
    return num_merges


class _TokenCounter:
    def __init__(self, source: str):
        definition = json.loads(source)
        tokenizer = Tokenizer.from_str(source)
        model = definition["model"]
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self.ranks = {tuple(pair): rank for rank, pair in enumerate(pairs)}
        self.vocabulary = frozenset(model["vocab"])
        self.word_end = model.get("end_of_word_suffix") or ""
        self.normalizer = tokenizer.normalizer
        self.splitter = tokenizer.pre_tokenizer
        special_tokens = sorted(
            (token["content"] for token in definition["added_tokens"]), key=len
        )
        self.special = re.compile(
            "|".join(map(re.escape, reversed(special_tokens))) or "(?!)"
        )
        self.memo = WordCache(definition, self._count_words)

    def count(self, texts: Texts) -> np.ndarray:
        counts, offsets = self.memo.apply(texts)
        return np.diff(lengths_to_offsets(counts.to_numpy())[offsets])

    def _count_words(self, words: list[str]) -> pa.Array:
        split_words = map(self.special.split, words)
        counts = [
            len(parts) - 1 + sum(map(self._count_plain, parts)) for parts in split_words
        ]
        return pa.array(counts, pa.int32())

    def _count_plain(self, text: str) -> int:
        if self.normalizer is not None:
            text = self.normalizer.normalize_str(text)
        if not text:
            return 0
        pre_tokens = (
            [(text, None)]
            if self.splitter is None
            else self.splitter.pre_tokenize_str(text)
        )
        count = 0
        for pre_token, _ in pre_tokens:
            raw_symbols = [*pre_token[:-1], pre_token[-1] + self.word_end]
            symbols = [symbol for symbol in raw_symbols if symbol in self.vocabulary]
            count += len(symbols) - count_merges(symbols, self.ranks)
        return count


@lru_cache(maxsize=1)
def _get_counter(source: str) -> _TokenCounter:
    """Return the worker's cached counter, so that it and its word cache are reused across tasks."""
    return _TokenCounter(source)
