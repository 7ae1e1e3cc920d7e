"""Tokenizer broadcasting, and a cache to tokenize each distinct word instead of each occurrence."""

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession

from rollbook.llm.arrays import string_hashes
from rollbook.llm.texts import Texts, is_space

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

MAX_DEFINITION_BYTES = 64 << 20
MAX_REMEMBERED_BYTES = 24 << 20
WORDS_PER_CALL = 10_000


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast the contents of a `tokenizers` JSON file, so executors don't need a local copy.

    A relative path is resolved against the TOKENIZER_DIR environment variable.
    """
    file = Path(os.environ.get(TOKENIZER_DIR_ENV_VAR, ""), path)
    if file.stat().st_size > MAX_DEFINITION_BYTES:
        raise ValueError(f"{file} is too large for a tokenizer")
    return spark.sparkContext.broadcast(file.read_text(encoding="utf-8"))


class WordCache:
    """Applies a function to each word in a batch of texts, memoizing results in a bounded cache.

    A word includes its leading whitespace. If the tokenizer's tokens might span word boundaries,
    each text is treated as a single word.
    """

    def __init__(self, definition: dict, compute: Callable[[list[str]], pa.Array]):
        self.splits = _respects_word_boundaries(definition)
        self.compute = compute
        # `hashes` is sorted, and `places` maps each hash to its index in `words` and `results`.
        self.words = pa.array([b""], pa.large_binary())
        self.results = compute([""])
        self.hashes = np.zeros(1, np.uint64)
        self.places = np.zeros(1, np.int64)

    def apply(self, texts: Texts) -> tuple[pa.Array, np.ndarray]:
        """Return the per-word results and each text's offset into them."""
        while self.words.nbytes > MAX_REMEMBERED_BYTES:
            self._forget_later_half()
        boundaries = (
            _find_word_boundaries(texts) if self.splits else np.unique(texts.offsets)
        )
        encoded = Texts(texts.data, boundaries).to_arrow().dictionary_encode()
        cache_indices = self._find_or_learn(encoded.dictionary)
        results = self.results.take(cache_indices).take(encoded.indices)
        return results, np.searchsorted(boundaries, texts.offsets)

    def _find_or_learn(self, words: pa.Array) -> np.ndarray:
        """Return cache indices for distinct words, inserting misses. A hash collision is a miss."""
        word_texts = Texts.of(words)
        hashes = string_hashes(
            word_texts.data, word_texts.offsets[:-1], np.diff(word_texts.offsets)
        )
        order = np.argsort(hashes)
        hashes, words = hashes[order], words.take(order)
        slots = np.searchsorted(self.hashes, hashes)
        cache_indices = self.places.take(slots, mode="clip")

        is_miss = pc.not_equal(self.words.take(cache_indices), words).to_numpy(
            zero_copy_only=False
        )
        new_words = words.filter(is_miss)
        results = [self.results]
        for start in range(0, len(new_words), WORDS_PER_CALL):
            batch = new_words[start : start + WORDS_PER_CALL].to_pylist()
            results.append(
                self.compute([word.decode(errors="replace") for word in batch])
            )
        cache_indices[is_miss] = len(self.words) + np.arange(len(new_words))
        self.words, self.results = pa.concat_arrays(
            [self.words, new_words]
        ), pa.concat_arrays(results)
        self.hashes = np.insert(self.hashes, slots[is_miss], hashes[is_miss])
        self.places = np.insert(self.places, slots[is_miss], cache_indices[is_miss])
        return cache_indices[np.argsort(order)]

    def _forget_later_half(self) -> None:
        """Evict the newer half of the cache, since words seen first tend to be the most frequent."""
        half = (len(self.words) + 1) // 2
        keep_mask = self.places < half
        self.words, self.results = self.words[:half], self.results[:half]
        self.hashes, self.places = self.hashes[keep_mask], self.places[keep_mask]


def _respects_word_boundaries(definition: dict) -> bool:
    """Check that tokens can't span words, as with plain byte-level or end-of-word-suffix models."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    is_byte_level = (
        definition["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
    )
    consumes_whitespace = any(
        token["rstrip"] or token["content"].split() != [token["content"]]
        for token in definition["added_tokens"]
    )
    has_end_of_word_suffix = bool(definition["model"].get("end_of_word_suffix"))
    return (is_byte_level or has_end_of_word_suffix) and not consumes_whitespace


def _find_word_boundaries(texts: Texts) -> np.ndarray:
    """Return offsets where a text starts or ends, or whitespace follows known non-whitespace."""
    data = texts.data
    ends_non_space = data - np.uint8(ord("!")) <= ord("~") - ord("!")
    # Two-byte characters from U+00C0 onwards are never whitespace.
    ends_non_space[1:] |= data[:-1] >= 0xC3
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ends_non_space[:-1] & is_space(data[1:])
    is_boundary[texts.offsets] = True
    return np.flatnonzero(is_boundary)
