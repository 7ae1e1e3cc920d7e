"""Contiguous byte array representations of a batch of texts and their words."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rollbook.llm.arrays import string_hashes

SPACE = 0x20


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == SPACE) | (data - np.uint8(0x09) <= 0x0D - 0x09)


@dataclass(frozen=True)
class Texts:
    """A batch of UTF-8 texts, where text i is `data[offsets[i]:offsets[i + 1]]`."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> "Texts":
        """Build a batch from an Arrow string or binary column, treating nulls as empty texts."""
        array = pc.fill_null(column.cast(pa.large_binary()), b"")
        if isinstance(array, pa.ChunkedArray):
            array = array.combine_chunks()
        _, offsets_buffer, data_buffer = array.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int64, len(array) + 1, 8 * array.offset
        )
        data = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(data, offsets - offsets[0])

    def to_arrow(self) -> pa.LargeBinaryArray:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self.offsets) - 1, buffers)

    def lowered(self) -> "Texts":
        """Return a copy with ASCII letters lowercased."""
        is_upper = self.data - np.uint8(ord("A")) < 26
        return Texts(self.data + is_upper.view(np.uint8) * np.uint8(0x20), self.offsets)


@dataclass(frozen=True)
class Words:
    """`spelled` stores each word with one trailing space. Text i starts at word `offsets[i]`."""

    spelled: Texts
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: Texts) -> "Words":
        data = np.insert(texts.data, texts.offsets[1:], SPACE)
        in_word = ~is_space(data)
        ends = np.flatnonzero(in_word[:-1] > in_word[1:]) + 1
        data[ends], in_word[ends] = SPACE, True
        word_bytes = data[in_word]
        byte_offsets = np.concatenate([[0], np.flatnonzero(word_bytes == SPACE) + 1])
        word_offsets = np.searchsorted(
            ends, texts.offsets + np.arange(len(texts.offsets))
        )
        return cls(Texts(word_bytes, byte_offsets), word_offsets)

    def __len__(self) -> int:
        return int(self.offsets[-1])

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        byte_offsets = self.spelled.offsets
        return string_hashes(
            self.spelled.data, byte_offsets[:-1], np.diff(byte_offsets) - 1
        )
