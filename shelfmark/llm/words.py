"""Vectorized word tokenization and hashing directly on Arrow UTF-8 buffers."""

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from shelfmark.llm.arrays import (
    mix64,
    lengths_to_offsets,
    parent_indices,
    slices_by_budget,
    concat_ranges,
)

CHUNK_BYTES = 2**19
_BYTES_PER_ROW = 512
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def byte_class(pattern: bytes) -> np.ndarray:
    """Build a 256-entry lookup table marking the bytes that match a regex character class."""
    return np.array([bool(re.fullmatch(pattern, bytes([byte]))) for byte in range(256)])


NON_WHITESPACE = byte_class(rb"[^\x20\x09-\x0D]")


def text_chunks(texts: pa.Array, budget: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Yield whole texts in chunks of about ``budget`` bytes to bound a task's memory usage.

    Nulls become empty strings. Always yields at least one chunk, even for empty input.
    """
    texts = texts.fill_null("")
    row_sizes = pc.binary_length(texts).to_numpy() + _BYTES_PER_ROW
    for row_slice in list(slices_by_budget(row_sizes, budget)) or [slice(0, 0)]:
        yield texts[row_slice].cast(pa.string())


def map_texts(
    func: Callable[[pa.Array], pa.Array],
    text: Column,
    return_type: str,
    budget: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` to chunks of whole texts in an Arrow UDF that returns ``return_type``."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(chunk) for chunk in text_chunks(texts, budget)])

    # Mark as nondeterministic so the optimizer cannot copy the UDF into a filter and run it twice.
    return arrow_udf(apply_in_chunks, return_type).asNondeterministic()(
        text.cast("string")
    )


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and per-text offsets."""
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(texts) + 1, 4 * texts.offset).astype(
        np.int64
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def strings_from_offsets(data: np.ndarray, offsets: np.ndarray) -> pa.StringArray:
    """Build a string array from bytes and offsets without copying the bytes."""
    buffers = pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    return pa.StringArray.from_buffers(len(offsets) - 1, *buffers)


@dataclass(frozen=True)
class Words:
    """Words of a batch of texts as byte ranges in ``data``, with per-text word ``counts``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(
        cls,
        texts: pa.Array,
        letters: np.ndarray = NON_WHITESPACE,
        symbols: np.ndarray | None = None,
    ) -> "Words":
        """Tokenize texts into maximal runs of ``letters`` bytes and single ``symbols`` bytes."""
        data, offsets = utf8_bytes(texts)
        in_word = letters.take(data)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[offsets] = False
        if symbols is not None:
            in_word |= symbols.take(data)
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        return cls(data, starts, ends, np.diff(np.searchsorted(starts, offsets)))

    def text_numbers(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return parent_indices(self.counts)

    def strings(self) -> pa.StringArray:
        lengths = self.ends - self.starts
        return strings_from_offsets(
            self.data[concat_ranges(self.starts, lengths)], lengths_to_offsets(lengths)
        )

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word from all of its 8-byte blocks."""
        if not len(self.starts):
            return np.empty(0, np.uint64)
        lengths = self.ends - self.starts
        block_counts = (lengths + 7) // 8
        word_idx = parent_indices(block_counts)
        first_block = lengths_to_offsets(block_counts)[:-1]
        byte_offsets = 8 * (np.arange(len(word_idx)) - first_block[word_idx])
        remaining = lengths[word_idx] - byte_offsets
        padded = np.concatenate([self.data, np.zeros(7, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=1)
        values = (
            uint64_view[self.starts[word_idx] + byte_offsets]
            & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        return np.add.reduceat(
            mix64(values + remaining.astype(np.uint64) * _HASH_MULTIPLIER), first_block
        )


def ngram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash each n-gram of ``size`` consecutive word hashes, indexed by start position."""
    count = max(len(hashes) - size + 1, 0)
    ngrams = hashes[:count].copy()
    for offset in range(1, size):
        ngrams *= _HASH_MULTIPLIER
        ngrams += hashes[offset : offset + count]
    return mix64(ngrams)
