"""Tokenize full texts with a ``tokenizers`` file, caching the token ids of each distinct word."""

import hashlib
import json
import os
from collections.abc import Callable
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from shelfmark.llm.arrays import lengths_to_offsets, concat_ranges
from shelfmark.llm.sharing import broadcast_factory
from shelfmark.llm.words import (
    byte_class,
    strings_from_offsets,
    text_chunks,
    utf8_bytes,
)

MAX_CACHED_PIECES = 1_000_000
# Bytes of text encoded per batch. Intermediate arrays use about 15 times as much memory.
ENCODE_BYTES = 2 * 2**20
_PIECES_PER_RUN = 128

_WHITESPACE = byte_class(rb"[ \n]")
_PUNCTUATION = byte_class(rb"[.,]")
_ALPHANUMERIC = byte_class(rb"[0-9A-Za-z]")
_VISIBLE_ASCII = byte_class(rb"[!-~]")
# UTF-8 lead bytes of all non-ASCII whitespace characters.
_WHITESPACE_LEAD_BYTES = byte_class(rb"[\xC2\xE1\xE2\xE3]")


@dataclass(frozen=True)
class TokenizerFile:
    """The contents of a ``tokenizers`` JSON file, to be broadcast to the executors."""

    name: str
    definition: str

    @classmethod
    def load(cls, file_name: str, folder: str | None = None) -> "TokenizerFile":
        """Load a tokenizer file from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
        path = Path(folder or os.environ["TOKENIZER_DIR"], file_name)
        return cls(path.stem, path.read_text(encoding="utf-8"))

    @property
    def version(self) -> str:
        """The name plus a content hash, so that editing the file changes the version."""
        return (
            f"{self.name}@{hashlib.sha256(self.definition.encode()).hexdigest()[:12]}"
        )

    def on_executors(self, spark: SparkSession) -> Callable[[], "Encoder"]:
        """Return a getter for the per-worker encoder, whose cache is reused across tasks."""
        return broadcast_factory(spark, lambda: Encoder(self.definition))


class Encoder:
    """Caching encoder that exactly matches ``Tokenizer.encode(text, add_special_tokens=False)``.

    Byte-level BPE never merges across the start of a whitespace run, or between a letter and a
    following period or comma. Texts are split into pieces at these boundaries, and only uncached
    pieces are tokenized. The cache holds about ``known_pieces`` entries. Other tokenizer types
    fall back to encoding whole texts.
    """

    def __init__(self, definition: str, known_pieces: int = MAX_CACHED_PIECES):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._may_cut = _may_cut(json.loads(definition))
        self._capacity = known_pieces
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        self._known = pa.array([], pa.string())
        self._lengths = np.empty(0, np.int32)
        self._ids = np.empty(0, np.int32)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token count of each text and the concatenated token ids of all texts."""
        if not self._may_cut:
            return self._encode_whole(texts)
        indices, lengths = self._look_up(texts)
        return (
            lengths,
            self._ids[
                concat_ranges(
                    lengths_to_offsets(self._lengths)[indices], self._lengths[indices]
                )
            ],
        )

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text."""
        return (
            self._look_up(texts)[1] if self._may_cut else self._encode_whole(texts)[0]
        )

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encoded = [
            np.array(
                self._tokenizer.encode(text, add_special_tokens=False).ids, np.int32
            )
            for chunk in text_chunks(texts)
            for text in chunk.to_pylist()
        ]
        lengths = np.array([len(ids) for ids in encoded], np.int64)
        return lengths, np.concatenate([np.empty(0, np.int32), *encoded])

    def _look_up(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Split the texts and return each piece's cache index and each text's token count."""
        data, offsets = utf8_bytes(texts)
        if not len(data):
            return np.empty(0, np.int32), np.zeros(len(texts), np.int64)
        if len(self._known) > self._capacity:
            self._forget_latest()
        split_mask = _safe_split_mask(data)
        split_mask[offsets] = True
        split_offsets = np.flatnonzero(split_mask)
        pieces = strings_from_offsets(data, split_offsets).dictionary_encode()
        indices = self._positions_of(pieces.dictionary)[pieces.indices.to_numpy()]
        return indices, np.diff(
            lengths_to_offsets(self._lengths[indices])[
                np.searchsorted(split_offsets, offsets)
            ]
        )

    def _positions_of(self, distinct_pieces: pa.Array) -> np.ndarray:
        match_indices = (
            pc.index_in(self._known, distinct_pieces).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(distinct_pieces), -1, np.int32)
        cache_indices[match_indices[match_indices >= 0]] = np.flatnonzero(
            match_indices >= 0
        )
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._known) + np.arange(len(cache_misses))
        self._learn(distinct_pieces.take(cache_misses))
        return cache_indices

    def _learn(self, new_pieces: pa.Array) -> None:
        """Tokenize new pieces and add them to the cache.

        Adjacent pieces are encoded together when no token can span their boundary. Token byte
        lengths are then used to map each id back to its piece.
        """
        data, offsets = utf8_bytes(new_pieces)
        is_run_boundary = ~_safe_split_mask(data)[offsets]
        is_run_boundary[::_PIECES_PER_RUN] = True
        encodings = (
            self._tokenizer.encode_batch_fast([run], add_special_tokens=False)[0].ids
            for run in strings_from_offsets(data, offsets[is_run_boundary]).to_pylist()
        )
        ids = np.fromiter(chain.from_iterable(encodings), np.int32)
        lengths = np.diff(
            np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
        )
        self._known = pa.concat_arrays([self._known, new_pieces])
        self._lengths = np.concatenate([self._lengths, lengths.astype(np.int32)])
        self._ids = np.concatenate([self._ids, ids])

    def _forget_latest(self) -> None:
        """Evict the newest cache entries, since frequent words tend to be cached first."""
        target_size = self._capacity * 3 // 4
        self._known, self._lengths = (
            self._known[:target_size],
            self._lengths[:target_size],
        )
        self._ids = self._ids[: self._lengths.sum()]


def _safe_split_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the byte boundaries that no token can span. Both ends are false."""
    mask = np.zeros(len(data) + 1, bool)
    space_idx = np.flatnonzero(_WHITESPACE.take(data[3:])) + 3
    prev_bytes = data[space_idx - 1]
    may_follow_space = (
        _WHITESPACE_LEAD_BYTES[data[space_idx - 2]]
        | _WHITESPACE_LEAD_BYTES[data[space_idx - 3]]
    )
    mask[space_idx] = _VISIBLE_ASCII[prev_bytes] | (
        (prev_bytes >= 0x80) & ~may_follow_space
    )
    punctuation_idx = np.flatnonzero(_PUNCTUATION.take(data[1:])) + 1
    mask[punctuation_idx] = _ALPHANUMERIC[data[punctuation_idx - 1]]
    return mask


def _may_cut(definition: dict) -> bool:
    """Return whether this is plain byte-level BPE with no added token that a split could break."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    return (
        definition.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and definition["model"].get("type") == "BPE"
        and not any(
            definition["model"].get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and sum(len(token) == 1 for token in definition["model"]["vocab"]) >= 256
        and all(
            token["content"].isascii()
            and not set(token["content"]) & set(" \n.,")
            and not (token["lstrip"] or token["rstrip"] or token["single_word"])
            for token in definition.get("added_tokens", [])
        )
    )
