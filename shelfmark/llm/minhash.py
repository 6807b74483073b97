"""Shingling, MinHash signatures and pairwise comparison within a bounded group of texts.

Pruning follows BayesLSH-Lite, from Satuluri and Parthasarathy, "Bayesian locality sensitive
hashing for fast similarity search" (2012).
"""

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfmark.llm.arrays import (
    mix64,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)
from shelfmark.llm.words import Words, ngram_hashes

# Signatures store one byte per MinHash value, so distinct values collide with probability 1/256.
_COLLISION_PROBABILITY = 1 / 256
_VALUES_PER_STEP = 32
_PAIRS_PER_BATCH = 2**15
_SHINGLES_PER_BATCH = 4_096


@dataclass(frozen=True)
class Similarity:
    """Matching and pruning parameters for the similarity search.

    Texts are linked if the Jaccard similarity of their sets of ``shingle_words`` consecutive words
    is at least ``threshold``. A pair is pruned once its probability of meeting the threshold, given
    the MinHash values compared so far, falls below ``tolerance``.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    tolerance: float = 1e-7
    signature_length: int = 256

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or self.signature_length % _VALUES_PER_STEP:
            raise ValueError(
                "the threshold must be in (0, 1], the signature a multiple of 32 long"
            )

    @cached_property
    def band_width(self) -> int:
        """The largest band width, up to 6, with a false negative rate <= 1e-5 at the threshold."""

        def false_negative_rate(width: int) -> float:
            return (1 - self.threshold**width) ** (self.signature_length // width)

        return max(
            [1, *(width for width in range(1, 7) if false_negative_rate(width) <= 1e-5)]
        )

    @property
    def bands(self) -> int:
        return self.signature_length // self.band_width

    def posterior(self, num_compared: int) -> list[float]:
        """Return P(similarity >= threshold) for 0, 1, ... matches among ``num_compared`` values.

        With a uniform prior the match rate has a beta posterior, whose upper tail is the lower
        tail of a binomial distribution. A threshold of 1 is treated as slightly less than 1.
        """
        rate = min(
            self.threshold + (1 - self.threshold) * _COLLISION_PROBABILITY, 0.999
        )
        trials = num_compared + 1
        return list(
            accumulate(
                math.comb(trials, matches)
                * rate**matches
                * (1 - rate) ** (trials - matches)
                for matches in range(trials)
            )
        )

    @cached_property
    def agreements_needed(self) -> list[int]:
        """The minimum match count a pair needs after each comparison step to avoid pruning."""
        steps = range(_VALUES_PER_STEP, self.signature_length + 1, _VALUES_PER_STEP)
        return [
            int(np.searchsorted(self.posterior(step), self.tolerance)) for step in steps
        ]


def shingle_sets(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's shingle set size and the concatenated sets of sorted 64-bit hashes.

    Texts are lowercased and split on ASCII whitespace. A text with fewer than ``shingle_words``
    words produces a single shingle, or none if it has no words.
    """
    words = Words.of(pc.utf8_lower(texts))
    # Zero padding stops shingles from crossing text boundaries and completes short shingles.
    starts = lengths_to_offsets(words.counts + shingle_words - 1)
    padded = np.zeros(starts[-1], np.uint64)
    padded[concat_ranges(starts[:-1], words.counts)] = words.hashes()
    counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    shingles = ngram_hashes(padded, shingle_words)[concat_ranges(starts[:-1], counts)]

    offsets = lengths_to_offsets(counts)
    for start, stop in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        shingles[start:stop].sort()
    is_first = np.ones(len(shingles) + 1, bool)
    is_first[1:-1] = shingles[1:] != shingles[:-1]
    is_first[offsets] = True
    return np.diff(lengths_to_offsets(is_first)[offsets]), shingles[is_first[:-1]]


def set_digests(sizes: np.ndarray, shingles: np.ndarray) -> np.ndarray:
    """Return a 16-byte digest per set, identical for equal sets. Sets must be non-empty."""
    starts = lengths_to_offsets(sizes)[:-1]
    halves = [
        np.add.reduceat(values, starts) for values in (shingles, mix64(~shingles))
    ]
    return np.column_stack(halves).view(np.uint8)


def signatures(sizes: np.ndarray, shingles: np.ndarray, length: int) -> np.ndarray:
    """Return a row of ``length`` one-byte MinHash values per set. Sets must be non-empty."""
    seeds = mix64(np.arange(1, length + 1, dtype=np.uint64))
    values = (shingles >> 32).astype(np.uint32) | 1
    starts = lengths_to_offsets(sizes)[:-1]
    min_hashes = np.empty((length, len(sizes)), np.uint32)
    permuted = np.empty_like(values)
    for row, multiplier in zip(min_hashes, seeds.astype(np.uint32) | 1):
        np.minimum.reduceat(
            np.multiply(values, multiplier, out=permuted), starts, out=row
        )
    return np.ascontiguousarray(mix64(min_hashes.T + seeds) >> 56, np.uint8)


def first_collision_pairs(
    sigs: np.ndarray, is_left: np.ndarray, is_right: np.ndarray, band: int, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the left-right row pairs that do not collide in any band before ``band``.

    This ensures that a pair sharing several buckets is only compared in the first.
    """
    left = np.flatnonzero(is_left)
    right = np.flatnonzero(is_right)
    is_candidate = (left[:, None] < right) | ~is_left[right]
    earlier_bands = np.zeros((len(sigs), band, 8), np.uint8)
    earlier_bands[:, :, :width] = sigs[:, : band * width].reshape(
        len(sigs), band, width
    )
    band_keys = earlier_bands.view(np.uint64)[:, :, 0].T
    bands_per_batch = max(1, _PAIRS_PER_BATCH // max(is_candidate.size, 1))
    for start in range(0, band, bands_per_batch):
        batch = band_keys[start : start + bands_per_batch]
        is_candidate &= (batch[:, left, None] != batch[:, None, right]).all(axis=0)
        if not is_candidate.any():
            break
    rows, columns = np.nonzero(is_candidate)
    return left[rows], right[columns]


def prune_candidates(
    sigs: np.ndarray, left: np.ndarray, right: np.ndarray, similarity: Similarity
) -> tuple[np.ndarray, np.ndarray]:
    """Compare signatures incrementally, pruning each pair as soon as it has too few matches."""
    chunks = sigs.reshape(len(sigs), -1, _VALUES_PER_STEP)
    is_candidate = np.zeros(len(left), bool)
    for start in range(0, len(left), _PAIRS_PER_BATCH):
        active = np.arange(start, min(start + _PAIRS_PER_BATCH, len(left)))
        match_counts = np.zeros(len(active), np.int64)
        for step, min_matches in enumerate(similarity.agreements_needed):
            is_match = chunks[left[active], step] == chunks[right[active], step]
            match_counts += np.bitwise_count(np.packbits(is_match).view(np.uint32))
            has_enough_matches = match_counts >= min_matches
            active = active[has_enough_matches]
            match_counts = match_counts[has_enough_matches]
        is_candidate[active] = True
    return left[is_candidate], right[is_candidate]


def jaccard(
    sizes: np.ndarray, shingles: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute the exact Jaccard similarity of each pair using bitsets of the shared shingles."""
    _, shingle_ids, doc_freq = np.unique(
        shingles, return_inverse=True, return_counts=True
    )
    shared = np.flatnonzero(doc_freq[shingle_ids] > 1)
    shared = shared[np.argsort(shingle_ids[shared])]
    row = parent_indices(sizes)[shared]
    column = (np.cumsum(doc_freq > 1) - 1)[shingle_ids[shared]]
    num_columns = np.count_nonzero(doc_freq > 1)
    intersection_sizes = np.zeros(len(left), np.int64)
    for column_start in range(0, num_columns, _SHINGLES_PER_BATCH):
        width = min(
            _SHINGLES_PER_BATCH, 64 * math.ceil((num_columns - column_start) / 64)
        )
        batch = slice(*np.searchsorted(column, [column_start, column_start + width]))
        is_present = np.zeros((len(sizes), width), bool)
        is_present[row[batch], column[batch] - column_start] = True
        bitsets = np.packbits(is_present, axis=1).view(np.uint64)
        for start in range(0, len(left), _PAIRS_PER_BATCH):
            pairs = slice(start, start + _PAIRS_PER_BATCH)
            popcounts = np.bitwise_count(bitsets[left[pairs]] & bitsets[right[pairs]])
            intersection_sizes[pairs] += popcounts.sum(axis=1, dtype=np.int64)
    return intersection_sizes / (sizes[left] + sizes[right] - intersection_sizes)
