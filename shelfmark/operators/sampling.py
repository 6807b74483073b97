"""Reproducible random samples of an exact size."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, shiftright, struct

from shelfmark.functions.randomness import random_bits

HISTOGRAM_BITS = 10
MAX_CANDIDATES = 50_000


@dataclass(frozen=True)
class RandomSample:
    """A random sample defined by a membership predicate.

    ``includes`` can be evaluated on any DataFrame that has the sampled columns.
    """

    population: int
    size: int
    includes: Column


def sample_exact(
    df: DataFrame, size_fn: Callable[[int], int], seed: int, purpose: str
) -> RandomSample:
    """Uniformly sample exactly ``size_fn(n)`` of the n rows in ``df``, which must be distinct.

    Each row gets a seeded hash, and the rows with the lowest hashes are selected. To avoid a global
    sort, the cutoff is found using histograms over progressively longer hash prefixes. Membership
    is then a row-level predicate that needs no join or shuffle.
    """
    key_cols = [col(name) for name in df.columns]
    row_hash = random_bits(seed, purpose, *key_cols)

    shift = 64 - HISTOGRAM_BITS
    histogram = _count_by_bucket(df, shiftright(row_hash, shift))
    population = sum(histogram.values())
    size = size_fn(population)
    if not 0 <= size <= population:
        raise ValueError(f"cannot draw {size} of {population} units")
    if size == 0:
        return RandomSample(population, size, lit(False))

    rank = size
    while True:
        bucket, rank = _locate_rank(histogram, rank)
        candidates = df.filter(shiftright(row_hash, shift) == bucket)
        if histogram[bucket] <= MAX_CANDIDATES or shift < HISTOGRAM_BITS:
            break
        shift -= HISTOGRAM_BITS
        histogram = _count_by_bucket(candidates, shiftright(row_hash, shift))

    ranked = candidates.select(row_hash.alias("_ticket"), *key_cols).orderBy(
        "_ticket", *key_cols
    )
    cutoff_hash, *cutoff_values = ranked.offset(rank - 1).first()
    cutoff_key = [
        lit(value).cast(dtype) for value, (_, dtype) in zip(cutoff_values, df.dtypes)
    ]
    passes_tiebreak = (row_hash == cutoff_hash) & (
        struct(*key_cols) <= struct(*cutoff_key)
    )
    return RandomSample(population, size, (row_hash < cutoff_hash) | passes_tiebreak)


def _count_by_bucket(df: DataFrame, bucket: Column) -> dict[int, int]:
    """Count rows per bucket, sorted by bucket. There are at most ``2 ** HISTOGRAM_BITS`` buckets."""
    return dict(sorted(df.groupBy(bucket).count().collect()))


def _locate_rank(histogram: dict[int, int], rank: int) -> tuple[int, int]:
    """Return the bucket containing the 1-based ``rank`` and the rank within that bucket."""
    for bucket, count in histogram.items():
        if rank <= count:
            return bucket, rank
        rank -= count
    raise RuntimeError("the units changed while they were being drawn")
