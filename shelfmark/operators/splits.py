"""Split records into train, validation and unseen-category sets of exact sizes."""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import when

from shelfmark.bounded import coalesce_if_in_memory
from shelfmark.conventions import SEED, TRAIN, UNSEEN, VALIDATION
from shelfmark.operators.cleaning import RECORD_KEY
from shelfmark.operators.sampling import RandomSample, sample_exact

# Fraction of categories to hold out, and fraction of the remaining records used for validation.
HOLDOUT_FRACTION = 0.05
VALIDATION_FRACTION = 0.05


def holdout_size(category_count: int, share: float = HOLDOUT_FRACTION) -> int:
    """Return the number of categories to hold out, rounding half to even."""
    return round(category_count * Fraction(str(share)))


def validation_size(unit_count: int, share: float = VALIDATION_FRACTION) -> int:
    """Return the number of records or texts to use for validation, rounding up."""
    return math.ceil(unit_count * Fraction(str(share)))


def sample_holdout(
    categories: DataFrame, *, share: float = HOLDOUT_FRACTION, seed: int = SEED
) -> RandomSample:
    """Sample the category codes to exclude from training. Expects one row per ``category``."""
    codes = coalesce_if_in_memory(categories).select("category")
    return sample_exact(
        codes, lambda count: holdout_size(count, share), seed, "holdout"
    )


def assign_splits(
    records: DataFrame,
    holdout: RandomSample,
    *,
    unit: Sequence[str] = tuple(RECORD_KEY),
    share: float = VALIDATION_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Add ``split_name`` to cleaned records, which are scanned several times but never shuffled.

    Held-out categories go to the unseen split. From the remaining records, a fraction ``share`` of
    the distinct ``unit`` values is sampled for validation. With the default unit, a text shared by
    several groups can appear in both train and validation; ``["verified_ocr"]`` prevents this.
    """
    sampling_units = records.filter(~holdout.includes).select(*unit)
    if not set(RECORD_KEY) <= set(unit):
        sampling_units = sampling_units.distinct()
    validation = sample_exact(
        sampling_units, lambda count: validation_size(count, share), seed, "validation"
    )
    split = (
        when(holdout.includes, UNSEEN)
        .when(validation.includes, VALIDATION)
        .otherwise(TRAIN)
    )
    return records.withColumn("split_name", split)
