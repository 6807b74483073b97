"""Transform cached encoder features: a ``pooled`` vector and ``token_states`` per sample."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, transform, when, xxhash64

from shelfmark.conventions import SEED, SEQUENCE_LENGTH, TRAIN
from shelfmark.functions.randomness import random_bits, standard_normal, uniform
from shelfmark.functions.vectors import flatten_by_channel

# Training-time regularization defaults: noise standard deviation and dropout rate.
NOISE_DEVIATION = 0.1
DROPOUT_RATE = 0.5

_Perturbation = Callable[[Column, Column], Column]


def deduplicate_samples(features: DataFrame) -> DataFrame:
    """Keep one row per ``feature_id``. Rows with the same id are assumed to be identical."""
    return features.dropDuplicates(["feature_id"])


def add_noise(
    features: DataFrame,
    *,
    mean: float = 0.0,
    deviation: float = NOISE_DEVIATION,
    seed: int = SEED
) -> DataFrame:
    """Add ``noisy_pooled`` and ``noisy_states``, applying Gaussian noise to training rows only."""

    def apply_noise(value: Column, bits: Column) -> Column:
        return value + (standard_normal(bits) * deviation + mean)

    feature_id = col("feature_id")
    seeded = features.withColumns(
        {
            "_pooled_bits": random_bits(seed, "pooled noise", feature_id),
            "_token_bits": random_bits(seed, "token noise", feature_id),
        }
    )
    pooled = col("pooled")
    states = col("token_states")
    noisy_pooled = _perturb_vector(pooled, col("_pooled_bits"), apply_noise)
    noisy_states = _perturb_matrix(states, col("_token_bits"), apply_noise)
    return seeded.select(
        *features.columns,
        _when_train_split(noisy_pooled, pooled).alias("noisy_pooled"),
        _when_train_split(noisy_states, states).alias("noisy_states"),
    )


def add_dropout(
    features: DataFrame, *, rate: float = DROPOUT_RATE, seed: int = SEED
) -> DataFrame:
    """Add ``dropped_states``, applying inverted dropout to training rows only.

    Each value is either zeroed or scaled up to preserve the mean.
    """
    if not 0 <= rate < 1:
        raise ValueError("the dropout rate must be at least 0 and below 1")

    def apply_dropout(value: Column, bits: Column) -> Column:
        return when(uniform(bits) < rate, 0.0).otherwise(value / (1 - rate))

    seeded = features.withColumn(
        "_bits", random_bits(seed, "dropout", col("feature_id"))
    )
    states = col("token_states")
    masked = _when_train_split(
        _perturb_matrix(states, col("_bits"), apply_dropout), states
    )
    return seeded.select(*features.columns, masked.alias("dropped_states"))


def assemble_features(features: DataFrame, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Concatenate pooled values and channel-major token states for each fully encoded sample."""
    pooled = col("pooled")
    states = col("token_states")
    return deduplicate_samples(
        features.filter(pooled.isNotNull() & states.isNotNull())
    ).select(
        "feature_id",
        "split_name",
        "targets",
        concat(pooled, flatten_by_channel(states, length)).alias("features"),
    )


def _when_train_split(perturbed: Column, original: Column) -> Column:
    return when(col("split_name") == TRAIN, perturbed).otherwise(original)


def _perturb_vector(vector: Column, bits: Column, perturb: _Perturbation) -> Column:
    return transform(vector, lambda value, index: perturb(value, xxhash64(bits, index)))


def _perturb_matrix(matrix: Column, bits: Column, perturb: _Perturbation) -> Column:
    return transform(
        matrix, lambda row, index: _perturb_vector(row, xxhash64(bits, index), perturb)
    )
