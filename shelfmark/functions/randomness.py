"""Deterministic pseudorandom numbers derived from a seed and a row key.

Unlike Spark's ``rand`` and ``sample``, these do not depend on partitioning, so results are
reproducible across reruns, task retries and cluster sizes.
"""

import math

from pyspark.sql import Column
from pyspark.sql.functions import cos, lit, log, shiftrightunsigned, sqrt, xxhash64

_LOW_32_BITS = 2**32 - 1


def random_bits(seed: int, salt: str, *key_cols: Column) -> Column:
    """Hash a key to 64 pseudorandom bits. Different salts give independent values."""
    # xxhash64 skips nulls, so add null flags to keep (null, 1) and (1, null) from colliding.
    return xxhash64(
        lit(f"{salt}:{seed}"), *key_cols, *[col.isNull() for col in key_cols]
    )


def uniform(bits: Column) -> Column:
    """Convert random bits to a uniform value in [0, 1)."""
    return shiftrightunsigned(bits, 11) * 2.0**-53


def standard_normal(bits: Column) -> Column:
    """Convert random bits to a standard normal value using the Box-Muller transform."""
    radius = sqrt(log((shiftrightunsigned(bits, 32) + 0.5) * 2.0**-32) * -2.0)
    return radius * cos(bits.bitwiseAND(_LOW_32_BITS) * (math.tau * 2.0**-32))
