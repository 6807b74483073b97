"""Join helpers that handle skewed keys."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    least,
    lit,
    pmod,
    sequence,
    struct,
    try_divide,
    xxhash64,
)

from shelfmark.bounded import broadcast_if_small

ROWS_PER_SALT_BUCKET = 100_000


def lookup_join(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to a lookup table with unique keys, allowing skew join optimization.

    Adaptive query execution (AQE) broadcasts a small lookup table and otherwise splits skewed
    partitions into several tasks. Splitting requires that both sides come directly from a shuffle
    and that no downstream step relies on the join's partitioning, which an adjacent aggregation on
    the same key violates. Adding a hash of the key as an extra join column meets both conditions.
    """
    # Cast to the left side's key types, since equal numbers of different widths hash differently.
    cast_keys = [col(name).try_cast(dtype) for name, dtype in df.select(*on).dtypes]
    return (
        df.withColumn("_key_hash", xxhash64(*on))
        .join(
            lookup.withColumn("_key_hash", xxhash64(*cast_keys)),
            ["_key_hash", *on],
            how,
        )
        .drop("_key_hash")
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    rows_per_slice: int = ROWS_PER_SALT_BUCKET,
) -> DataFrame:
    """Perform a many-to-many inner join, salting keys with high fan-out.

    AQE detects skew from input size, so it misses keys with a large output. Each hot key is split
    into a 2D grid of salt buckets with about ``rows_per_slice`` output rows each. A row is hashed
    to one salt value on its own side and replicated across the other side's salt values. The grid
    is sized from both sides' row counts to limit replication; pass the side with fewer rows per
    key as ``left``. Other keys are not replicated.
    """
    all_keys = left.select(*on, lit(True).alias("_is_few")).union(
        right.select(*on, lit(False))
    )
    left_count = count_if("_is_few").cast("double")
    right_count = count_if(~col("_is_few"))
    num_buckets = ceil(left_count * right_count / rows_per_slice)
    left_salts = least(ceil(left_count / math.sqrt(rows_per_slice)), num_buckets)
    hot_keys = broadcast_if_small(
        all_keys.groupBy(*on)
        .agg(
            left_salts.alias("_few"),
            ceil(try_divide(num_buckets, left_salts)).alias("_many"),
        )
        .filter(col("_few") * col("_many") > 1)
    )
    # Use an explicit partition count so AQE does not coalesce small inputs into a few tasks.
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if hot_keys.isEmpty():
        return left.repartition(num_partitions, *on).join(
            right.repartition(num_partitions, *on), list(on)
        )
    salted_key = [*on, "_few", "_many"]

    def add_salt(df: DataFrame, salt_col: str, other_salt_col: str) -> DataFrame:
        salt = pmod(xxhash64(*df.columns), coalesce(salt_col, lit(1)))
        other_salts = explode(sequence(lit(0), coalesce(other_salt_col, lit(1)) - 1))
        salted = lookup_join(df, hot_keys, on)
        salted = salted.select(
            *df.columns, salt.alias(salt_col), other_salts.alias(other_salt_col)
        )
        return salted.repartition(num_partitions, *salted_key)

    joined = add_salt(left, "_few", "_many").join(
        add_salt(right, "_many", "_few"), salted_key
    )
    return joined.drop("_few", "_many")


def semi_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows of ``df`` with a null-safe match on all columns of ``keys``."""
    return _null_safe_join(df, keys, "left_semi")


def anti_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows of ``df`` with no match in ``keys``; the complement of ``semi_join``."""
    return _null_safe_join(df, keys, "left_anti")


def _null_safe_join(df: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    join_key = struct(*keys.columns).alias("_key")
    return lookup_join(
        df.select("*", join_key), keys.select(join_key), ["_key"], how
    ).drop("_key")
