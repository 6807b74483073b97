"""First-row selection, row numbering and running totals that scale to large groups."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    xxhash64,
)

from shelfmark.bounded import broadcast_if_small
from shelfmark.workspace import materialize


def first_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key in the given order, treating null keys as equal.

    Spark applies the limit in every task before the shuffle, so a hot key sends one row per task.
    Partitioning by the key's hash first lets sorts resolve most comparisons on a single number.
    """
    row_number = F.row_number().over(
        Window.partitionBy(xxhash64(*key), *key).orderBy(*order_by)
    )
    return df.withColumn("_place", row_number).filter(col("_place") == 1).drop("_place")


def add_row_numbers(
    df: DataFrame,
    output_col: str,
    order_by: Sequence[Column | str],
    *,
    within: Sequence[str] = (),
    start: int = 1,
    running_totals: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add consecutive row numbers per ``within`` group without forcing a group into one task.

    Rows are range-partitioned, sorted and numbered within each partition. A small offset table,
    with one row per group and partition, accounts for the group's rows in preceding partitions.
    The sorted rows are materialized because range boundaries are sampled and would change if the
    sort were recomputed.

    ``running_totals`` maps output column names to integer columns to accumulate in the same order.
    """
    total_cols = running_totals or {}
    sort_cols = [*within, *order_by]
    sorted_df = materialize(
        df.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumns(
            {"_range": spark_partition_id(), "_tick": monotonically_increasing_id()}
        )
    )

    offset_key = struct(*within, "_range").alias("_run")
    # This window stays small: each group has at most one row per range partition.
    offset_window = Window.partitionBy(*within).orderBy("_range")

    def sum_preceding_partitions(value: Column) -> Column:
        return F.sum(value).over(offset_window) - value

    values = {name: coalesce(column, lit(0)) for name, column in total_cols.items()}
    partition_stats = sorted_df.groupBy(*within, "_range").agg(
        count("*").alias("_rows"),
        F.min("_tick").alias("_first_tick"),
        *[F.sum(value).alias(name) for name, value in values.items()],
    )
    offsets = partition_stats.select(
        offset_key,
        (sum_preceding_partitions(col("_rows")) - col("_first_tick") + start).alias(
            output_col
        ),
        *[sum_preceding_partitions(col(name)).alias(name) for name in total_cols],
    )
    # Without grouping there is one offset per partition, so broadcast without a size check.
    offsets = broadcast_if_small(offsets) if within else broadcast(offsets)

    running_window = (
        Window.partitionBy(*within, "_range")
        .orderBy("_tick")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        sorted_df.select("*", offset_key)
        .join(offsets, "_run")
        .select(
            *df.columns,
            (col(output_col) + col("_tick")).alias(output_col),
            *[
                (col(name) + F.sum(value).over(running_window)).alias(name)
                for name, value in values.items()
            ],
        )
    )
