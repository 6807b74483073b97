"""Split samples into fixed-size batches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    least,
    lit,
    sort_array,
    struct,
    transform,
)

from shelfmark.bounded import broadcast_if_small
from shelfmark.conventions import BATCH_SIZE, LEVEL_COLUMNS
from shelfmark.functions.levels import level_array
from shelfmark.functions.vectors import one_hot
from shelfmark.operators.joins import lookup_join
from shelfmark.operators.ranking import add_row_numbers


def assign_batches(
    samples_df: DataFrame,
    order_by: str,
    group_cols: Sequence[str] = (),
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Add 0-based ``batch_no`` and ``slot_no`` columns. A group's last batch may be partial."""
    ranked_df = add_row_numbers(
        samples_df, "_rank", [order_by], within=group_cols, start=0
    )
    return ranked_df.withColumns(
        {
            "batch_no": expr(f"_rank div {batch_size:d}"),
            "slot_no": (col("_rank") % batch_size).cast("int"),
        }
    ).drop("_rank")


def with_batch_rows(
    batched_df: DataFrame, group_cols: Sequence[str] = (), batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Add ``batch_rows``, the size of each row's batch, derived from its group's row count."""
    group_key = struct(lit(0), *group_cols).alias("_group")
    totals_df = broadcast_if_small(
        batched_df.groupBy(group_key).agg(count("*").alias("_total"))
    )
    batch_rows = least(
        col("_total") - col("batch_no") * batch_size, lit(batch_size)
    ).cast("int")
    joined_df = lookup_join(batched_df.select("*", group_key), totals_df, ["_group"])
    return joined_df.select(*batched_df.columns, batch_rows.alias("batch_rows"))


def pack_batches(tokenized_df: DataFrame, level_sizes: Sequence[int]) -> DataFrame:
    """Return one row per split and batch, with token ids, masks and targets as matrices.

    Class ids are one-hot encoded only after the batch has been aggregated.
    """
    sample = struct("sample_id", "input_ids", "attention_mask", *LEVEL_COLUMNS)
    samples = col("samples")

    def encode_targets(level: int) -> Column:
        num_classes = level_sizes[level - 1]
        return transform(
            samples[f"level_{level}"], lambda class_id: one_hot(class_id, num_classes)
        )

    return (
        tokenized_df.groupBy("split_name", "batch_no")
        .agg(sort_array(collect_list(sample)).alias("samples"))
        .select(
            "split_name",
            "batch_no",
            samples["sample_id"].alias("sample_ids"),
            samples["input_ids"].alias("input_ids"),
            samples["attention_mask"].alias("attention_masks"),
            level_array(encode_targets).alias("one_hot"),
        )
    )
