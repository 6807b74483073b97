"""Per-batch accuracy and its distribution within each top-level class."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    col,
    collect_list,
    count_if,
    percentile,
    struct,
)

from shelfmark.conventions import BATCH_SIZE, LEVELS
from shelfmark.operators.batches import assign_batches
from shelfmark.operators.metrics import accuracy
from shelfmark.operators.outcomes import predicted_at, target_at

# Tukey's rule: whiskers extend up to this many interquartile ranges beyond the box.
WHISKER_IQR_MULTIPLIER = 1.5


def batch_accuracy(
    outcomes_df: DataFrame,
    sample_id_col: str,
    group_cols: Sequence[str] = (),
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Return each sample's top-level prediction and target with its batch's accuracy by depth.

    Samples are batched within each ``group_cols`` group, ordered by ``sample_id_col``.
    """
    projected_df = outcomes_df.select(
        *group_cols, sample_id_col, predicted_at(1), target_at(1), "right_depth"
    )
    return prebatched_accuracy(
        assign_batches(projected_df, sample_id_col, group_cols, batch_size),
        sample_id_col,
        group_cols,
    )


def prebatched_accuracy(
    outcomes_df: DataFrame, sample_id_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute ``batch_accuracy`` for outcomes that already have a ``batch_no``."""
    batch_window = Window.partitionBy(*group_cols, "batch_no")
    return outcomes_df.select(
        *group_cols,
        sample_id_col,
        "batch_no",
        predicted_at(1).alias("level1_pred"),
        target_at(1).alias("level1_target"),
        *[
            accuracy(depth).over(batch_window).alias(f"level{depth}_accuracy")
            for depth in LEVELS
        ],
    )


def accuracy_by_class(
    batch_accuracy_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute box-plot statistics of top-level ``batch_accuracy`` for each true top-level class.

    Batches mix classes, so ``class_accuracy`` gives the class's own accuracy as well.

    A batch of n rows has only n + 1 possible accuracies. Each class is therefore reduced
    to a small histogram, which gives exact quartiles regardless of class size.
    """
    value, frequency = col("value"), col("rows")
    histogram_df = batch_accuracy_df.groupBy(
        *group_cols,
        col("level1_target").alias("class_id"),
        col("level1_accuracy").alias("value"),
    ).agg(
        F.count("*").alias("rows"),
        count_if(col("level1_pred") == col("level1_target")).alias("right_rows"),
    )
    quartiles = percentile(value, [0.25, 0.5, 0.75], frequency)
    class_stats_df = histogram_df.groupBy(*group_cols, "class_id").agg(
        F.sum(frequency).alias("row_count"),
        *[quartiles[i].alias(f"q{i + 1}") for i in range(3)],
        collect_list(struct(value, frequency)).alias("bars"),
        (F.sum("right_rows") / F.sum(frequency)).alias("class_accuracy"),
    )

    q1 = col("q1")
    q3 = col("q3")
    inliers = col("inside")
    fence_margin = (q3 - q1) * WHISKER_IQR_MULTIPLIER
    inlier_bins = F.filter(
        "bars",
        lambda hist_bin: hist_bin["value"].between(
            q1 - fence_margin, q3 + fence_margin
        ),
    )
    outlier_count = aggregate(
        inliers["rows"], "row_count", lambda acc, count: acc - count
    )
    return class_stats_df.withColumn("inside", inlier_bins).select(
        *group_cols,
        "class_id",
        "row_count",
        "q1",
        "q2",
        "q3",
        array_min(inliers["value"]).alias("whisker_low"),
        array_max(inliers["value"]).alias("whisker_high"),
        outlier_count.alias("outlier_count"),
        "class_accuracy",
    )
