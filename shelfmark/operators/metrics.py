"""Hierarchical metrics over the output of ``compute_outcomes``, grouped by ``group_cols``."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_if,
    element_at,
    explode,
    lit,
    percentile_approx,
    posexplode,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)

from shelfmark.conventions import DEPTH, LEVELS
from shelfmark.functions.levels import level_array, explode_levels
from shelfmark.operators.outcomes import (
    loss_at,
    matches_down_to,
    predicted_at,
    right_down_to,
    target_at,
    total_loss,
)

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def accuracy(depth: int) -> Column:
    """Return an aggregate for the fraction of rows correct at every level through ``depth``."""
    return avg(right_down_to(depth).cast("double"))


def right_count(depth: int) -> Column:
    """Return an aggregate for the number of rows correct at every level through ``depth``."""
    return count_if(right_down_to(depth))


def exact_score(depth: int) -> Column:
    """Return ``accuracy`` restricted to the levels present in the target code, up to four."""
    return avg(matches_down_to(depth).cast("double"))


def full_exact_score(depth: int) -> Column:
    """Return ``accuracy`` restricted to the levels present in the target code."""
    return avg(matches_down_to(depth, DEPTH).cast("double"))


def level_loss(level: int) -> Column:
    """Return an aggregate for the mean cross-entropy at ``level``."""
    return avg(loss_at(level))


def aggregate_by_depth(
    outcomes: DataFrame,
    group_cols: Sequence[str],
    aggregations: Mapping[str, Callable[[int], Column]],
    depth_name: str = "depth",
) -> DataFrame:
    """Compute ``row_count`` and the named aggregations per group and depth in a single pass."""
    wide = outcomes.groupBy(*group_cols).agg(
        count("*").alias("row_count"),
        *[level_array(agg_fn).alias(name) for name, agg_fn in aggregations.items()],
    )
    exploded = wide.withColumn(depth_name, explode(lit(list(LEVELS))))
    metric_cols = [
        element_at(name, col(depth_name)).alias(name) for name in aggregations
    ]
    return exploded.select(*group_cols, depth_name, "row_count", *metric_cols)


def hierarchical_loss(outcomes: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the mean cross-entropy at each level and the total across levels."""
    mean_total_loss = avg(total_loss())
    aggregations = {"level_loss": level_loss, "total_loss": lambda _: mean_total_loss}
    return aggregate_by_depth(outcomes, group_cols, aggregations, depth_name="level_no")


def accuracy_profile(outcomes: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute ``accuracy`` per group as an array ordered by depth. Supports streaming input."""
    return outcomes.groupBy(*group_cols).agg(
        count("*").alias("row_count"), level_array(accuracy).alias("accuracy")
    )


def summarize(outcomes: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute each group's usable and skipped row counts, loss and accuracy at each depth."""
    usable_count = count_if("usable")
    return outcomes.groupBy(*group_cols).agg(
        usable_count.alias("row_count"),
        (count("*") - usable_count).alias("skipped_count"),
        avg(total_loss()).alias("loss"),
        *[
            try_divide(right_count(depth), usable_count).alias(
                f"accuracy_level_{depth}"
            )
            for depth in LEVELS
        ],
    )


def loss_quantiles(
    outcomes: DataFrame,
    group_cols: Sequence[str],
    percentiles: Sequence[int] = (50, 90, 99),
) -> DataFrame:
    """Compute approximate percentiles of per-sample loss using one mergeable sketch per group."""
    quantiles = [percentile / 100 for percentile in percentiles]
    estimates = percentile_approx(total_loss(), quantiles, QUANTILE_ACCURACY)
    return outcomes.groupBy(*group_cols).agg(
        count("*").alias("row_count"),
        *[
            estimates[i].alias(f"loss_p{percentile}")
            for i, percentile in enumerate(percentiles)
        ],
    )


def confusion_matrix(outcomes: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Count each (target, predicted) class pair, evaluating every level independently.

    On the diagonal, ``share_of_target`` is recall and ``share_of_predicted`` is precision.
    """

    def level_fields(level: int) -> dict[str, Column]:
        return {"target_id": target_at(level), "predicted_id": predicted_at(level)}

    def normalize_by(class_col: str) -> Column:
        total = F.sum("row_count").over(
            Window.partitionBy(*group_cols, "level_no", class_col)
        )
        return col("row_count") / total

    return (
        outcomes.select(*group_cols, explode_levels("level_no", level_fields))
        .groupBy(*group_cols, "level_no", "target_id", "predicted_id")
        .agg(count("*").alias("row_count"))
        .withColumn("share_of_target", normalize_by("target_id"))
        .withColumn("share_of_predicted", normalize_by("predicted_id"))
    )


def compare_models(outcomes: DataFrame) -> DataFrame:
    """Count shared cases where both, one or neither model is correct, per pair, split and depth.

    To avoid a self-join, each case is reduced to a pattern (its list of models and their correct
    depths) and identical patterns are counted. Models are then paired within each pattern. The
    number of patterns depends on the number of models rather than the number of cases.
    """
    pattern = col("pattern")
    case_count = col("cases")
    pattern_counts = (
        outcomes.groupBy("split_name", "case_id")
        .agg(
            sort_array(collect_list(struct("model_name", "right_depth"))).alias(
                "pattern"
            )
        )
        .groupBy("split_name", pattern)
        .agg(count("*").alias("cases"))
    )
    remaining_models = F.slice(pattern, col("place") + 2, size(pattern))
    model_pairs = (
        pattern_counts.select("*", posexplode(pattern).alias("place", "a"))
        .withColumn("b", explode(remaining_models))
        .withColumn("depth", explode(lit(list(LEVELS))))
    )
    a_correct = col("a.right_depth") >= col("depth")
    b_correct = col("b.right_depth") >= col("depth")
    conditions = {
        "both_right": a_correct & b_correct,
        "only_a_right": a_correct & ~b_correct,
        "only_b_right": ~a_correct & b_correct,
        "both_wrong": ~a_correct & ~b_correct,
    }
    model_cols = [col(f"{side}.model_name").alias(f"model_{side}") for side in "ab"]
    return model_pairs.groupBy(*model_cols, "split_name", "depth").agg(
        *[
            F.sum(when(cond, case_count).otherwise(0)).alias(name)
            for name, cond in conditions.items()
        ]
    )
