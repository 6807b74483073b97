"""Reduce each scored sample's logits to the scalar columns used by all metrics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, least, lit, size, when

from shelfmark.conventions import DEPTH, LEVELS
from shelfmark.functions.levels import count_leading_true, level_array
from shelfmark.functions.scores import (
    all_finite,
    argmax,
    cross_entropy,
    format_class_ids,
)

# The standard exact score compares four levels at most; the full score compares all five.
EXACT_SCORE_DEPTH = 4

MODEL_AND_SPLIT = ["model_name", "split_name"]
CASE_KEY = [*MODEL_AND_SPLIT, "case_id"]


def target_at(level: int) -> Column:
    """Return the target class id at ``level``."""
    return col(f"target_{level}")


def predicted_at(level: int) -> Column:
    """Return the predicted class id at ``level``."""
    return col(f"predicted_{level}")


def loss_at(level: int) -> Column:
    """Return the cross-entropy loss at ``level``."""
    return col(f"loss_{level}")


def total_loss() -> Column:
    """Return the per-sample training loss, an unweighted sum over all levels."""
    return sum((loss_at(level) for level in LEVELS), lit(0.0))


def right_down_to(depth: int) -> Column:
    """Return whether levels 1 through ``depth`` are all correct. UNKNOWN counts as a class."""
    return col("right_depth") >= depth


def matches_down_to(depth: int, limit: int = EXACT_SCORE_DEPTH) -> Column:
    """Return ``right_down_to`` restricted to levels present in the target code, up to ``limit``."""
    return col("right_depth") >= least("known_depth", lit(min(depth, limit)))


def compute_outcomes(scores: DataFrame) -> DataFrame:
    """Replace ``targets`` and ``logits`` with scalar outcome columns.

    Adds the target, prediction and loss at each level; ``right_depth``, the number of levels before
    the first error; and ``known_depth``, the number of levels before the target's first UNKNOWN
    (the last class of each level). Spark prunes any columns that are unused downstream.
    """
    logits = col("logits")
    targets = col("targets")
    level_cols, known_flags = {}, []
    for level in LEVELS:
        level_logits = logits[level - 1]
        target = targets[level - 1]
        level_cols[f"target_{level}"] = target
        level_cols[f"predicted_{level}"] = argmax(level_logits)
        level_cols[f"loss_{level}"] = cross_entropy(level_logits, target)
        known_flags.append(target < size(level_logits) - 1)
    correct_depth = count_leading_true(
        predicted_at(level) == target_at(level) for level in LEVELS
    )
    return (
        scores.withColumns(
            {**level_cols, "known_depth": count_leading_true(known_flags)}
        )
        .withColumn("right_depth", correct_depth)
        .drop("targets", "logits")
    )


def filter_valid_scores(scores: DataFrame) -> DataFrame:
    """Keep rows whose logits are non-null and all finite."""
    return scores.filter(all_finite(col("logits")))


def compute_case_outcomes(
    scores: DataFrame, *, keep_unusable: bool = False
) -> DataFrame:
    """Compute outcomes for valid scores, deduplicated by model, split and case.

    Logits are reduced before deduplication so only a few scalars per case are shuffled. With
    ``keep_unusable``, invalid cases are kept with ``usable`` false, null loss and no correct level.
    """
    if keep_unusable:
        scores = scores.withColumn("usable", all_finite(col("logits")))
        scores = scores.withColumn("logits", when(col("usable"), col("logits")))
    else:
        scores = filter_valid_scores(scores)
    return compute_outcomes(scores).dropDuplicates(CASE_KEY)


def prediction_columns() -> list[Column]:
    """Return the predicted ids, predicted and target digit strings, and correctness flags."""
    return [
        level_array(predicted_at).alias("predicted"),
        format_class_ids([predicted_at(level) for level in LEVELS]).alias(
            "predicted_digits"
        ),
        format_class_ids([target_at(level) for level in LEVELS]).alias("target_digits"),
        level_array(lambda level: predicted_at(level) == target_at(level)).alias(
            "level_right"
        ),
        level_array(right_down_to).alias("prefix_right"),
    ]


def match_columns() -> list[Column]:
    """Return ``known_depth`` and per-depth match flags for the standard and full exact scores."""
    return [
        col("known_depth"),
        level_array(matches_down_to).alias("is_match"),
        level_array(lambda depth: matches_down_to(depth, DEPTH)).alias("is_full_match"),
    ]
