"""Evaluate a text classifier against labelled texts, stored labels and known OCR misreadings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, explode, lit, struct, try_divide

from shelfmark.conventions import LEVEL_COLUMNS, LEVELS, SEED, SPLITS, TRAIN
from shelfmark.functions.codes import common_prefix_depth
from shelfmark.functions.levels import count_leading_true, explode_levels
from shelfmark.functions.randomness import random_bits
from shelfmark.model.classifier import Classifier
from shelfmark.operators import metrics
from shelfmark.operators.batch_metrics import accuracy_by_class, prebatched_accuracy
from shelfmark.operators.batches import assign_batches
from shelfmark.operators.outcomes import compute_outcomes
from shelfmark.operators.trusted import TEXT_KEY, unreviewed_machine_labels
from shelfmark.sources.tables import write_table


def score_samples(model: Classifier, samples: DataFrame) -> DataFrame:
    """Score ``ocr`` and compare the predictions with the targets ``level_1`` to ``level_5``."""
    scored = (
        model.score(samples)
        .drop("predicted")
        .withColumn("targets", array(*LEVEL_COLUMNS))
    )
    return compute_outcomes(scored)


def evaluate_sets(model: Classifier, samples: DataFrame) -> DataFrame:
    """Compute loss, accuracy and exact score per split and depth in one pass over the samples."""
    metric_fns = {
        "level_loss": metrics.level_loss,
        "accuracy": metrics.accuracy,
        "score": metrics.exact_score,
    }
    return metrics.aggregate_by_depth(
        score_samples(model, samples), ["split_name"], metric_fns
    )


def assign_random_sample_ids(
    samples: DataFrame, key: Sequence[str], seed: int = SEED
) -> DataFrame:
    """Add a reproducible random ``sample_id`` to samples that have no natural ordering."""
    return samples.withColumn("sample_id", random_bits(seed, "order", *map(col, key)))


def batch_results(model: Classifier, samples: DataFrame, order_by: str) -> DataFrame:
    """Return each sample's top-level prediction and target with its batch's five accuracies."""
    batched = assign_batches(samples.select(order_by, "ocr", *LEVEL_COLUMNS), order_by)
    return prebatched_accuracy(score_samples(model, batched), order_by)


def class_report(
    model: Classifier, samples: DataFrame, order_by: str, rows_path: str
) -> DataFrame:
    """Write ``batch_results`` to ``rows_path``; return box-plot stats per true top-level class."""
    return accuracy_by_class(
        write_table(batch_results(model, samples, order_by), rows_path)
    )


def accuracy_against_baseline(model: Classifier, samples: DataFrame) -> DataFrame:
    """Compare the model's ``accuracy`` with a majority-class ``baseline`` per split and depth.

    The baseline predicts the train split's most frequent class id prefix at each depth, breaking
    ties by the smallest prefix. Empty splits are included in the result.
    """
    targets = array(*LEVEL_COLUMNS)
    majority_classes = (
        samples.filter(col("split_name") == TRAIN)
        .groupBy(*LEVEL_COLUMNS)
        .count()
        .select(
            "count",
            explode_levels("depth", lambda depth: {"ids": F.slice(targets, 1, depth)}),
        )
        .groupBy("depth", "ids")
        .agg((-F.sum("count")).alias("rarity"))
        .groupBy("depth")
        .agg(F.min(struct("rarity", "ids"))["ids"])
    )
    baseline_ids = dict(majority_classes.collect())
    baseline_correct = {
        f"guessed_{depth}": F.slice(targets, 1, depth)
        == lit(baseline_ids.get(depth, []))
        for depth in LEVELS
    }
    metric_fns = {
        "accuracy": metrics.accuracy,
        "baseline": lambda depth: avg(col(f"guessed_{depth}").cast("double")),
    }
    scored = score_samples(model, samples).withColumns(baseline_correct)
    grid = (
        samples.sparkSession.range(1, numPartitions=1)
        .select(explode(lit(list(SPLITS))).alias("split_name"))
        .withColumn("depth", explode(lit(list(LEVELS))))
    )
    split_metrics = metrics.aggregate_by_depth(scored, ["split_name"], metric_fns)
    return grid.join(split_metrics, ["split_name", "depth"], "left").fillna(
        0, subset="row_count"
    )


def recheck_machine_labels(
    model: Classifier, sightings: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Predict a code for each unreviewed machine label and compare it with the stored code."""
    labels = (
        unreviewed_machine_labels(sightings, reviews)
        .filter(col("ocr_value_verified").isNotNull())
        .select(*TEXT_KEY, "ocr_value_verified", "category_code")
    )
    stored = col("category_code")
    predicted = col("predicted_code")
    return (
        model.classify(labels, "ocr_value_verified")
        .drop("predicted")
        .withColumn("agreed_levels", common_prefix_depth(stored, predicted))
        .withColumn("same_code", stored == predicted)
    )


def misreading_robustness(model: Classifier, variants: DataFrame) -> DataFrame:
    """Compute prediction agreement per depth between misreadings and their verified texts."""
    pairs = variants.select(
        model.predict(col("fuzzy_ocr")).alias("misread"),
        model.predict(col("verified_ocr")).alias("verified"),
    )
    matching_depth = count_leading_true(
        col("misread")[level - 1] == col("verified")[level - 1] for level in LEVELS
    )
    agreement = pairs.select(matching_depth.alias("right_depth"))
    return (
        metrics.aggregate_by_depth(agreement, [], {"same_count": metrics.right_count})
        .withColumnRenamed("row_count", "pair_count")
        .withColumn("same_share", try_divide("same_count", "pair_count"))
    )
