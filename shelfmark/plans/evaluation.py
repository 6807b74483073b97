"""Compute evaluation metrics from stored model outputs and training logs."""

from pyspark.sql import DataFrame, SparkSession

from shelfmark.conventions import LEVELS
from shelfmark.jobs import metric_tables
from shelfmark.operators import (
    batch_metrics,
    code_agreement,
    history,
    metrics,
    outcomes,
    taxonomy,
)
from shelfmark.operators.outcomes import MODEL_AND_SPLIT
from shelfmark.plans import inputs
from shelfmark.sources.tables import read_table
from shelfmark.workspace import scratch_folder


def predicted_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each case's predicted class ids and per-level correctness flags."""
    return _load_case_outcomes(spark, data_dir).select(
        "model_name", "case_id", *outcomes.prediction_columns()
    )


def exact_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag predictions that match the target, ignoring levels absent from the target code."""
    return _load_case_outcomes(spark, data_dir).select(
        "model_name", "case_id", *outcomes.match_columns()
    )


def decode_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each prediction to a code and add the breadcrumb of its deepest known ancestor."""
    labels = inputs.saved_labels(spark, data_dir)
    predicted_code = labels.decode([outcomes.predicted_at(level) for level in LEVELS])
    decoded = _load_case_outcomes(spark, data_dir).select(
        "model_name", "case_id", predicted_code.alias("predicted_code")
    )
    nodes = taxonomy.build_tree_nodes(read_table(spark, data_dir, "taxonomy"))
    return taxonomy.with_known_ancestor(decoded, nodes, "predicted_code")


def cumulative_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute, per depth, the fraction of cases predicted correctly at all levels up to it."""
    aggregations = {"right_count": metrics.right_count, "accuracy": metrics.accuracy}
    return metrics.aggregate_by_depth(
        _load_case_outcomes(spark, data_dir), MODEL_AND_SPLIT, aggregations
    )


def exact_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact-match rate per depth, ignoring levels absent from the target code."""
    aggregations = {
        "score": metrics.exact_score,
        "full_score": metrics.full_exact_score,
    }
    return metrics.aggregate_by_depth(
        _load_case_outcomes(spark, data_dir), MODEL_AND_SPLIT, aggregations
    )


def exact_score_from_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact-match rate of machine labels against manual labels for the same text."""
    return code_agreement.exact_score_from_codes(
        read_table(spark, data_dir, "sub_ocrs")
    )


def hierarchical_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's per-level cross-entropy and the total loss that training minimises."""
    return metrics.hierarchical_loss(
        _load_case_outcomes(spark, data_dir), MODEL_AND_SPLIT
    )


def approx_loss_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of per-case loss, which are robust to outliers."""
    return metrics.loss_quantiles(_load_case_outcomes(spark, data_dir), MODEL_AND_SPLIT)


def evaluate_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write loss, accuracies and skipped-case counts per model and split to a metrics table."""
    scores = read_table(spark, data_dir, "eval_scores")
    return metric_tables.record_evaluation(scores, scratch_folder(spark, "metrics"))


def batch_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each case's top-level prediction and target with the accuracies of its batch."""
    accuracies = batch_metrics.batch_accuracy(
        _load_case_outcomes(spark, data_dir), "case_id", MODEL_AND_SPLIT
    )
    key_columns = ["model_name", "case_id"]
    return accuracies.select(
        *key_columns, *[name for name in accuracies.columns if name not in key_columns]
    )


def accuracy_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute class accuracy and batch-accuracy box-plot statistics per top-level target class."""
    return batch_metrics.accuracy_by_class(
        batch_accuracy(spark, data_dir), MODEL_AND_SPLIT
    )


def accuracy_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy by depth for each retailer group, to show where a model underperforms."""
    return metrics.accuracy_profile(
        _load_case_outcomes(spark, data_dir), [*MODEL_AND_SPLIT, "mapping_group_id"]
    )


def confusion_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix for each level, with recall and precision."""
    return metrics.confusion_matrix(
        _load_case_outcomes(spark, data_dir), MODEL_AND_SPLIT
    )


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the correctness of each pair of models on the cases that both have scored."""
    return metrics.compare_models(_load_case_outcomes(spark, data_dir))


def metric_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate batch logs to per-epoch losses and accuracies; store and return the history."""
    logs = read_table(spark, data_dir, "training_logs")
    return metric_tables.record_history(logs, scratch_folder(spark, "history"))


def best_checkpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each training run's best checkpoint by depth-3 validation accuracy, beside its last."""
    logs = read_table(spark, data_dir, "training_logs")
    return history.select_best_checkpoints(history.metric_history(logs))


def _load_case_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return outcomes.compute_case_outcomes(read_table(spark, data_dir, "eval_scores"))
