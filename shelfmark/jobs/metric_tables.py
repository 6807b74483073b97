"""Persisted metric tables with upsert semantics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull

from shelfmark.operators.history import (
    BATCH_KEY,
    EPOCH_KEY,
    aggregate_epoch_metrics,
    is_empty_metric,
    deduplicate_logs,
)
from shelfmark.operators.metrics import summarize
from shelfmark.operators.outcomes import MODEL_AND_SPLIT, compute_case_outcomes
from shelfmark.sources.keyed_table import KeyedTable
from shelfmark.sources.schemas import TABLES
from shelfmark.workspace import materialize

_POINT = "metric_name string, metric_value double"


def history_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of per-epoch losses and accuracies for all training runs."""
    schema = (
        f"run_id bigint, epoch_no int, split_name string, {_POINT}, row_count bigint"
    )
    return KeyedTable(
        spark, path, schema, [*EPOCH_KEY, "metric_name"], merge_by=EPOCH_KEY
    )


def evaluation_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of evaluation metrics, keyed by model, split and metric name."""
    schema = f"model_name string, split_name string, {_POINT}"
    return KeyedTable(spark, path, schema, [*MODEL_AND_SPLIT, "metric_name"])


def batch_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of deduplicated logs (one per batch) used to recompute epoch metrics."""
    return KeyedTable(
        spark, path, TABLES["training_logs"], BATCH_KEY, bucket_by=EPOCH_KEY
    )


def record_history(logs: DataFrame, path: str) -> DataFrame:
    """Merge logs, which may be partial or out of order, and return the full history table.

    Deduplicated batch logs are stored alongside the metrics. Each epoch in ``logs`` is recomputed
    from all its batches so far, so its metrics include both earlier and late-arriving logs.
    """
    spark = logs.sparkSession
    history = history_table(spark, path)
    batches = batch_table(spark, f"{path}/batches")
    stored = batches.read(matching=logs.select(*EPOCH_KEY).distinct())
    batches.commit(deduplicate_logs(stored.unionByName(logs.select(stored.columns))))
    history.commit(
        aggregate_epoch_metrics(batches.changes(batches.latest_version())),
        deleted=is_empty_metric(),
    )
    return history.read()


def record_evaluation(scores: DataFrame, path: str) -> DataFrame:
    """Summarise stored model outputs per model and split, and upsert one row per metric."""
    summary = materialize(
        summarize(compute_case_outcomes(scores, keep_unusable=True), MODEL_AND_SPLIT)
    )
    metrics = summary.unpivot(MODEL_AND_SPLIT, None, "metric_name", "metric_value")
    evaluation_table(scores.sparkSession, path).commit(
        metrics, deleted=isnull("metric_value")
    )
    return summary
