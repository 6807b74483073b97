"""Aggregate per-batch training logs into per-epoch metrics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    inline,
    lit,
    max_by,
    struct,
    when,
)

from shelfmark.conventions import LEVELS, VALIDATION
from shelfmark.operators.ranking import first_per_key

# Checkpoints are compared by their validation accuracy at this depth.
MONITORED_DEPTH = 3

EPOCH_KEY = ["run_id", "epoch_no", "split_name"]
BATCH_KEY = [*EPOCH_KEY, "batch_no"]
# Ordering columns used to select the latest log entry for a batch.
LOG_ORDER = ["logged_at", "log_id"]


def deduplicate_logs(logs: DataFrame) -> DataFrame:
    """Keep the latest log entry per batch, since logs can be resent and restarts rerun batches."""
    return first_per_key(logs, BATCH_KEY, [desc(name) for name in LOG_ORDER])


def aggregate_epoch_metrics(batches: DataFrame) -> DataFrame:
    """Compute the loss and five accuracies per run, epoch and split, weighted by batch size.

    Returns one row per metric. ``row_count`` covers only the batches that logged the metric and is
    null if none did (see ``is_empty_metric``).
    """
    batch_size = col("batch_rows")
    loss = col("loss")
    correct = col("right_rows")

    def build_metric(name: str, logged_value: Column, batch_total: Column) -> Column:
        row_count = F.sum(when(logged_value.isNotNull(), batch_size))
        return struct(
            lit(name).alias("metric_name"),
            (F.sum(batch_total) / row_count).alias("metric_value"),
            row_count.alias("row_count"),
        )

    metrics = array(
        build_metric("loss", loss, loss * batch_size),
        *[
            build_metric(f"accuracy_level_{depth}", correct, correct[depth - 1])
            for depth in LEVELS
        ],
    )
    epochs = batches.groupBy(*EPOCH_KEY).agg(metrics.alias("points"))
    return epochs.select(*EPOCH_KEY, inline("points"))


def is_empty_metric() -> Column:
    """Return true for rows of ``aggregate_epoch_metrics`` whose metric no batch logged."""
    return col("row_count").isNull()


def metric_history(logs: DataFrame) -> DataFrame:
    """Return one row per run, epoch, split and logged metric."""
    return aggregate_epoch_metrics(deduplicate_logs(logs)).filter(~is_empty_metric())


def select_best_checkpoints(
    history: DataFrame, depth: int = MONITORED_DEPTH
) -> DataFrame:
    """Return each run's best epoch by validation accuracy (earliest on ties) and its last epoch."""
    epoch = col("epoch_no")
    value = col("metric_value")
    return (
        history.filter(col("split_name") == VALIDATION)
        .filter(col("metric_name") == f"accuracy_level_{depth}")
        .groupBy("run_id")
        .agg(
            count("*").alias("checkpoint_count"),
            max_by(epoch, struct(value, -epoch)).alias("best_epoch"),
            F.max(value).alias("best_accuracy"),
            F.max(epoch).alias("last_epoch"),
            max_by(value, epoch).alias("last_accuracy"),
        )
    )
