"""Incrementally update accuracy and training history from streams of scores and logs.

Each job takes a ``folder`` for its table and checkpoint, and a trigger ``interval`` (see
``start_upsert_stream``). Neither has a watermark: late rows always count.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import date_from_unix_date, floor, struct, unix_micros

from shelfmark.jobs.metric_tables import batch_table, history_table
from shelfmark.operators.history import (
    BATCH_KEY,
    EPOCH_KEY,
    LOG_ORDER,
    aggregate_epoch_metrics,
    is_empty_metric,
)
from shelfmark.operators.metrics import accuracy_profile
from shelfmark.operators.outcomes import (
    CASE_KEY,
    MODEL_AND_SPLIT,
    compute_outcomes,
    filter_valid_scores,
)
from shelfmark.sources.keyed_table import KeyedTable
from shelfmark.streaming.sinks import StreamingTable, start_upsert_stream, upsert
from shelfmark.workspace import materialize, scratch_scope

_DAILY_ACCURACY_SCHEMA = (
    "model_name string, split_name string, scored_day date, row_count bigint, "
    "accuracy array<double>"
)
_MICROSECONDS_PER_DAY = 24 * 60 * 60 * 10**6


def track_daily_accuracy(
    scores: DataFrame, folder: str, interval: str | None = None
) -> StreamingTable:
    """Track accuracy by depth per model, split and UTC day, dropping duplicates however late."""
    key = [*MODEL_AND_SPLIT, "scored_day"]
    table = KeyedTable(
        scores.sparkSession, f"{folder}/table", _DAILY_ACCURACY_SCHEMA, key
    )

    unix_day = floor(unix_micros("scored_at") / _MICROSECONDS_PER_DAY).cast("int")
    outcomes = compute_outcomes(filter_valid_scores(scores)).select(
        *CASE_KEY, date_from_unix_date(unix_day).alias("scored_day"), "right_depth"
    )
    daily_accuracy = accuracy_profile(
        _deduplicate_arrow_batches(outcomes).dropDuplicates(CASE_KEY), key
    )
    return start_upsert_stream(table, daily_accuracy, interval)


def maintain_metric_history(
    logs: DataFrame, folder: str, interval: str | None = None
) -> StreamingTable:
    """Maintain per-epoch metrics from a log stream, using the latest log of each training batch.

    A NaN cannot be retracted from a running sum. The latest logs are therefore stored in a
    separate table, from which the epochs affected by a micro-batch are recomputed.
    """
    spark = logs.sparkSession
    history = history_table(spark, f"{folder}/table")
    batch_logs = batch_table(spark, f"{folder}/batches")
    latest_log = F.max(struct(*LOG_ORDER, "batch_rows", "loss", "right_rows")).alias(
        "log"
    )
    latest_logs = logs.groupBy(*BATCH_KEY).agg(latest_log).select(*BATCH_KEY, "log.*")

    @scratch_scope()
    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        upsert(batch_logs, batch_df, batch_id)
        # Materialize the keys, as they are read several times: size check, bucket pruning and join.
        epochs = materialize(batch_logs.changes(batch_id).select(*EPOCH_KEY).distinct())
        epoch_metrics = aggregate_epoch_metrics(
            batch_logs.read(batch_id, matching=epochs)
        )
        history.commit(epoch_metrics, deleted=is_empty_metric(), version=batch_id)

    return start_upsert_stream(history, latest_logs, interval, merge_batch)


def _deduplicate_arrow_batches(df: DataFrame) -> DataFrame:
    """Drop exact duplicates within each Arrow batch.

    On a stream, ``dropDuplicates`` does no partial aggregation and would shuffle all duplicates of
    a row to one task.
    """

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.Table.from_batches([batch]).group_by(
                batch.schema.names, use_threads=False
            )
            yield from groups.aggregate([]).to_batches()

    return df.mapInArrow(deduplicate, df.schema.toNullable())
