"""Incrementally update labels and OCR variants from streams of sightings and mappings.

Each job is a streaming aggregation, which Spark partially aggregates before the shuffle, so a hot
key reaches the state store as one row per task. No job has a watermark: late rows always count.
Each takes a ``folder`` for its table and checkpoint, and a trigger ``interval`` (see
``start_upsert_stream``).
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    current_timestamp,
    lit,
    pmod,
    struct,
    xxhash64,
)

from shelfmark.bounded import broadcast_if_small, broadcast_stored_if_small, measure
from shelfmark.conventions import UNKNOWN
from shelfmark.functions.codes import class_at, is_valid_code
from shelfmark.functions.levels import explode_levels
from shelfmark.functions.text import is_non_empty
from shelfmark.model.classifier import Classifier
from shelfmark.operators import trusted
from shelfmark.operators.joins import semi_join
from shelfmark.operators.variants import (
    filter_complete_variants,
    is_self_mapping,
    build_variant_extract,
)
from shelfmark.operators.vocabulary import CLASS_KEY
from shelfmark.sources import schemas
from shelfmark.sources.keyed_table import KeyedTable
from shelfmark.streaming.sinks import StreamingTable, start_upsert_stream, upsert
from shelfmark.workspace import materialize, scratch_scope

_VARIANTS_SCHEMA = "ocr_value_id bigint, fuzzy_ocr string, verified_ocr string"
_MACHINE_LABELS_SCHEMA = (
    "mapping_group_id bigint, verified_ocr_value_id bigint, ocr_value_verified string, "
    "predicted array<int>, predicted_code string"
)
_NEW_SEGMENTS_SCHEMA = (
    "level_no int, cat string, row_count bigint, first_seen timestamp, last_seen timestamp, "
    "least_code string"
)


def maintain_trusted_labels(
    sightings: DataFrame, reviews: DataFrame, folder: str, interval: str | None = None
) -> StreamingTable:
    """Maintain the verified extract from a stream of sightings and a complete, static review log.

    Open reviews are counted once and bucketed, so a micro-batch reads only its own texts' buckets.
    """
    spark = sightings.sparkSession
    table = KeyedTable(
        spark, f"{folder}/table", schemas.VERIFIED_EXTRACT, trusted.LABEL_KEY
    )
    counts = measure(trusted.count_open_reviews(reviews))
    text_hash = xxhash64(*[col(name).cast("bigint") for name in trusted.TEXT_KEY])
    bucket = pmod(text_hash, lit(1 + counts.size // table.bucket_bytes))
    bucketed_df = counts.table.withColumn("_bucket", bucket).hint(
        "rebalance", "_bucket"
    )
    open_counts = materialize(bucketed_df, partition_by="_bucket")

    @scratch_scope()
    def merge_batch(totals: DataFrame, batch_id: int) -> None:
        # Adaptive query execution is off in the stream's session, so move to the outer one first.
        changed_df = materialize(totals, spark)
        (bucket_ids,) = changed_df.agg(collect_set(bucket)).first()
        pruned_df = open_counts.filter(col("_bucket").isin(bucket_ids)).drop("_bucket")
        matched_df = semi_join(
            pruned_df, broadcast_stored_if_small(changed_df.select(*trusted.TEXT_KEY))
        )
        labels = trusted.with_open_reviews(changed_df, matched_df).filter(
            ~trusted.is_pending_review()
        )
        table.commit(labels.withColumns(trusted.extract_columns()), version=batch_id)

    return start_upsert_stream(
        table, trusted.aggregate_receipts(sightings), interval, merge_batch
    )


def maintain_clean_variants(
    mappings: DataFrame, folder: str, interval: str | None = None
) -> StreamingTable:
    """Maintain the valid OCR variants from a stream of mappings that may arrive out of order.

    The state keeps each id's first complete row even if it is a self-mapping, so that a later row
    cannot reinsert a deleted id.
    """
    table = KeyedTable(
        mappings.sparkSession, f"{folder}/table", _VARIANTS_SCHEMA, ["ocr_value_id"]
    )
    first_rows = (
        filter_complete_variants(build_variant_extract(mappings))
        .groupBy("ocr_value_id")
        .agg(F.min(struct("row_id", "fuzzy_ocr", "verified_ocr")).alias("first"))
        .select("ocr_value_id", "first.*")
    )
    merge_batch = partial(upsert, table, deleted=is_self_mapping())
    return start_upsert_stream(table, first_rows, interval, merge_batch)


def classify_new_texts(
    sightings: DataFrame, model: Classifier, folder: str, interval: str | None = None
) -> StreamingTable:
    """Predict a label for each new (group, id, text) that arrives without a category."""
    text_column = "ocr_value_verified"
    key = [*trusted.TEXT_KEY, text_column]
    table = KeyedTable(
        sightings.sparkSession, f"{folder}/table", _MACHINE_LABELS_SCHEMA, key
    )

    # In a stream, current_timestamp() is fixed per micro-batch, so it identifies new texts.
    # dropDuplicates would too, but only after shuffling all duplicates of a text to one task.
    unlabelled_df = (
        sightings.filter(col("category_code").isNull() & is_non_empty(col(text_column)))
        .withColumn("delivered", current_timestamp())
        .groupBy(*key)
        .agg((F.min("delivered") == F.max("delivered")).alias("is_new"))
    )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        upsert(table, model.classify(batch_df.filter("is_new"), text_column), batch_id)

    return start_upsert_stream(table, unlabelled_df, interval, merge_batch)


def watch_new_segments(
    sightings: DataFrame,
    vocabulary: DataFrame,
    folder: str,
    interval: str | None = None,
) -> StreamingTable:
    """Track out-of-vocabulary segments of incoming codes, which signal a need to retrain."""
    table = KeyedTable(
        sightings.sparkSession, f"{folder}/table", _NEW_SEGMENTS_SCHEMA, CLASS_KEY
    )
    code = col("category_code")
    classes = explode_levels("level_no", lambda level: {"cat": class_at(code, level)})
    segments = (
        sightings.filter(is_valid_code(code))
        .select(classes, code, "seen_at")
        .filter(col("cat") != UNKNOWN)
        .groupBy(*CLASS_KEY)
        .agg(
            count("*").alias("row_count"),
            F.min("seen_at").alias("first_seen"),
            F.max("seen_at").alias("last_seen"),
            F.min(code).alias("least_code"),
        )
    )
    known_classes = broadcast_if_small(vocabulary.select(*CLASS_KEY))

    # Join after aggregating to avoid skew: even a frequent segment is a single row by then.
    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        upsert(table, batch_df.join(known_classes, CLASS_KEY, "left_anti"), batch_id)

    return start_upsert_stream(table, segments, interval, merge_batch)
