"""Plans that replay a table through a streaming job and return the job's final output."""

from pyspark.sql import DataFrame, SparkSession

from shelfmark.model.store import load_model
from shelfmark.sources.tables import read_table
from shelfmark.streaming import labels, metrics
from shelfmark.streaming.arrivals import replay_table
from shelfmark.workspace import scratch_folder


def stream_trusted_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update trusted labels and their receipt totals from streamed OCR records."""
    ocr_stream = replay_table(spark, data_dir, "sub_ocrs")
    reviews_df = read_table(spark, data_dir, "classified_ocrs")
    return labels.maintain_trusted_labels(
        ocr_stream, reviews_df, _folder(spark)
    ).when_finished()


def stream_clean_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the valid OCR variants from mappings that may arrive out of order."""
    mapping_stream = replay_table(spark, data_dir, "fuzzy_mappings")
    return labels.maintain_clean_variants(
        mapping_stream, _folder(spark)
    ).when_finished()


def stream_classify_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify incoming unlabelled texts with the saved model checkpoint."""
    ocr_stream = replay_table(spark, data_dir, "sub_ocrs")
    model = load_model(spark, data_dir)
    return labels.classify_new_texts(ocr_stream, model, _folder(spark)).when_finished()


def stream_new_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect code segments in incoming labels that are missing from the saved vocabulary."""
    ocr_stream = replay_table(spark, data_dir, "sub_ocrs")
    vocabulary_df = read_table(spark, data_dir, "saved_labels")
    return labels.watch_new_segments(
        ocr_stream, vocabulary_df, _folder(spark)
    ).when_finished()


def stream_accuracy_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each model's daily accuracy from a stream of scored samples."""
    score_stream = replay_table(spark, data_dir, "eval_scores")
    return metrics.track_daily_accuracy(score_stream, _folder(spark)).when_finished()


def stream_metric_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update per-epoch losses and accuracies from batch logs that may arrive out of order."""
    log_stream = replay_table(spark, data_dir, "training_logs")
    return metrics.maintain_metric_history(log_stream, _folder(spark)).when_finished()


def _folder(spark: SparkSession) -> str:
    return scratch_folder(spark, "stream")
