"""Plans for inference and evaluation using the model checkpoint in the data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfmark.conventions import UNSEEN
from shelfmark.jobs import evaluate
from shelfmark.model.store import load_model
from shelfmark.plans import inputs
from shelfmark.workspace import scratch_folder


def score_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logits and predicted class at each level for every text."""
    texts_df = inputs.load_samples(spark, data_dir).select("sample_id", "ocr")
    return load_model(spark, data_dir).score(texts_df).drop("ocr")


def evaluate_checkpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute loss, accuracy and exact-match score per split and depth."""
    return evaluate.evaluate_sets(
        load_model(spark, data_dir), inputs.load_samples(spark, data_dir)
    )


def evaluation_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each unseen-category sample's top-level prediction and its batch accuracies."""
    unseen_df = _unseen(spark, data_dir)
    return evaluate.batch_results(load_model(spark, data_dir), unseen_df, "sample_id")


def evaluation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report top-level accuracy per true class on the unseen-category split."""
    unseen_df = _unseen(spark, data_dir)
    rows_path = scratch_folder(spark, "evaluation-rows")
    return evaluate.class_report(
        load_model(spark, data_dir), unseen_df, "sample_id", rows_path
    )


def recheck_machine_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare model predictions with the unreviewed machine labels excluded from the extract."""
    sources = inputs.load_label_sources(spark, data_dir)
    return evaluate.recheck_machine_labels(load_model(spark, data_dir), *sources)


def misreading_robustness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often a known OCR variant and its verified text get the same prediction."""
    variants_df = inputs.load_variants(spark, data_dir)
    return evaluate.misreading_robustness(load_model(spark, data_dir), variants_df)


def _unseen(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.load_samples(spark, data_dir).filter(col("split_name") == UNSEEN)
