"""Plans that train and save models and resume training runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfmark.jobs import train
from shelfmark.jobs.export import register_source_tables
from shelfmark.jobs.refresh import ModelRefresh
from shelfmark.model import recipes
from shelfmark.model.classifier import Classifier
from shelfmark.model.runs import TrainingRun
from shelfmark.model.store import load_model, save_model
from shelfmark.model.training import Samples, fit
from shelfmark.plans import inputs
from shelfmark.sources.tables import read_table
from shelfmark.workspace import scratch_folder


def train_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the text classifier in two stages and return its final prediction for each sample."""
    samples_df, model, _ = _train_on_texts(spark, data_dir, word_pieces=None)
    predicted = model.predict(col("ocr")).alias("predicted")
    return samples_df.select("sample_id", "split_name", "targets", predicted)


def tracked_training_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the text classifier and return the per-batch metrics logged for every split."""
    folder = scratch_folder(spark, "models")
    samples_df = inputs.load_samples(spark, data_dir)
    vocabulary_df = read_table(spark, data_dir, "saved_labels")
    _, logs_df = train.train_tracked(
        samples_df, vocabulary_df, folder, "tracked", f"{folder}/history"
    )
    batch_columns = ["epoch_no", "split_name", "batch_no", "batch_rows"]
    return logs_df.select(*batch_columns, "learning_rate", "loss", "right_rows")


def fine_tune_encoder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train heads on the frozen word-piece encoder, then fine-tune both at 1% of the learning rate.

    Returns each sample's embedding and logits after the frozen stage and after fine-tuning.
    """
    word_pieces = read_table(spark, data_dir, "word_pieces")
    samples_df, tuned_model, run = _train_on_texts(spark, data_dir, word_pieces)
    frozen_model = load_model(spark, run.checkpoints()[recipes.EPOCHS_PER_STAGE - 1])
    text = col("ocr")
    frozen_scores_df = frozen_model.score(samples_df).select(
        "sample_id",
        "split_name",
        "targets",
        text,
        frozen_model.features(text).alias("frozen_vector"),
        col("logits").alias("frozen_logits"),
        tuned_model.features(text).alias("tuned_vector"),
    )
    return tuned_model.score(frozen_scores_df).drop("ocr")


def model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a text classifier and compare its predictions before and after a save/load round trip."""
    samples = _texts(spark, data_dir)
    folder = scratch_folder(spark, "model")
    initial_model = Classifier.on_ngrams(inputs.saved_labels(spark, data_dir))
    fitted_model = fit(initial_model, samples, recipes.NGRAM_STAGES)
    save_model(spark, fitted_model, folder)
    loaded_model = load_model(spark, folder)

    before = col("predicted_before")
    after = col("predicted_after")
    return samples.rows.select(
        "sample_id",
        "split_name",
        fitted_model.predict(col("ocr")).alias("predicted_before"),
        loaded_model.predict(col("ocr")).alias("predicted_after"),
    ).withColumns(
        {
            "predicted_code": loaded_model.labels.decode(after),
            "unchanged": before == after,
        }
    )


def refit_and_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on all trusted labels and their OCR variants, then classify every receipt text."""
    folder = scratch_folder(spark, "refit")
    sources = (
        *inputs.load_label_sources(spark, data_dir),
        inputs.load_mappings(spark, data_dir),
    )
    output_paths = (f"{folder}/model", f"{folder}/predictions")
    return train.refit_and_classify(*sources, *output_paths, check_misreadings=False)


def full_model_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export, prepare, train and evaluate, returning accuracy and baseline per split and depth."""
    register_source_tables(spark, data_dir)
    refresh = ModelRefresh(
        spark, scratch_folder(spark, "refresh"), check_misreadings=False
    )
    refresh.run()
    return refresh.evaluation()


def train_heads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the chained heads on cached encoder features and score every sample."""
    initial_model, samples = _heads_on_features(spark, data_dir)
    model = fit(initial_model, samples, recipes.CLOSE_FIT_STAGES)
    return model.score(samples.rows, samples.source).drop(samples.source)


def train_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the heads in two stages with noise and dropout, and return the training history."""
    run = TrainingRun(spark, scratch_folder(spark, "run"))
    run.train(*_heads_on_features(spark, data_dir), recipes.FEATURE_STAGES)
    return run.history().drop("attempt_no")


def resume_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a staged run after epoch 6, resume from its checkpoint and return the history."""
    folder = scratch_folder(spark, "run")
    train_args = (*_heads_on_features(spark, data_dir), recipes.FEATURE_STAGES)
    TrainingRun(spark, folder).train(*train_args, stop_after_epoch=6)
    resumed_run = TrainingRun(spark, folder)
    resumed_run.train(*train_args)
    return resumed_run.history()


def _texts(spark: SparkSession, data_dir: str) -> Samples:
    return Samples.of_texts(inputs.load_samples(spark, data_dir), ["sample_id"])


def _train_on_texts(
    spark: SparkSession, data_dir: str, word_pieces: DataFrame | None
) -> tuple[DataFrame, Classifier, TrainingRun]:
    samples = _texts(spark, data_dir)
    vocabulary_df = read_table(spark, data_dir, "saved_labels")
    model, run = train.train_text_model(
        samples,
        vocabulary_df,
        scratch_folder(spark, "models"),
        "texts",
        word_pieces=word_pieces,
    )
    return samples.rows, model, run


def _heads_on_features(
    spark: SparkSession, data_dir: str
) -> tuple[Classifier, Samples]:
    features_df = read_table(spark, data_dir, "encoder_features")
    return train.heads_on_features(features_df, inputs.saved_labels(spark, data_dir))
