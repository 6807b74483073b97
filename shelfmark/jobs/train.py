"""Train the text classifier."""

from collections.abc import Sequence
from dataclasses import replace
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, lit, size

from shelfmark.bounded import compute_once
from shelfmark.conventions import BATCH_SIZE, SEED, TRAIN, UNSEEN, VALIDATION
from shelfmark.functions.text import is_non_empty
from shelfmark.jobs.metric_tables import record_history
from shelfmark.model.classifier import Classifier
from shelfmark.model.labels import LabelSet
from shelfmark.model.recipes import NGRAM_STAGES, WORD_PIECE_STAGES, override_stages
from shelfmark.model.runs import TrainingRun
from shelfmark.model.step_logs import StepLogConfig
from shelfmark.model.store import save_model
from shelfmark.model.tokenizers import HashedNgrams
from shelfmark.model.training import Samples, fit
from shelfmark.operators.batches import assign_batches
from shelfmark.operators.cleaning import trusted_records
from shelfmark.operators.features import assemble_features
from shelfmark.operators.variants import (
    augment_with_misreadings,
    clean_variants,
    distinct_spellings,
    require_misreadings,
    build_variant_extract,
)
from shelfmark.operators.vocabulary import (
    build_vocabulary,
    category_counts,
    encode_by_category,
)
from shelfmark.sources.tables import write_table
from shelfmark.workspace import (
    materialize,
    materialize_observed,
    run_concurrently,
    scratch_scope,
)

# Columns that uniquely identify a row within a prepared split.
TRAINING_ROW_KEY = ["ocr", "category"]


def train_text_model(
    samples: Samples,
    vocabulary: DataFrame,
    artifact_dir: str,
    experiment: str,
    *,
    word_pieces: DataFrame | None = None,
    ngrams: HashedNgrams = HashedNgrams(),
    learning_rate: float | None = None,
    epochs: int | None = None,
    updates: int | None = None,
    batch_size: int | None = None,
    seed: int = SEED,
    step_logs: StepLogConfig | None = None,
) -> tuple[Classifier, TrainingRun]:
    """Train in two stages, writing a checkpoint and a history record per epoch.

    The model is trained from scratch on hashed n-grams or, given ``word_pieces``, fine-tunes that
    pretrained encoder. ``learning_rate`` and ``updates`` per epoch (both for the first stage),
    ``epochs`` per stage and ``batch_size`` override the default recipe. Rerunning an interrupted
    experiment resumes it.
    """
    labels = LabelSet.from_table(vocabulary)
    if word_pieces is None:
        initial_model = Classifier.on_ngrams(labels, ngrams)
        stages = NGRAM_STAGES
    else:
        initial_model = Classifier.on_word_pieces(labels, word_pieces)
        stages = WORD_PIECE_STAGES
    stages = override_stages(stages, learning_rate, epochs, updates)
    samples = replace(samples, batch_size=batch_size) if batch_size else samples
    run = TrainingRun(vocabulary.sparkSession, f"{artifact_dir}/{experiment}")
    return (
        run.train(initial_model, samples, stages, seed=seed, step_logs=step_logs),
        run,
    )


@scratch_scope()
def train_tracked(
    samples: DataFrame,
    vocabulary: DataFrame,
    artifact_dir: str,
    experiment: str,
    history_path: str,
    *,
    run_id: int = 0,
    measured_sets: Sequence[str] = (VALIDATION, UNSEEN),
    batch_size: int = BATCH_SIZE,
    **settings: Any,
) -> tuple[TrainingRun, DataFrame]:
    """Run ``train_text_model`` with the given ``settings``, logging every batch.

    Batches are assigned in ``sample_id`` order. Each training batch logs its loss before its weight
    update; batches in ``measured_sets`` are logged after each epoch. Per-epoch metrics for all
    splits are upserted into the history table under ``run_id``. Returns the run and its stored logs.
    """
    batched = materialize(
        assign_batches(samples, "sample_id", ["split_name"], batch_size)
    )
    text_samples = Samples.of_texts(batched, ["sample_id"], batch_size)
    log_dir = f"{artifact_dir}/{experiment}/logs"
    logs = StepLogConfig(samples.sparkSession, log_dir, run_id, measured_sets)
    _, run = train_text_model(
        text_samples, vocabulary, artifact_dir, experiment, step_logs=logs, **settings
    )
    record_history(logs.read(), history_path)
    return run, logs.read()


def heads_on_features(
    features: DataFrame, labels: LabelSet
) -> tuple[Classifier, Samples]:
    """Build untrained classification heads and training samples from cached encoder features."""
    assembled, observed = materialize_observed(
        assemble_features(features), width=F.max(size("features"))
    )
    samples = Samples(assembled, "features", ["feature_id"])
    return Classifier.on_features(labels, observed["width"] or 0), samples


def all_training_rows(
    sightings: DataFrame, reviews: DataFrame, mappings: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return all trusted labels and their misreadings (encoded, unsplit) and the vocabulary."""
    records, variants = run_concurrently(
        sightings.sparkSession,
        lambda: materialize(trusted_records(sightings, reviews)),
        lambda: materialize(
            distinct_spellings(clean_variants(build_variant_extract(mappings)))
        ),
    )

    def build_label_tables() -> tuple[DataFrame, DataFrame]:
        counts = compute_once(category_counts(records))
        return counts, compute_once(build_vocabulary(counts))

    rows, (categories, vocabulary) = run_concurrently(
        sightings.sparkSession,
        lambda: augment_with_misreadings(records, variants),
        build_label_tables,
    )
    return encode_by_category(rows, categories, vocabulary), vocabulary


@scratch_scope()
def refit_and_classify(
    sightings: DataFrame,
    reviews: DataFrame,
    mappings: DataFrame,
    model_dir: str,
    predictions_path: str,
    *,
    seed: int = SEED,
    check_misreadings: bool = True,
) -> DataFrame:
    """Train on the full dataset, save the model, and write a predicted code per receipt text.

    Each distinct text is classified once. ``is_new`` flags texts absent from the training data.
    With ``check_misreadings``, the job fails if the training data contains no misreadings.
    """
    train_df, vocabulary = all_training_rows(sightings, reviews, mappings)
    train_df = materialize(train_df)
    if check_misreadings:
        require_misreadings(train_df)
    samples = Samples.of_texts(
        train_df.withColumn("split_name", lit(TRAIN)), TRAINING_ROW_KEY
    )
    initial_model = Classifier.on_ngrams(LabelSet.from_table(vocabulary))
    model = fit(initial_model, samples, NGRAM_STAGES, seed)
    save_model(sightings.sparkSession, model, model_dir)

    text_column = "ocr_value_verified"
    receipt_texts = sightings.filter(is_non_empty(col(text_column))).select(
        text_column, lit(False).alias("trained")
    )
    texts = (
        receipt_texts.union(train_df.select("ocr", lit(True)))
        .groupBy(text_column)
        .agg(
            count_if(~col("trained")).alias("row_count"),
            (~bool_or("trained")).alias("is_new"),
        )
        .filter(col("row_count") > 0)
    )
    return write_table(
        model.classify(texts, text_column).drop("predicted"), predictions_path
    )
