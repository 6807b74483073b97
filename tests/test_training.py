"""Tests for model training, checkpointing and persistence."""

import math
from collections import Counter
from dataclasses import replace
from functools import cache
from pathlib import Path
from statistics import fmean

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import desc, transform

from shelfmark.jobs.metric_tables import history_table
from shelfmark.jobs.train import heads_on_features, train_tracked
from shelfmark.model import training
from shelfmark.model.classifier import Classifier
from shelfmark.model.descent import Stage, compute_gradient_stats
from shelfmark.model.labels import LabelSet
from shelfmark.model.network import Network
from shelfmark.model.recipes import FEATURE_STAGES, NGRAM_STAGES, WORD_PIECE_STAGES
from shelfmark.model.runs import TrainingRun
from shelfmark.model.store import MANIFEST, load_model, save_model
from shelfmark.model.tokenizers import HashedNgrams
from shelfmark.model.training import Samples, fit
from shelfmark.plans import inputs, preparation_sql
from shelfmark.plans import training as queries
from shelfmark.sources.tables import read_table
from tests.brute_force import ReferenceCheckpoint, cross_entropy, get_targets
from tests.support import (
    assert_close,
    make_df,
    collect_sorted,
    run_sql,
    read_stored_rows,
)

SHORT_STAGES = [stage._replace(epochs=2) for stage in FEATURE_STAGES]
SPLITS = ("train", "validation")


@pytest.fixture(scope="module")
def result_of(spark, data_dir):
    """Return a function that runs a query on the sample tables and caches the result."""
    return cache(lambda query: query(spark, data_dir).toArrow())


@pytest.fixture(scope="module")
def feature_job(spark, odd_dir):
    features_df = read_table(spark, odd_dir, "encoder_features")
    return heads_on_features(features_df, inputs.saved_labels(spark, odd_dir))


@pytest.fixture(scope="module")
def texts(spark, odd_dir):
    return Samples.of_texts(inputs.load_samples(spark, odd_dir), ["sample_id"])


def compute_accuracy_gain_over_baseline(rows, depth):
    """Return validation accuracy minus that of predicting the most frequent training label.

    Each row is a (split, targets, predicted) tuple.
    """
    label_counts = Counter(
        tuple(targets[:depth]) for split, targets, _ in rows if split == "train"
    )
    majority_label = list(label_counts.most_common(1)[0][0])
    return fmean(
        (predicted[:depth] == targets[:depth]) - (majority_label == targets[:depth])
        for split, targets, predicted in rows
        if split == "validation"
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    level_sizes = (3, 2, 4, 1, 2)
    embeddings = rng.normal(size=(4, 5))
    network = Network(level_sizes, rng.normal(size=(5 + 12 + 1, 12)) / 3, embeddings)
    affine = network.affine()
    tokens = pa.array([[0], [1, 2], [3, 3, 0], [2], [0, 1, 2, 3], [1]])
    targets = rng.integers(0, level_sizes, size=(6, 5))

    def compute_loss():
        updated = network.with_affine(affine)
        log_probabilities = updated.log_probabilities(
            updated.logits(updated.features(tokens))
        )
        return -log_probabilities[updated.target_cells(targets)].sum()

    stats = compute_gradient_stats(
        network, tokens, targets, np.arange(6), Stage(1, 0.1, tune_encoder=True), ()
    )
    for params, gradients in [(affine, stats.slopes), (embeddings, stats.of_tokens)]:
        for index in np.ndindex(params.shape):
            base_loss = compute_loss()
            params[index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradients[index], abs=1e-5
            )
            params[index] -= 1e-7


@pytest.mark.parametrize("query", [queries.train_job, queries.fine_tune_encoder])
def test_text_models_outperform_baseline(data_dir, result_of, query):
    rows = collect_sorted(
        result_of(query).select(["sample_id", "split_name", "targets", "predicted"])
    )
    samples = sorted(
        read_stored_rows(data_dir, "labelled_samples"), key=lambda row: row["sample_id"]
    )
    assert [row[:3] for row in rows] == [
        (sample["sample_id"], sample["split_name"], get_targets(sample))
        for sample in samples
    ]
    assert compute_accuracy_gain_over_baseline([row[1:] for row in rows], 1) > 0.5
    assert compute_accuracy_gain_over_baseline([row[1:] for row in rows], 3) > 0.4
    prediction_by_text = {}
    for sample, row in zip(samples, rows):
        assert (
            prediction_by_text.setdefault((sample["ocr"] or "").lower(), row[3])
            == row[3]
        )


def test_fine_tuning_updates_embeddings_and_reduces_loss(data_dir, result_of):
    rows = result_of(queries.fine_tune_encoder).to_pylist()
    train_rows = [row for row in rows if row["split_name"] == "train"]
    text_by_id = {
        row["sample_id"]: row["ocr"]
        for row in read_stored_rows(data_dir, "labelled_samples")
    }
    checkpoint = ReferenceCheckpoint(data_dir)

    def compute_loss(logits_col):
        return fmean(
            sum(map(cross_entropy, row[logits_col], row["targets"]))
            for row in train_rows
        )

    for row in rows:
        assert np.allclose(
            row["frozen_vector"], checkpoint.vector(text_by_id[row["sample_id"]])
        )
    assert not any(
        np.allclose(row["frozen_vector"], row["tuned_vector"]) for row in train_rows
    )
    assert compute_loss("logits") < compute_loss("frozen_logits")


def test_tracked_run_logs_every_batch_and_reduces_loss(data_dir, result_of):
    logs = collect_sorted(result_of(queries.tracked_training_run))
    split_sizes = Counter(
        row["split_name"] for row in read_stored_rows(data_dir, "labelled_samples")
    )
    assert [row[:5] for row in logs] == [
        (
            epoch,
            split,
            batch_no,
            min(128, size - 128 * batch_no),
            0.01 if epoch < 5 else 0.0001,
        )
        for epoch in range(10)
        for split, size in sorted(split_sizes.items())
        for batch_no in range(math.ceil(size / 128))
    ]
    assert all((row[6] is None) == (row[1] == "train") and row[5] >= 0 for row in logs)
    first_loss, last_loss = (
        sum(r[3] * r[5] for r in logs if r[:2] == (epoch, "train")) for epoch in (0, 9)
    )
    assert last_loss < first_loss / 2


def test_history_table_from_batch_logs_matches_run_history(spark, odd_dir, tmp_path):
    tables = [
        read_table(spark, odd_dir, name)
        for name in ("labelled_samples", "saved_labels")
    ]
    settings = {
        "learning_rate": 0.02,
        "epochs": 1,
        "batch_size": 7,
        "measured_sets": SPLITS[1:],
    }
    run, logs_df = train_tracked(
        *tables, str(tmp_path), "a", f"{tmp_path}/all", run_id=5, **settings
    )

    assert {*collect_sorted(logs_df, "epoch_no", "learning_rate")} == {
        (0, 0.02),
        (1, 0.0002),
    }
    assert max(collect_sorted(logs_df, "batch_rows")) == (7,)
    assert len({*collect_sorted(logs_df, "log_id")}) == logs_df.count()
    metric_rows = collect_sorted(history_table(spark, f"{tmp_path}/all").read())
    assert {row[:3:2] for row in metric_rows} == {(5, "train"), (5, "validation")}
    assert_close(
        [row[4] for row in metric_rows if row[2] == "validation"],
        [
            value
            for entry in collect_sorted(run.history())
            for value in [*entry[7], entry[6]]
        ],
    )


def test_heads_learn_from_cached_features(spark, data_dir):
    rows = collect_sorted(queries.train_heads(spark, data_dir))
    for *_, logits, predicted in rows:
        assert [len(scores) for scores in logits] == [13, 11, 8, 7, 6]
        assert predicted == [scores.index(max(scores)) for scores in logits]
    eval_rows = [
        (split, targets, predicted) for _, split, targets, _, predicted in rows
    ]
    assert compute_accuracy_gain_over_baseline(eval_rows, 1) > 0.5
    assert compute_accuracy_gain_over_baseline(eval_rows, 3) > 0.5


def test_resumed_run_matches_uninterrupted_run(spark, any_dir):
    uninterrupted = collect_sorted(queries.train_staged(spark, any_dir))
    resumed = collect_sorted(queries.resume_training(spark, any_dir))
    assert [row[:3] for row in uninterrupted] == [
        (epoch, 1, 0.001) if epoch < 5 else (epoch, 2, 0.00001) for epoch in range(10)
    ]
    assert_close([row[:-1] for row in resumed], uninterrupted)
    assert [row[-1] for row in resumed] == [1] * 7 + [2] * 3

    train_count = uninterrupted[0][3]
    first_loss = uninterrupted[0][5]
    last_loss = uninterrupted[-1][5]
    if train_count:
        untrained_loss = math.log(
            math.prod(inputs.saved_labels(spark, any_dir).level_sizes)
        )
        assert last_loss < first_loss < untrained_loss
    else:
        assert uninterrupted[-1][3:] == (0, 0, None, None, None)


def test_each_checkpoint_reproduces_logged_metrics(spark, feature_job, tmp_path):
    run = TrainingRun(spark, str(tmp_path))
    final_model = run.train(*feature_job, SHORT_STAGES)
    validation_df = feature_job[1].rows.filter("split_name = 'validation'")

    for checkpoint_dir, entry in zip(
        run.checkpoints(), collect_sorted(run.history()), strict=True
    ):
        scored_df = load_model(spark, checkpoint_dir).score(validation_df, "features")
        rows = collect_sorted(scored_df, "targets", "logits", "predicted")
        loss = fmean(
            sum(map(cross_entropy, logits, targets)) for targets, logits, _ in rows
        )
        accuracy = [
            fmean(targets[:k] == preds[:k] for targets, _, preds in rows)
            for k in range(1, 6)
        ]
        assert_close([len(rows), loss, accuracy], [entry[4], entry[6], entry[7]])
        assert checkpoint_dir.endswith(f"{accuracy[2]:.3f}")
    epoch_accuracies = [entry[7][2] for entry in collect_sorted(run.history())]
    assert (
        run.best_checkpoint()
        == run.checkpoints()[epoch_accuracies.index(max(epoch_accuracies))]
    )
    assert (
        load_model(spark, run.final_path).network.heads == final_model.network.heads
    ).all()


def test_resume_retrains_epoch_with_incomplete_checkpoint(spark, feature_job, tmp_path):
    run = TrainingRun(spark, str(tmp_path))
    run.train(*feature_job, SHORT_STAGES, stop_after_epoch=2)
    # Write a truncated manifest to simulate a crash mid-write.
    Path(run.checkpoints()[-1], MANIFEST).write_text('{"width": 1')

    model = run.train(*feature_job, SHORT_STAGES)
    history = collect_sorted(run.history())
    assert [(entry[0], entry[-1]) for entry in history] == [
        (0, 1),
        (1, 1),
        (2, 2),
        (3, 2),
    ]
    assert np.allclose(
        model.network.heads, fit(*feature_job, SHORT_STAGES).network.heads
    )

    run.train(*feature_job, SHORT_STAGES)
    assert collect_sorted(run.history()) == history


def test_resume_rejects_changed_settings_or_samples(spark, feature_job, tmp_path):
    initial_model, samples = feature_job
    run = TrainingRun(spark, str(tmp_path))
    run.train(initial_model, samples, SHORT_STAGES, stop_after_epoch=0)
    with pytest.raises(ValueError, match="other seed"):
        run.train(initial_model, samples, SHORT_STAGES, seed=1)
    with pytest.raises(ValueError, match="other train_fingerprint"):
        run.train(
            initial_model,
            replace(samples, rows=samples.rows.filter("feature_id > 30")),
            SHORT_STAGES,
        )


def test_weights_depend_only_on_training_rows(spark, odd_dir, texts, monkeypatch):
    monkeypatch.setattr(training, "MAX_SHARD_ROWS", 100)
    initial_model = Classifier.on_ngrams(
        inputs.saved_labels(spark, odd_dir), HashedNgrams(buckets=512)
    )
    stages = [Stage(2, 0.01, tune_encoder=True)]
    texts = replace(texts, batch_size=16)
    reshuffled_df = (
        texts.rows.filter("split_name = 'train'").orderBy(desc("ocr")).repartition(5)
    )

    expected = fit(initial_model, texts, stages).network
    actual = fit(initial_model, replace(texts, rows=reshuffled_df), stages).network
    assert np.allclose(expected.heads, actual.heads) and np.allclose(
        expected.vectors, actual.vectors
    )


def test_recomputed_shards_produce_same_weights(spark, feature_job, monkeypatch):
    monkeypatch.setattr(training, "MAX_SHARD_ROWS", 10)
    initial_model, samples = feature_job
    with training.cached_shards(initial_model, samples, seed=1) as shards:
        cached = training.train_epoch(
            shards, initial_model.network, SHORT_STAGES[0], (1, 0)
        )
        shards.rows.unpersist(blocking=True)
        recomputed = training.train_epoch(
            shards, initial_model.network, SHORT_STAGES[0], (1, 0)
        )
    assert cached.heads.any() and np.allclose(
        cached.heads, recomputed.heads, rtol=1e-6, atol=0
    )


def test_fit_raises_on_non_finite_features(feature_job):
    initial_model, samples = feature_job
    nan_df = samples.rows.withColumn(
        "features", transform("features", lambda x: x * math.nan)
    )
    with pytest.raises(ArithmeticError, match="no longer finite"):
        fit(initial_model, replace(samples, rows=nan_df), SHORT_STAGES)


def test_shard_size_stays_bounded_as_data_grows():
    assert [
        training.shard_count(num_rows, cores=8) for num_rows in (0, 30_000, 100_000)
    ] == [2, 5, 8]
    assert 10**11 / training.shard_count(10**11, cores=8) <= training.MAX_SHARD_ROWS


@pytest.mark.parametrize("reads", ["features", "texts"])
def test_weights_are_independent_of_shard_count(feature_job, texts, monkeypatch, reads):
    initial_model, samples, stage = *feature_job, FEATURE_STAGES[0]
    if reads == "texts":
        initial_model = Classifier.on_ngrams(
            initial_model.labels, HashedNgrams(buckets=512)
        )
        samples, stage = texts, NGRAM_STAGES[0]

    def train_with_shards(num_shards):
        monkeypatch.setattr(training, "shard_count", lambda rows, cores: num_shards)
        return fit(
            initial_model, replace(samples, batch_size=2), [stage._replace(epochs=1)]
        ).network

    baseline, *sharded_networks = map(train_with_shards, [1, 8, 64])
    for network in sharded_networks:
        assert np.allclose(network.heads, baseline.heads, atol=1e-4)
        assert reads == "features" or np.allclose(
            network.vectors, baseline.vectors, atol=1e-3
        )


def test_accuracy_improves_smoothly_with_training_set_size(spark, large_dir):
    features_df = read_table(spark, large_dir, "encoder_features")
    initial_model, samples = heads_on_features(
        features_df, inputs.saved_labels(spark, large_dir)
    )
    train_df, validation_df = (
        samples.rows.filter(f"split_name = '{split}'") for split in SPLITS
    )
    validation_features, targets = map(
        np.array, zip(*collect_sorted(validation_df, "features", "targets"))
    )

    def train_and_evaluate(num_rows):
        subset = replace(samples, rows=train_df.orderBy("feature_id").limit(num_rows))
        network = fit(initial_model, subset, FEATURE_STAGES).network
        is_correct = network.predictions(network.logits(validation_features)) == targets
        return is_correct.cumprod(axis=1).mean(axis=0)[::2]

    accuracy_2047, accuracy_2048, accuracy_full = map(
        train_and_evaluate, [2_047, 2_048, 20_000]
    )
    assert np.abs(accuracy_2047 - accuracy_2048).max() < 0.01
    assert (accuracy_full > accuracy_2048 + 0.02).all() and (
        accuracy_full > [0.81, 0.65, 0.42]
    ).all()


def test_task_result_size_does_not_scale_with_buckets_times_classes():
    def measure_result_bytes(classes_per_level):
        classes = tuple(f"{class_id:02d}" for class_id in range(classes_per_level))
        labels = LabelSet((classes,) * 5, tuple(range(5 * classes_per_level)))
        tokens = pa.array(np.arange(2**15).reshape(-1, 32).tolist())
        targets = np.zeros((len(tokens), 5), int)
        row_keys = np.arange(len(tokens))
        network = Classifier.on_ngrams(labels).network
        stats = compute_gradient_stats(
            network, tokens, targets, row_keys, NGRAM_STAGES[0], ()
        )
        return sum(array.nbytes for array in stats)

    assert measure_result_bytes(100) < 1.05 * measure_result_bytes(9)


def test_encoder_is_frozen_until_second_stage(spark, odd_dir, texts):
    initial_model = load_model(spark, odd_dir)
    frozen, tuned = (
        fit(initial_model, texts, [stage._replace(epochs=1)])
        for stage in WORD_PIECE_STAGES
    )
    assert (frozen.network.vectors == initial_model.network.vectors).all()
    assert (tuned.network.vectors != initial_model.network.vectors).any()


def test_fit_rejects_class_ids_outside_vocabulary(spark, odd_dir):
    invalid_df = make_df(
        spark, "labelled_samples", [(1, "train", "PAN", 0, 3, 0, 0, 0)]
    )
    with pytest.raises(ValueError, match="class ids"):
        fit(
            load_model(spark, odd_dir),
            Samples.of_texts(invalid_df, ["sample_id"]),
            SHORT_STAGES,
        )


def test_model_roundtrip_preserves_predictions(spark, any_dir):
    rows = collect_sorted(queries.model_roundtrip(spark, any_dir))
    checkpoint = ReferenceCheckpoint(any_dir)
    targets_by_id = {
        row["sample_id"]: get_targets(row)
        for row in read_stored_rows(any_dir, "labelled_samples")
    }
    assert len(rows) == len(targets_by_id)
    for _, _, before, after, code, unchanged in rows:
        assert unchanged and before == after and code == checkpoint.code(after)
    if len(rows) > 2_000:
        assert (
            compute_accuracy_gain_over_baseline(
                [(row[1], targets_by_id[row[0]], row[3]) for row in rows], 1
            )
            > 0.3
        )


def test_save_and_load_preserve_imported_checkpoint(spark, odd_dir, tmp_path):
    model = load_model(spark, odd_dir)
    save_model(spark, model, str(tmp_path))
    loaded = load_model(spark, str(tmp_path))
    assert (loaded.labels, loaded.tokenizer) == (model.labels, model.tokenizer)
    assert (loaded.network.heads == model.network.heads).all()
    assert (loaded.network.vectors == model.network.vectors).all()


@pytest.mark.parametrize("change", ["class removed", "class moved up a level"])
def test_load_model_rejects_mismatched_vocabulary_and_heads(
    spark, odd_dir, tmp_path, change
):
    for name in ("word_pieces", "head_weights"):
        pq.write_table(
            pq.read_table(f"{odd_dir}/{name}.parquet"), tmp_path / f"{name}.parquet"
        )
    labels = inputs.saved_labels(spark, odd_dir)
    level1, level2, *deeper_levels = labels.classes
    if change == "class removed":
        labels = LabelSet((level1[1:], level2, *deeper_levels), labels.label_ids[1:])
    else:
        labels = LabelSet(
            ((*level1, "XX"), level2[1:], *deeper_levels), labels.label_ids
        )
    pq.write_table(labels.to_arrow(), tmp_path / "saved_labels.parquet")
    with pytest.raises(ValueError, match="heads do not fit the vocabulary"):
        load_model(spark, str(tmp_path))


def test_refit_assigns_category_code_to_every_text(spark, any_dir):
    text_counts = Counter(
        row["ocr_value_verified"] for row in read_stored_rows(any_dir, "sub_ocrs")
    )
    augmented_rows = collect_sorted(run_sql(preparation_sql.AUGMENTED_RECORDS, any_dir))
    train_pairs = {(text, category[:2]) for text, category, *_ in augmented_rows}
    train_texts = {text for text, _ in train_pairs}
    classes = {
        row[:2]
        for row in collect_sorted(run_sql(preparation_sql.LABEL_VOCABULARY, any_dir))
    }
    rows = collect_sorted(queries.refit_and_classify(spark, any_dir))

    expected = [
        (text, count, text not in train_texts)
        for text, count in text_counts.items()
        if text
    ]
    assert [row[:3] for row in rows] == sorted(expected)
    for *_, code in rows:
        assert {
            (i // 2 + 1, code[i : i + 2]) for i in range(0, len(code), 2)
        } <= classes
    label_matches = [
        (text, code[:2]) in train_pairs for text, _, is_new, code in rows if not is_new
    ]
    assert sum(label_matches) >= 0.8 * len(label_matches)
