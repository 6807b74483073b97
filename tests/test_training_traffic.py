"""Tests for how much data multi-shard training collects to the driver."""

from dataclasses import replace

import pytest

from shelfmark.conventions import DEPTH, LEVEL_COLUMNS
from shelfmark.model import training
from shelfmark.model.classifier import Classifier
from shelfmark.model.labels import LabelSet
from shelfmark.model.recipes import NGRAM_STAGES
from shelfmark.model.training import Samples, fit
from shelfmark.plans import inputs
from shelfmark.plans import training as queries


@pytest.fixture
def sets_collected(spark, monkeypatch):
    """Force four shards and record how many gradient aggregates each update collects."""
    df_class, counts = type(spark.range(0)), []

    def to_arrow_spy(df, to_arrow=df_class.toArrow):
        table = to_arrow(df)
        if "sums" in table.column_names:
            counts.append(len(table))
        return table

    monkeypatch.setattr(training, "shard_count", lambda rows, cores: 4)
    monkeypatch.setattr(df_class, "toArrow", to_arrow_spy)
    return counts


@pytest.fixture(scope="module")
def texts(spark, data_dir):
    return Samples.of_texts(inputs.load_samples(spark, data_dir), ["sample_id"])


def test_fit_collects_one_aggregate_per_update_and_matches_driver_aggregation(
    spark, data_dir, texts, sets_collected, monkeypatch
):
    initial_model = Classifier.on_ngrams(inputs.saved_labels(spark, data_dir))
    fit_args = (
        initial_model,
        replace(texts, batch_size=16),
        [NGRAM_STAGES[0]._replace(epochs=1)],
    )
    executor_aggregated = fit(*fit_args).network
    assert sets_collected == [1, 1, 1]

    monkeypatch.setattr(training, "_COLLECTED_BYTES", 2**30)
    driver_aggregated = fit(*fit_args).network
    assert sets_collected[3:] == [4, 4, 4]
    assert (executor_aggregated.heads == driver_aggregated.heads).all()
    assert (executor_aggregated.vectors == driver_aggregated.vectors).all()


def test_fit_collects_one_aggregate_when_shards_exceed_fan_in(
    spark, sets_collected, monkeypatch
):
    monkeypatch.setattr(
        training, "shard_count", lambda rows, cores: 4 * training.FAN_IN
    )
    level_exprs = [f"int(id % 2) AS {level}" for level in LEVEL_COLUMNS]
    df = spark.range(2_000).selectExpr(
        "id", "'train' AS split_name", "hex(id) AS ocr", *level_exprs
    )
    initial_model = Classifier.on_ngrams(
        LabelSet((("01", "UNKNOWN"),) * DEPTH, tuple(range(2 * DEPTH)))
    )
    stage = NGRAM_STAGES[0]._replace(epochs=1, updates=1)
    fit(initial_model, Samples.of_texts(df, ["id"], batch_size=4), [stage])
    assert sets_collected == [1]
