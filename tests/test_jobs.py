"""Tests for batch job outputs, reports and validation. Products and OCR variants are synthetic."""

from pathlib import Path

import pytest

from shelfmark.jobs import encode, metric_tables
from shelfmark.jobs.dataset import build_dataset
from shelfmark.jobs.evaluate import accuracy_against_baseline
from shelfmark.jobs.label_store import TrustedLabelStore
from shelfmark.jobs.model_inputs import read_model_inputs, write_model_inputs
from shelfmark.jobs.taxonomy import flatten_taxonomy
from shelfmark.model.store import load_model
from shelfmark.operators.trusted import trusted_labels
from shelfmark.operators.variants import NoMisreadingsError
from shelfmark.plans import inputs
from shelfmark.sources import keyed_table
from shelfmark.sources.tables import read_table
from tests import odd_rows
from tests.support import assert_close, make_df, sort_rows, collect_sorted


def read_lines(output_dir):
    files = sorted(Path(output_dir).glob("part-*"))
    return [line for file in files for line in file.read_text().splitlines()]


@pytest.fixture
def outputs(tmp_path):
    return encode.EncodingOutputs(
        *(f"{tmp_path}/{name}" for name in ("labels", "rows", "codes"))
    )


def test_taxonomy_without_row_ids_is_read_in_file_order(spark, tmp_path):
    header = ",".join(f"Level{level}Code,Level{level}Name" for level in range(1, 6))
    (tmp_path / "sheet").mkdir()
    (tmp_path / "sheet/a.csv").write_text(
        f"{header}\n02,Home,,,,,,,,\n02,Garden,0201,Soap,,,,,,\n"
    )
    (tmp_path / "sheet/b.csv").write_text(
        f"{header}\n02,{'A' * 99},,,,,,,,\n01,Food,,,,,,,,\n"
    )
    flatten_taxonomy(spark, f"{tmp_path}/sheet", f"{tmp_path}/out")
    expected = ["code,breadcrumb", "01,Food", "02,Home", "0201,Garden > Soap"]
    assert read_lines(tmp_path / "out") == expected


def test_incremental_loads_match_full_extract(spark, tmp_path, monkeypatch):
    tables = odd_rows.make_tables()

    def make_inputs(row_slice):
        return [
            make_df(spark, name, tables[name][row_slice])
            for name in ("sub_ocrs", "classified_ocrs")
        ]

    def fail_on_labels_commit(spark, marker, write_file=keyed_table.write_file):
        if "/labels/" in marker:
            raise InterruptedError
        write_file(spark, marker)

    increments = [make_inputs(slice(start, None, 3)) for start in range(3)]
    store = TrustedLabelStore(spark, str(tmp_path))
    store.apply(0, *increments[0])
    with pytest.raises(ValueError, match="increment 1 must be applied before 2"):
        store.apply(2, *increments[2])
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(keyed_table, "write_file", fail_on_labels_commit)
        store.apply(1, *increments[1])
    assert collect_sorted(store.read()) == collect_sorted(
        trusted_labels(*increments[0])
    )

    applied = [
        store.apply(increment_id, *increments[increment_id])
        for increment_id in (1, 1, 2, 0)
    ]
    assert applied == [True, False, True, False]
    assert collect_sorted(store.read()) == collect_sorted(
        trusted_labels(*make_inputs(slice(None)))
    )


def test_recording_metrics_is_idempotent(spark, odd_dir, tmp_path):
    logs_df = read_table(spark, odd_dir, "training_logs")
    initial_rows = collect_sorted(
        metric_tables.record_history(logs_df, f"{tmp_path}/history")
    )
    rerun_df = metric_tables.record_history(
        logs_df.filter("run_id = 1"), f"{tmp_path}/history"
    )
    assert_close(collect_sorted(rerun_df), initial_rows)

    scores_df = read_table(spark, odd_dir, "eval_scores").filter("model_name = 'a'")
    for _ in range(2):
        summary_df = metric_tables.record_evaluation(scores_df, f"{tmp_path}/metrics")
    metric_names = summary_df.columns[2:]
    expected = [
        (*row[:2], *metric)
        for row in collect_sorted(summary_df)
        for metric in zip(metric_names, row[2:])
    ]
    stored_df = metric_tables.evaluation_table(spark, f"{tmp_path}/metrics").read()
    assert_close(collect_sorted(stored_df), sort_rows(expected))


def test_reads_batches_for_requested_split_only(spark, odd_dir, tmp_path):
    model = load_model(spark, odd_dir)
    samples_df = inputs.load_samples(spark, odd_dir)
    for _ in range(2):
        write_model_inputs(
            samples_df, model.tokenizer, model.labels, str(tmp_path), size=50
        )
    batches = collect_sorted(
        read_model_inputs(spark, str(tmp_path), "validation"), "sample_ids"
    )
    expected = collect_sorted(
        samples_df.filter("split_name = 'validation'"), "sample_id"
    )
    assert [(sample_id,) for (ids,) in batches for sample_id in ids] == expected


def test_baseline_predicts_most_frequent_path_at_each_depth(spark, odd_dir):
    train = [(1, 0), (1, 1), (1, 2), (3, 0), (3, 0), (2, 1), (2, 1)]
    validation = [(1, 0), (2, 1), (2, 1), (3, 0)]
    rows = [(0, "train", "", *ids, 0, 0, 0) for ids in train]
    rows += [(0, "validation", "", *ids, 0, 0, 0) for ids in validation]
    samples_df = make_df(spark, "labelled_samples", rows)
    report_df = accuracy_against_baseline(load_model(spark, odd_dir), samples_df)
    assert collect_sorted(
        report_df.filter("depth <= 2 AND split_name <> 'train'").drop("accuracy")
    ) == [
        ("unseen_categories", 1, 0, None),
        ("unseen_categories", 2, 0, None),
        ("validation", 1, 4, 0.25),
        ("validation", 2, 4, 0.5),
    ]
