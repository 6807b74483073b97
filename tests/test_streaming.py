"""Streams survive restarts and crashes without losing rows or counting any again."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from shelfmark import bounded
from shelfmark.jobs.metric_tables import record_history
from shelfmark.model.store import load_model
from shelfmark.plans import (
    evaluation_sql,
    extraction_sql,
    preparation_sql,
    streams,
    streams_sql,
)
from shelfmark.sources import keyed_table
from shelfmark.sources.tables import read_table, table_path
from shelfmark.streaming import labels, metrics
from shelfmark.streaming.arrivals import read_file_stream
from shelfmark.streaming.sinks import STATE_STORE_CONF
from tests import odd_rows
from tests.support import make_arrow_table, assert_matches_sql, collect_sorted
from tests.test_plans_at_scale import get_final_plan

UNCATEGORISED_TEXTS_SQL = """
SELECT DISTINCT mapping_group_id, verified_ocr_value_id, ocr_value_verified
FROM sub_ocrs WHERE category_code IS NULL AND ocr_value_verified <> ''
"""

JOBS = {
    labels.maintain_trusted_labels: (
        "sub_ocrs",
        "classified_ocrs",
        extraction_sql.TRUSTED_LABELS,
    ),
    labels.maintain_clean_variants: (
        "fuzzy_mappings",
        None,
        preparation_sql.CLEAN_VARIANTS,
    ),
    labels.classify_new_texts: ("sub_ocrs", "model", UNCATEGORISED_TEXTS_SQL),
    labels.watch_new_segments: ("sub_ocrs", "saved_labels", streams_sql.NEW_SEGMENTS),
    metrics.track_daily_accuracy: ("eval_scores", None, streams_sql.DAILY_ACCURACY),
    metrics.maintain_metric_history: (
        "training_logs",
        None,
        evaluation_sql.METRIC_HISTORY,
    ),
}


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_crashes_before_and_after_a_commit(spark, odd_dir, tmp_path, monkeypatch, job):
    table, static, statement = JOBS[job]
    if static == "model":
        side_inputs = [load_model(spark, odd_dir)]
    else:
        side_inputs = [read_table(spark, odd_dir, static)] if static else []
    arrivals = tmp_path / "arrivals"
    rows = pq.read_table(table_path(odd_dir, table))
    arrivals.mkdir()

    def deliver(number):
        pq.write_table(
            rows.take(list(range(number, len(rows), 3))), arrivals / f"{number}.parquet"
        )

    def catch_up():
        stream = read_file_stream(spark, str(arrivals), table)
        return job(stream, *side_inputs, f"{tmp_path}/job").when_finished()

    def crash(after_commit):
        def write_marker(spark, marker, write_file=keyed_table.write_file):
            if after_commit:
                write_file(spark, marker)
            raise RuntimeError("power cut")

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="power"
        ):
            patch.setattr(keyed_table, "write_file", write_marker)
            catch_up()

    deliver(0)
    crash(after_commit=False)
    crash(after_commit=True)
    deliver(1)
    crash(after_commit=True)
    deliver(2)
    assert_matches_sql(
        catch_up().drop("predicted", "predicted_code"), statement, odd_dir
    )
    assert all(spark.conf.get(name, None) is None for name in STATE_STORE_CONF)


def test_a_table_without_its_progress_is_not_continued(spark, odd_dir, tmp_path):
    record_history(read_table(spark, odd_dir, "training_logs"), f"{tmp_path}/table")
    logs = read_file_stream(spark, str(tmp_path), "training_logs")
    with pytest.raises(FileNotFoundError, match="table-progress is missing"):
        metrics.maintain_metric_history(logs, str(tmp_path))


def test_a_large_history_finds_its_epochs_once_a_delivery(spark, odd_dir, monkeypatch):
    plans = []

    def read(table, as_of=None, matching=None, read=keyed_table.KeyedTable.read):
        if matching is not None:
            plans.append(get_final_plan(matching))
        return read(table, as_of, matching)

    monkeypatch.setattr(keyed_table.KeyedTable, "read", read)
    monkeypatch.setattr(bounded, "BROADCAST_ROWS", 0)
    history = streams.stream_metric_history(spark, odd_dir)
    assert_matches_sql(history, evaluation_sql.METRIC_HISTORY, odd_dir)
    assert plans and not any("Exchange" in plan for plan in plans)


def collect_state_snapshots(spark, tmp_path, job, table, deliveries):
    (tmp_path / "arrivals").mkdir()
    live = job(
        read_file_stream(spark, f"{tmp_path}/arrivals", table),
        f"{tmp_path}/job",
        "0 seconds",
    )
    try:
        for number, rows in enumerate(deliveries):
            pq.write_table(make_arrow_table(table, rows), tmp_path / "upload")
            (tmp_path / "upload").rename(tmp_path / f"arrivals/{number}.parquet")
            while live.table.latest_version() < number:
                live.query.processAllAvailable()
            yield collect_sorted(live.table.read())
    finally:
        live.query.stop()


def test_an_earlier_mapping_replaces_or_removes_a_later_one(spark, tmp_path):
    # The misreadings are made up.
    mappings = [
        (5, 1, "P4N", 9, "PAN"),
        (4, 1, "PAM", 9, "PAN"),
        (2, 1, "PAN", 9, "PAN"),
    ]
    deliveries = [[row] for row in [*mappings, (3, 1, "RAN", 9, "PAN")]]
    job = labels.maintain_clean_variants
    states = collect_state_snapshots(spark, tmp_path, job, "fuzzy_mappings", deliveries)
    assert list(states) == [[(1, "P4N", "PAN")], [(1, "PAM", "PAN")], [], []]


def test_a_newer_log_takes_back_a_nan_and_then_the_point(spark, tmp_path):
    def log(log_id, loss):
        return [(log_id, 1, 0, "train", 0, 8, loss, None, odd_rows.TIMESTAMPS[0])]

    deliveries = [log(2, float("nan")), log(3, 0.5), log(1, 9.0), log(4, None)]
    job = metrics.maintain_metric_history
    _, *states = collect_state_snapshots(
        spark, tmp_path, job, "training_logs", deliveries
    )
    point = (1, 0, "train", "loss", 0.5, 8)
    assert states == [[point], [point], []]
