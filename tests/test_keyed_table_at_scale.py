"""Tests for the read and merge costs of a keyed table with a long commit history."""

import os
import re
from pathlib import Path

import pytest
from pyspark.sql.functions import col, isnull, median

from shelfmark import bounded
from shelfmark.jobs.metric_tables import record_history
from shelfmark.plans import evaluation_sql
from shelfmark.sources.files import list_names
from shelfmark.sources.keyed_table import KeyedTable
from shelfmark.sources.tables import read_table
from tests.support import (
    assert_matches_sql,
    make_df,
    sort_rows,
    collect_sorted,
    settings,
)
from tests.test_plans_at_scale import NO_BROADCAST_CONF, get_final_plan

BASE_ROWS, COMMITS = 200_000, 200


@pytest.fixture(scope="module")
def table(spark, tmp_path_factory):
    """Build a large table where commit n negates row n's value, or deletes the row if n % 10 == 0."""
    path = str(tmp_path_factory.mktemp("keyed"))
    table = KeyedTable(spark, path, "k bigint, v bigint", ["k"], bucket_bytes=100_000)
    table.commit(spark.range(BASE_ROWS).selectExpr("id AS k", "id AS v"))
    for version in range(1, COMMITS + 1):
        change_df = spark.range(version, version + 1, numPartitions=1).selectExpr(
            "id AS k", "-id AS v"
        )
        table.commit(change_df, deleted=col("k") % 10 == 0)
    return table


@pytest.mark.parametrize("version", [0, 99, 100, COMMITS])
def test_time_travel_reads_requested_version(table, version):
    assert table.read(version).count() == BASE_ROWS - version // 10
    updated_rows = [(key, -key) for key in range(version + 1) if key % 10]
    assert collect_sorted(table.read(version).filter("v < 0")) == updated_rows


def test_log_listings_and_commits_read_are_bounded(spark, table):
    listing_sizes = [
        len(list_names(spark, log_dir))
        for log_dir, _, _ in os.walk(f"{table.path}/log")
    ]
    commits_read = {
        re.search(r"/data/([^/]+)/", file)[1] for file in table.read().inputFiles()
    }
    assert max(listing_sizes) <= 100
    assert len(commits_read) <= table.compact_after


def test_base_snapshot_is_written_once_and_never_shuffled(spark, table):
    assert (
        len({bucket.parent for bucket in Path(table.path).glob("data/*/*/_bucket=*")})
        == 1
    )
    with settings(spark, NO_BROADCAST_CONF):
        plan = get_final_plan(table.read().filter("v < 0"))
    assert "Exchange" not in plan[: plan.index("_bucket")]


def test_key_lookup_prunes_buckets(spark, table):
    matched_df = table.read(matching=spark.range(199, 202).toDF("k"))
    assert collect_sorted(matched_df) == [(199, -199), (201, 201)]
    buckets = re.search(
        r"PartitionFilters: \[_bucket#\d+ IN \(([\d,]+)\)", get_final_plan(matched_df)
    )[1]
    assert (
        len(buckets.split(","))
        <= 3
        < len(list(Path(table.path).glob("data/*/*/_bucket=*")))
    )


def test_small_deltas_merge_into_large_base_with_broadcast_anti_join(
    table, monkeypatch
):
    monkeypatch.setattr(bounded, "BROADCAST_ROWS", 0)
    plan = get_final_plan(table.read().filter("v < 0"))
    assert re.search("BroadcastHashJoin .* LeftAnti", plan)


@pytest.mark.parametrize("merge_by", [(), ["a"]])
def test_large_deltas_merge_in_one_shuffle(spark, tmp_path, monkeypatch, merge_by):
    monkeypatch.setattr(bounded, "BROADCAST_ROWS", 0)
    schema = "a int, b string, v int"
    table = KeyedTable(spark, str(tmp_path), schema, ["a", "b"], merge_by=merge_by)
    commits = [
        {
            (1, "x"): 1,
            (1, None): 2,
            (None, None): 3,
            (2, ""): None,
            (3, "x"): 4,
            (4, "x"): None,
        },
        {(1, None): 5, (None, None): None, (2, ""): 6, (9, "x"): None},
        {},
        {(None, None): 7, (1, "x"): None, (None, "x"): 8},
    ]
    state = {}
    for changes in commits:
        changes_df = make_df(spark, schema, [(*key, v) for key, v in changes.items()])
        table.commit(changes_df, deleted=isnull("v"))
        state |= changes
        expected = sort_rows((*key, v) for key, v in state.items() if v is not None)
        assert collect_sorted(table.read()) == expected

    keys_df = make_df(spark, "a int", [(None,), (1,)])
    assert collect_sorted(table.read(matching=keys_df)) == [
        (None, None, 7),
        (None, "x", 8),
        (1, None, 5),
    ]
    with settings(spark, NO_BROADCAST_CONF):
        assert get_final_plan(table.read()).count("Exchange") == 1


@pytest.mark.parametrize("order", [(0, 1), (1, 0, 1)])
def test_incrementally_recorded_logs_match_full_history(
    spark, data_dir, tmp_path, order
):
    logs_df = read_table(spark, data_dir, "training_logs")
    is_first_half = col("log_id") < logs_df.agg(median("log_id")).first()[0]
    for half in order:
        history_df = record_history(
            logs_df.filter(~is_first_half if half else is_first_half), str(tmp_path)
        )
    assert_matches_sql(history_df, evaluation_sql.METRIC_HISTORY, data_dir)
