"""Tests for CSV datasets, databases, keyed tables and scratch storage."""

import itertools
import uuid
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import isnull, lit, raise_error

from shelfmark import bounded, workspace
from shelfmark.sources import schemas
from shelfmark.sources.datasets import (
    DatasetFolders,
    read_category_list,
    write_category_list,
)
from shelfmark.sources.files import exists
from shelfmark.sources.keyed_table import KeyedTable
from tests.support import make_df, sort_rows, collect_sorted

DATABASE_ROWS = [
    (None, None),
    (None, 1),
    (5, None),
    (-7, 2),
    (-(2**63), 2**63 - 1),
] * 2 + [(1000, group) for group in range(60)]


def test_category_list_is_sorted_and_has_no_header(spark, tmp_path):
    codes_df = make_df(spark, "category string", [("02",), ("0102",), ("01",)])
    write_category_list(codes_df, str(tmp_path))
    assert (
        "".join(file.read_text() for file in sorted(tmp_path.glob("part-*")))
        == "01\n0102\n02\n"
    )
    assert collect_sorted(read_category_list(spark, str(tmp_path))) == collect_sorted(
        codes_df
    )


def test_splits_are_overwritten_and_can_be_read_individually(spark, tmp_path):
    folders = DatasetFolders(f"{tmp_path}/t", f"{tmp_path}/v", schemas.NUMBERED_SAMPLES)
    rows = [(1, "train", "PAN", 0, 0, 0, 0, 0), (2, "validation", "SAL", 0, 0, 0, 0, 0)]
    folders.write_splits(make_df(spark, "labelled_samples", rows))
    folders.write_splits(make_df(spark, "labelled_samples", rows[:1]))

    assert collect_sorted(folders.read_splits(spark), "sample_id", "split_name") == [
        (1, "train")
    ]
    assert all(
        "/t/train/" in file for file in folders.read_split(spark, "train").inputFiles()
    )
    with pytest.raises(ValueError, match="unknown set 'test'"):
        folders.read_split(spark, "test")


@pytest.fixture(scope="module")
def database_url(spark):
    """Populate an embedded, in-memory Derby database and return its JDBC URL."""
    url = f"jdbc:derby:memory:test{uuid.uuid4().hex}"
    make_df(spark, "ID bigint, GRP bigint", DATABASE_ROWS).write.jdbc(
        f"{url};create=true", "log"
    )
    return url


def test_keyed_table_versions_match_reference_dict_across_compactions(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "k int, v int", ["k"], compact_after=2)
    commits = [
        {1: 1, None: 2},
        {1: 3, 2: 4},
        {None: None, 9: None},
        {},
        {None: 5},
        {1: None},
    ]
    expected_states = [{}]
    for changes in commits:
        table.commit(make_df(spark, table.schema, changes.items()), deleted=isnull("v"))
        expected_states.append(
            {k: v for k, v in (expected_states[-1] | changes).items() if v is not None}
        )

    for version, state in enumerate(expected_states, -1):
        assert collect_sorted(table.read(version)) == sort_rows(state.items())
    assert collect_sorted(table.changes(2), "k", "is_deleted") == [
        (None, True),
        (9, True),
    ]
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 2


def test_keyed_table_ignores_replays_and_failed_commits(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "k int, v int", ["k"])
    assert table.commit(make_df(spark, table.schema, [(1, 1)]), version=0)
    assert not table.commit(make_df(spark, table.schema, [(1, 2)]), version=0)
    with pytest.raises(Exception, match="lost"):
        table.commit(
            spark.range(1).select(lit(1).alias("k"), raise_error("lost").alias("v"))
        )
    assert (table.latest_version(), collect_sorted(table.read())) == (0, [(1, 1)])


def test_scratch_scope_removes_only_its_own_directories(spark):
    unscoped_df = workspace.materialize(spark.range(3))
    with workspace.scratch_scope():
        (scoped_df,) = workspace.run_concurrently(
            spark, lambda: workspace.materialize(spark.range(3))
        )
        assert scoped_df.count() == 3
    assert not any(exists(spark, file) for file in scoped_df.inputFiles())
    assert unscoped_df.count() == 3


def test_cluster_requires_checkpoint_dir():
    cluster_spark = Mock()
    cluster_spark.conf.get.return_value = (
        cluster_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    cluster_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_folder(cluster_spark)


def test_large_tables_are_neither_collected_nor_broadcast(spark):
    large_df = spark.range(bounded.BROADCAST_ROWS + 1)
    assert bounded.broadcast_if_small(large_df).inputFiles()
    assert not bounded.broadcast_if_small(large_df.filter("id > 0")).inputFiles()
    with pytest.raises(ValueError, match="more than 10 rows"):
        bounded.collect_bounded(large_df, 10, "the table")


def test_large_lookup_table_is_computed_only_once(spark, monkeypatch):
    monkeypatch.setattr(bounded, "BROADCAST_ROWS", 5)
    rows_computed = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_computed.add(batch.num_rows)
            yield batch

    assert (
        bounded.compute_once(
            spark.range(100).mapInArrow(count_rows, "id bigint")
        ).count()
        == 100
    )
    assert rows_computed.value == 100


def test_table_over_broadcast_byte_limit_is_not_collected(spark, monkeypatch):
    monkeypatch.setattr(bounded, "BROADCAST_BYTES", 1000)
    assert bounded.compute_once(
        make_df(spark, "text string", [("x" * 600,)] * 2)
    ).inputFiles()


def test_local_mode_uses_temp_dir_without_setting_checkpoint_dir():
    local_spark = Mock()
    local_spark.conf.get.return_value = (
        local_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    local_spark.sparkContext.master = "local[2]"
    assert Path(workspace.shared_folder(local_spark)).is_dir()
    local_spark.sparkContext.setCheckpointDir.assert_not_called()
