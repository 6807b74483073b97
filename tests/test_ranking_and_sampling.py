"""Tests for row numbering, exact-size sampling and the dataset splits built on them."""

import math
from collections import Counter, defaultdict
from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, desc, lit, row_number, xxhash64

from shelfmark.operators import sampling
from shelfmark.operators.ranking import add_row_numbers
from shelfmark.operators.splits import holdout_size, validation_size
from shelfmark.plans import preparation, preparation_sql
from tests.support import make_df, collect_sorted, run_sql, settings


@pytest.mark.parametrize("within", [[], ["g"]])
def test_row_numbers_and_running_totals_span_range_partitions(spark, within):
    choice = Random(0).choice
    rows = [(choice([None, 1, 1, 1, n]), n, choice([None, -2, 5])) for n in range(3000)]
    df = make_df(spark, "g int, n int, amount bigint", rows)
    order_by = [desc("amount"), "n"]
    window = Window.partitionBy(*within).orderBy(*order_by)
    expected_df = df.select(
        "*", row_number().over(window), F.sum(coalesce("amount", lit(0))).over(window)
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        totals = {"total": "amount"}
        numbered_df = add_row_numbers(
            df, "no", order_by, within=within, running_totals=totals
        )
        assert len(numbered_df.inputFiles()) == 8
        assert collect_sorted(numbered_df) == collect_sorted(expected_df)


def collect_sample(df, size, seed=1):
    return collect_sorted(
        df.filter(sampling.sample_exact(df, lambda _: size, seed, "test").includes)
    )


@pytest.mark.parametrize("size", [0, 1, 777, 5000])
def test_sample_has_exact_size_regardless_of_candidate_limit(spark, monkeypatch, size):
    df = spark.range(5000)
    baseline = collect_sample(df, size)
    monkeypatch.setattr(sampling, "MAX_CANDIDATES", 0)
    assert len(baseline) == size
    assert collect_sample(df, size) == baseline


def test_sample_breaks_hash_ties_by_key(spark, monkeypatch):
    monkeypatch.setattr(sampling, "random_bits", lambda _, __, *key: xxhash64(*key) % 2)
    rows = [(a, b) for a in (None, 1, 2, 3) for b in (None, "", "x")]
    df = make_df(spark, "a bigint, b string", rows)
    assert [len(collect_sample(df, size)) for size in range(13)] == list(range(13))


def test_sample_depends_on_seed_but_not_partitioning(spark):
    df = spark.range(4000)
    baseline = collect_sample(df, 1000)
    assert collect_sample(df.orderBy(desc("id")).repartition(3), 1000) == baseline
    assert 190 < len(set(collect_sample(df, 1000, seed=2)) & set(baseline)) < 310
    assert all(
        200 < count < 300
        for count in Counter(id_ // 1000 for (id_,) in baseline).values()
    )


def test_split_sizes():
    assert [holdout_size(n) for n in (0, 10, 11, 30, 50, 70)] == [0, 0, 1, 2, 2, 4]
    assert [validation_size(n) for n in (0, 10, 11, 30, 60, 70)] == [0, 1, 1, 2, 3, 4]


@given(st.integers(0, 10**18))
def test_split_sizes_are_exact_for_large_counts(quotient):
    assert validation_size(20 * quotient) == quotient
    assert validation_size(20 * quotient + 1) == quotient + 1
    assert holdout_size(20 * quotient + 10) == quotient + quotient % 2


@pytest.fixture(scope="session")
def holdout(spark, any_dir):
    return collect_sorted(preparation.holdout_categories(spark, any_dir))


def test_holdout(any_dir, holdout):
    categories = collect_sorted(run_sql(preparation_sql.CATEGORY_LIST, any_dir))
    size = round(len(categories) / 20)
    assert [row[:3] for row in holdout] == [(*row[:2], size) for row in categories]
    assert sum(is_held_out for *_, is_held_out in holdout) == size


@pytest.mark.parametrize(
    ("query", "unit"),
    [
        (preparation.split_records, slice(0, 3)),
        (preparation.split_by_text, slice(3, 4)),
    ],
    ids=["by record", "by text"],
)
def test_splits_are_complete_disjoint_and_of_exact_size(
    spark, any_dir, holdout, query, unit
):
    records = run_sql(preparation_sql.ENCODED_RECORDS, any_dir).select(range(4))
    held_out = {category for category, *_, is_held_out in holdout if is_held_out}
    rows = collect_sorted(query(spark, any_dir))
    keys_by_split = defaultdict(set)
    for row in rows:
        keys_by_split[row[4]].add(row[unit])

    assert [row[:4] for row in rows] == collect_sorted(records)
    assert all((row[4] == "unseen_categories") == (row[2] in held_out) for row in rows)
    assert not keys_by_split["train"] & keys_by_split["validation"]
    assert len(keys_by_split["validation"]) == math.ceil(
        len(keys_by_split["train"] | keys_by_split["validation"]) / 20
    )
