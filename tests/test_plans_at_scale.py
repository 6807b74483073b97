"""Tests for the physical plan properties that let queries scale to large, skewed data."""

import re

import pytest
from pyspark.sql.functions import col, greatest, lit, md5, spark_partition_id, when

from shelfmark import bounded
from shelfmark.operators import vocabulary
from shelfmark.operators.cleaning import clean_extract
from shelfmark.operators.joins import salted_join, lookup_join
from shelfmark.operators.taxonomy import roll_up
from shelfmark.operators.trusted import trusted_labels
from shelfmark.plans import (
    evaluation,
    evaluation_sql,
    extraction,
    extraction_sql,
    preparation,
    preparation_sql,
    scoring,
)
from tests.support import assert_matches_sql, make_df, collect_sorted, settings

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": -1}


def get_final_plan(df):
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def test_review_join_splits_skewed_partitions(spark):
    text_id = when(col("id") % 3 != 0, col("id")).otherwise(0)
    source = when(text_id % 2 == 0, "Manual").otherwise("OCRClassification")
    observations_df = spark.range(0, 30_000, numPartitions=8).select(
        (text_id % 5).alias("mapping_group_id"),
        text_id.alias("verified_ocr_value_id"),
        md5(col("id").cast("string")).alias("ocr_value_verified"),
        lit("01").alias("category_code"),
        source.alias("category_info_source"),
        lit(1).alias("receipt_count"),
    )
    reviews_df = observations_df.selectExpr(
        "mapping_group_id",
        "verified_ocr_value_id AS ocr_value_id",
        "NULL AS last_user_updated",
    )
    small_scale_conf = {
        "spark.sql.shuffle.partitions": 32,
        "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    }
    with settings(spark, NO_BROADCAST_CONF | small_scale_conf):
        assert "skew=true" in get_final_plan(
            clean_extract(trusted_labels(observations_df, reviews_df))
        )


def test_lookup_join_matches_int_and_bigint_keys(spark):
    int_df = make_df(spark, "key int, a int", [(1, 10), (None, 11)])
    bigint_df = make_df(spark, "key bigint, b int", [(1, 20), (2**40, 21), (None, 22)])
    for df, lookup_df in [(int_df, bigint_df), (bigint_df, int_df)]:
        assert collect_sorted(
            lookup_join(df, lookup_df, ["key"], "inner"), "a", "b"
        ) == [(10, 20)]


def test_salted_join_distributes_high_fanout_key_across_tasks(spark):
    small_df = spark.range(40).select(
        (col("id") % 4).alias("key"), col("id").alias("label")
    )
    skewed_df = spark.range(5000).select(
        greatest(col("id") - 4990, lit(0)).alias("key"), "id"
    )
    with settings(
        spark,
        NO_BROADCAST_CONF | {"spark.sql.adaptive.coalescePartitions.enabled": False},
    ):
        joined_df = salted_join(small_df, skewed_df, ["key"], rows_per_slice=50)
        partition_sizes = [
            count
            for _, count in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
        assert collect_sorted(joined_df) == collect_sorted(
            small_df.join(skewed_df, "key")
        )
    assert max(partition_sizes) < sum(partition_sizes) / 4


def test_salted_join_distributes_key_with_few_variants_and_many_categories(spark):
    categories_df = make_df(
        spark, "key string, label int", [("PAN", label) for label in range(3000)]
    )
    variants_df = make_df(
        spark, "key string, id int", [("PAN", variant_id) for variant_id in range(5)]
    )
    with settings(spark, NO_BROADCAST_CONF):
        joined_df = salted_join(categories_df, variants_df, ["key"], rows_per_slice=100)
        partition_sizes = [
            count
            for _, count in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
        assert collect_sorted(joined_df) == collect_sorted(
            categories_df.join(variants_df, "key")
        )
    assert max(partition_sizes) < sum(partition_sizes) / 4


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (preparation.augment_variants, preparation_sql.AUGMENTED_RECORDS),
        (extraction.review_backlog, extraction_sql.REVIEW_BACKLOG),
        (evaluation.decode_predictions, evaluation_sql.DECODED_PREDICTIONS),
    ],
    ids=["vocabulary", "range offsets", "taxonomy"],
)
def test_lookups_too_large_to_broadcast_are_shuffled(
    spark, odd_dir, monkeypatch, query, statement
):
    monkeypatch.setattr(bounded, "BROADCAST_ROWS", 0)
    with settings(spark, NO_BROADCAST_CONF):
        assert_matches_sql(query(spark, odd_dir), statement, odd_dir)


@pytest.mark.parametrize(
    "query", [preparation.clean_records, preparation.clean_variants]
)
def test_deduplicates_before_shuffle(spark, data_dir, query):
    assert re.search(
        r"WindowGroupLimit .* Partial", get_final_plan(query(spark, data_dir))
    )


def test_roll_up_explodes_ancestors_after_last_label_shuffle(spark):
    codes = [
        "0102",
        "01",
        "010203",
        "0103",
        "0102",
        "02",
        "0🍋",
        "0🍋01",
        "010",
        "",
        None,
    ]
    labels = [(1, code, 1) for code in codes]
    labels += [
        (None, "0102", 10),
        (None, "0102", 10),
        (None, "03", None),
        (2, "0103", None),
    ]
    schema = "verified_ocr_value_id bigint, category_code string, sum_receipts bigint"
    nodes_df = make_df(
        spark, "code string, breadcrumb string", [("01", "Food"), ("04", "Toys")]
    )
    totals_df = roll_up(make_df(spark, schema, labels), nodes_df)
    assert collect_sorted(totals_df) == [
        ("01", 1, "Food", 8, 1, 2, 25),
        ("0102", 2, None, 5, 4, 1, 23),
        ("010203", 3, None, 1, 1, 1, 1),
        ("0103", 2, None, 2, 2, 2, 1),
        ("02", 1, None, 1, 1, 1, 1),
        ("03", 1, None, 1, 1, 0, 0),
        ("04", 1, "Toys", 0, 0, 0, 0),
        ("0🍋", 1, None, 2, 1, 1, 2),
        ("0🍋01", 2, None, 1, 1, 1, 1),
    ]
    after_explode, _, before_explode = get_final_plan(totals_df).partition(
        "Generate explode"
    )
    assert not re.search("Exchange.*verified_ocr_value_id", after_explode)
    assert "partial_count" in before_explode


def test_accuracy_neither_shuffles_logits_nor_computes_losses(spark, data_dir):
    plan = get_final_plan(evaluation.cumulative_accuracy(spark, data_dir))
    assert "logits" not in plan[: plan.rindex("Exchange")]
    assert not re.search("EXP|SortAggregate|scored_at|Python", plan)


def test_vocabulary_is_built_without_shuffling_texts(spark, data_dir):
    plan = get_final_plan(preparation.label_vocabulary(spark, data_dir))
    assert not re.search(
        "(Aggregate|Exchange).*(ocr_value_verified|_text)|SortAggregate", plan
    )


def test_vocabulary_from_in_memory_categories_avoids_shuffle(spark):
    categories_df = make_df(
        spark, "category string, record_count bigint", [("01", 2), ("0203", 1)]
    )
    assert "Exchange" not in get_final_plan(vocabulary.build_vocabulary(categories_df))


@pytest.mark.parametrize(("inline_classes", "is_joined"), [(1_000, False), (0, True)])
def test_inline_and_join_encoding_produce_same_results(
    spark, monkeypatch, inline_classes, is_joined
):
    monkeypatch.setattr(vocabulary, "MAX_INLINE_CLASSES", inline_classes)
    classes = [
        (1, '"\\', 0),
        (1, "01", 1),
        (2, "🍋\n", 0),
        (2, "UNKNOWN", 1),
        (3, "UNKNOWN", 0),
    ]
    labels_df = make_df(spark, "level_no int, cat string, class_id int", classes)
    codes_df = make_df(
        spark, "category string", [(None,), ('"\\',), ("0101",), *[("01🍋\n",)] * 2]
    )
    encoded_df = vocabulary.encode_categories(codes_df, labels_df)
    assert ("Join" in get_final_plan(encoded_df)) == is_joined
    assert collect_sorted(encoded_df) == [
        (None, None, None, None, None, None),
        ('"\\', 0, 1, 0, None, None),
        ("0101", 1, None, 0, None, None),
        *[("01🍋\n", 1, 0, 0, None, None)] * 2,
    ]


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, data_dir):
    plan = get_final_plan(extraction.trusted_labels(spark, data_dir))
    assert (
        "PushedFilters: [IsNotNull(category_code), IsNotNull(category_info_source)]"
        in plan
    )
    assert "seen_at" not in plan and "updated_at" not in plan


@pytest.mark.parametrize("query", [scoring.score_texts])
def test_scoring_uses_one_python_udf_pass_and_no_shuffle(spark, odd_dir, query):
    plan = get_final_plan(query(spark, odd_dir))
    assert plan.count("EvalPython") == 1 and "Exchange" not in plan
