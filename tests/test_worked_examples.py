"""Test cases small enough to verify by hand. The products and OCR errors are synthetic."""

import math

import pytest
from pyspark.sql.functions import col, lit

from shelfmark.conventions import LEVEL_COLUMNS
from shelfmark.functions.scores import argmax, cross_entropy, format_class_ids
from shelfmark.functions.vectors import one_hot
from shelfmark.operators import cleaning, metrics, taxonomy, variants, vocabulary
from shelfmark.operators.batch_metrics import accuracy_by_class
from shelfmark.operators.chains import resolve_chains
from shelfmark.operators.code_agreement import exact_score_from_codes
from shelfmark.operators.outcomes import compute_outcomes
from shelfmark.operators.trusted import trusted_labels
from shelfmark.sources import schemas
from tests.support import assert_close, make_df, collect_sorted

LEVEL_SIZES = (3, 3, 2, 2, 2)


@pytest.fixture
def records(spark):
    extract_rows = [
        (1, 10, "LECHE ENTERA", "0102030405"),
        (1, 10, "LECHE ENTERA X", "0102030405"),
        (2, 10, "LECHE ENTERA", "0102030405"),
        (1, 11, "PAN", "0201"),
        (1, 12, "AGUA", "010"),
        (1, None, "SAL", "01"),
        (None, 13, "VINO", "020203"),
        (None, 13, "VINO TINTO", "020203"),
    ]
    return cleaning.training_records(
        make_df(spark, schemas.VERIFIED_EXTRACT, extract_rows)
    )


def test_trusted_labels(spark):
    ocr_rows = [
        (1, 10, "A", "01", "OCRClassification", 5),
        (1, 11, "B", "01", "OCRClassification", 3),
        (2, 10, "A", "01", "OCRClassification", 7),
        (1, 12, "C", "02", "Manual", 2),
        (1, 12, "C", "02", "Manual", 4),
        (1, 13, "D", None, "Manual", 1),
        (1, 14, "E", "01", None, 1),
    ]
    review_rows = [(10, 1, None), (11, 1, "ana"), (12, 1, None), (12, 1, None)]
    tables = make_df(spark, "sub_ocrs", ocr_rows), make_df(
        spark, "classified_ocrs", review_rows
    )
    columns = ("ocr_value_verified", "ocr_value_id", "sum_receipts")

    unmatched = [("A", None, 7), ("B", None, 3)]
    assert collect_sorted(trusted_labels(*tables), *columns) == [
        *unmatched,
        ("C", 12, 12),
    ]
    deduplicated_df = trusted_labels(*tables, distinct_reviews=True)
    assert collect_sorted(deduplicated_df, *columns) == [*unmatched, ("C", 12, 6)]


def test_vocabulary_and_encoding(records):
    labels_df = vocabulary.build_vocabulary(vocabulary.category_counts(records))
    expected_layout = [
        (1, 0, 3, 3),
        (2, 3, 6, 3),
        (3, 6, 8, 2),
        (4, 8, 10, 2),
        (5, 10, 12, 2),
    ]
    assert collect_sorted(vocabulary.level_layout(labels_df)) == expected_layout
    encoded_df = vocabulary.encode_categories(records, labels_df)
    assert collect_sorted(encoded_df, "verified_ocr", *LEVEL_COLUMNS) == [
        ("LECHE ENTERA", 0, 1, 0, 0, 0),
        ("LECHE ENTERA", 0, 1, 0, 0, 0),
        ("PAN", 1, 0, 1, 1, 1),
        ("VINO", 1, 1, 0, 1, 1),
    ]
    multi_hot_df = vocabulary.with_multi_hot(
        records.filter("verified_ocr = 'PAN'"), labels_df
    )
    expected = ([1, 3, 7, 9, 11], [0, 1, 0, 1, 0, 0, 0, 1, 0, 1, 0, 1])
    assert collect_sorted(multi_hot_df, "label_ids", "multi_hot") == [expected]


def test_ocr_variant_cleaning_and_augmentation(spark, records):
    extract_rows = [
        (1, 100, "LECHE ENT3RA", 10, "LECHE ENTERA"),
        (2, 101, "PAN", 11, "PAN"),
        (3, 101, "P4N", 11, "PAN"),
        (4, 102, "V1NO", 13, "VINO"),
        (5, 103, "V1NO", 13, "VINO"),
        (6, 104, None, 13, "VINO"),
        (7, 105, "ACE1TE", 14, "ACEITE"),
        (8, 106, "V1NO", 11, "PAN"),
    ]
    cleaned_df = variants.clean_variants(
        make_df(spark, schemas.VARIANT_EXTRACT, extract_rows)
    )
    augmented_df = variants.augment_with_misreadings(records, cleaned_df)
    assert collect_sorted(cleaned_df, "ocr_value_id") == [
        (100,),
        (102,),
        (103,),
        (105,),
        (106,),
    ]
    assert collect_sorted(augmented_df, "category", "ocr") == [
        ("0102030405", "LECHE ENT3RA"),
        ("0102030405", "LECHE ENTERA"),
        ("0201", "PAN"),
        ("0201", "V1NO"),
        ("020203", "V1NO"),
        ("020203", "VINO"),
    ]
    expected_conflict = ("V1NO", ["0201", "020203"], 0, 1, False)
    assert collect_sorted(variants.find_label_conflicts(augmented_df)) == [
        expected_conflict
    ]

    variants.require_misreadings(augmented_df)
    for no_variants_df in (
        augmented_df.filter("ocr = verified_ocr"),
        augmented_df.limit(0),
    ):
        with pytest.raises(variants.NoMisreadingsError):
            variants.require_misreadings(no_variants_df)


def test_resolves_mapping_chains_and_flags_cycles(spark):
    edges = [(1, 2), (2, 3), (3, 3), (4, 5), (5, 4), (6, 4), (1, 9)]
    rows = [(n, src, None, dst, f"link {n}") for n, (src, dst) in enumerate(edges)]
    assert collect_sorted(resolve_chains(make_df(spark, "fuzzy_mappings", rows))) == [
        (1, 3, "link 1", 2, False),
        (2, 3, "link 1", 1, False),
        (3, 3, "link 2", 0, False),
        *[(src, None, None, None, True) for src in (4, 5, 6)],
    ]


def test_breadcrumbs(spark):
    taxonomy_rows = [
        (1, "01", "Food", "0101", "Dairy", "010101", "Milk"),
        (2, "01", "Foods", "0102", None, "010201", "Rye"),
        (3, "2", "Home", "0201", "Soap"),
    ]
    assert collect_sorted(
        taxonomy.build_breadcrumbs(make_df(spark, "taxonomy", taxonomy_rows)),
        "code",
        "breadcrumb",
    ) == [
        ("01", "Food"),
        ("0101", "Food > Dairy"),
        ("010101", "Food > Dairy > Milk"),
        ("0102", "Foods > "),
        ("010201", "Foods >  > Rye"),
        ("0201", "Home > Soap"),
    ]


def test_accuracy_and_exact_scores(spark):
    targets_and_predictions = [
        ([0, 1, 0, 0, 0], [0, 1, 0, 0, 0]),
        ([0, 1, 0, 0, 0], [0, 1, 0, 0, 1]),
        ([1, 0, 1, 1, 1], [1, 0, 0, 0, 0]),
        ([1, 1, 0, 1, 1], [0, 1, 0, 1, 1]),
    ]
    rows = [
        (
            targets,
            [
                [float(i == pred) for i in range(n)]
                for pred, n in zip(preds, LEVEL_SIZES)
            ],
        )
        for targets, preds in targets_and_predictions
    ]
    scored_df = make_df(spark, "targets array<int>, logits array<array<double>>", rows)
    metric_fns = {
        "a": metrics.accuracy,
        "b": metrics.exact_score,
        "c": metrics.full_exact_score,
    }
    expected = [
        (1, 4, 0.75, 0.75, 0.75),
        (2, 4, 0.75, 0.75, 0.75),
        (3, 4, 0.5, 0.75, 0.75),
        (4, 4, 0.5, 0.75, 0.75),
        (5, 4, 0.25, 0.75, 0.5),
    ]
    assert (
        collect_sorted(
            metrics.aggregate_by_depth(compute_outcomes(scored_df), [], metric_fns)
        )
        == expected
    )

    code_pairs = [
        ("0102030405", "0102030405"),
        ("0102030405", "01020304"),
        ("0201", "0201030405"),
        ("020203", "010203"),
    ]
    ocr_rows = [
        (1, text_id, "PAN", code, source)
        for text_id, pair in enumerate(code_pairs)
        for code, source in zip(pair, ["Manual", "OCRClassification"])
    ]
    for depth_limit, column_index in [(4, 3), (5, 4)]:
        scores_df = exact_score_from_codes(
            make_df(spark, "sub_ocrs", ocr_rows), depth_limit
        )
        expected_scores = [(row[0], 4, row[column_index]) for row in expected]
        assert (
            collect_sorted(scores_df, "depth", "pair_count", "score") == expected_scores
        )


def test_score_functions(spark):
    result_df = spark.range(1).select(
        argmax(lit([1.0, 3.0, 3.0])),
        cross_entropy(lit([1000.0, 0.0]), lit(1)),
        cross_entropy(lit([3e38, 3e38, 3e38]), lit(2)),
        format_class_ids([lit(1), lit(0), lit(123)]),
    )
    assert_close(collect_sorted(result_df), [(1, 1000.0, math.log(3), "0100123")])


def test_one_hot_rejects_out_of_range_class_id(spark):
    with pytest.raises(Exception, match="class id 3 is not one of 3 classes"):
        spark.range(4).select(one_hot(col("id").cast("int"), 3)).collect()


def test_box_plot_with_outliers(spark):
    accuracies = [0.0, 0.5, 0.5, 0.625, 0.625, 0.75, 0.75, 1.0]
    schema = "level1_target int, level1_pred int, level1_accuracy double"
    df = make_df(
        spark, schema, [(0, int(accuracy < 0.7), accuracy) for accuracy in accuracies]
    )
    assert collect_sorted(accuracy_by_class(df)) == [
        (0, 8, 0.5, 0.625, 0.75, 0.5, 1.0, 1, 0.375)
    ]
