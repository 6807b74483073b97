"""Test named queries on small synthetic inputs against manually computed results."""

from datetime import datetime

import pyarrow.parquet as pq
import pytest

from shelfmark.plans import evaluation, extraction, preparation, taxonomy
from shelfmark.sources.schemas import TABLES
from shelfmark.sources.tables import table_path
from tests.support import make_arrow_table, assert_close, sort_rows, collect_sorted

MACHINE_SOURCE = "OCRClassification"
CLASSES = ("01", "02", "UNKNOWN")
SAVED_LABELS = [
    (n + 1, cat, 3 * n + id_) for n in range(5) for id_, cat in enumerate(CLASSES)
]
SHEET = [(1, "01", "Food", "0101", "Bread"), (2, "01", "Food", "0102", "Milk")]


@pytest.fixture
def result(spark, tmp_path):
    """Return a function that runs a query on the given tables and collects its sorted rows.

    Unspecified tables are empty, except saved_labels, which defaults to SAVED_LABELS.
    """

    def run_query(query, **tables):
        for name in TABLES:
            rows = ({"saved_labels": SAVED_LABELS} | tables).get(name, [])
            pq.write_table(make_arrow_table(name, rows), table_path(tmp_path, name))
        return collect_sorted(query(spark, str(tmp_path)))

    return run_query


@pytest.fixture
def turkish_locale(spark):
    locale = spark._jvm.java.util.Locale
    icu_locale = spark._jvm.com.ibm.icu.util.ULocale
    original_locale = locale.getDefault()
    icu_locale.setDefault(icu_locale("tr_TR"))
    yield
    icu_locale.setDefault(icu_locale.forLocale(original_locale))


def make_score_row(case_id, model, targets, predicted, group=None):
    logits = [
        [float(class_id == pred_id) for class_id in range(3)] for pred_id in predicted
    ]
    return case_id, model, "validation", group, list(targets), logits


def test_case_insensitive_labels_are_locale_independent(result, turkish_locale):
    ocr_rows = [
        (1, 10, "PIÑA ", "0A", "Manual", 2),
        (1, 10, "piña", "0a ", "MANUAL", 3),
        (1, 10, " PINA", "0A", "Manual", 4),
        (1, 10, "piña", "0A", "ocrCLASSIFICATION ", 5),
        (1, 11, "  ", "01", "Manual", 6),
    ]
    tables = {"sub_ocrs": ocr_rows, "classified_ocrs": [(10, 1)]}
    assert result(extraction.trusted_labels_ignoring_case, **tables) == [
        (1, 10, " pina", "0a", "manual", 10, 4),
        (1, 10, "piña", "0a", "manual", 10, 5),
        (1, 11, "", "01", "manual", None, 6),
    ]


def test_review_backlog(result):
    ocr_rows = [
        *[(1, 10, "A", "02", MACHINE_SOURCE, 3)] * 2,
        (1, 10, "A", "01", MACHINE_SOURCE, None),
        (1, 11, "B", "01", MACHINE_SOURCE, 6),
        (1, 12, "C", "01", MACHINE_SOURCE, 9),
        (1, 12, "C", "01", "Manual", 50),
        (1, 13, "D", "01", MACHINE_SOURCE, 70),
    ]
    reviews = [(10, 1), (10, 1), (11, 1), (12, 1), (13, 1, "ana")]
    assert result(
        extraction.review_backlog, sub_ocrs=ocr_rows, classified_ocrs=reviews
    ) == [
        (1, 10, ["01", "02"], 6, 2, 15),
        (1, 11, ["01"], 6, 3, 21),
        (1, 12, ["01"], 9, 1, 9),
    ]


def test_rejected_records_and_stage_counts(result):
    rejection_reasons = {
        (None, "", "0"): "missing_id",
        (10, "", ""): "missing_text",
        (11, "A", ""): "missing_code",
        (12, "A", "010"): "odd_code",
        (12, "B", "010"): "duplicate",
        (13, "A", "010203040506"): "long_code",
        (14, "PAN", "01"): None,
        (15, "SAL", "01"): None,
    }
    ocr_rows = [(1, *label, "Manual", 1) for label in rejection_reasons] + [
        (1, 16, "X", None, "Manual", 1)
    ]
    mappings = [
        (1, 7, "P4N", 14, "PAN"),
        (2, 7, "5AL", 15, "SAL"),
        (3, 8, "Y", None, None),
    ]
    tables = {"sub_ocrs": ocr_rows, "fuzzy_mappings": mappings}

    assert result(preparation.rejected_records, **tables) == sort_rows(
        (1, *label, "Manual", None, 1, reason)
        for label, reason in rejection_reasons.items()
        if reason
    )
    assert dict(result(preparation.stage_counts, **tables)) == {
        "source": 9,
        "extracted": 8,
        "complete": 5,
        "deduplicated": 4,
        "cleaned": 2,
        "categories": 1,
        "held_out_categories": 0,
        "variants_extracted": 2,
        "variants_cleaned": 1,
        "augmented": 3,
    }


def test_split_code_levels(result):
    ocr_rows = [(1, 1, "A", code, "Manual", 1) for code in ["", "010203040506", "a 😀"]]
    assert [
        row[5:] for row in result(preparation.split_code_levels, sub_ocrs=ocr_rows)
    ] == [
        ([None] * 5, None, None, None, None, None),
        (["01", "02", "03", "04", "05", "06"], "01", "02", "03", "04", "05"),
        (["a ", "😀", None, None, None], "a ", "😀", None, None, None),
    ]


def test_category_list_preserves_leading_byte_order_mark(result):
    ocr_rows = [(1, 1, "A", "\ufeff1", "Manual", 1)]
    assert result(preparation.category_list, sub_ocrs=ocr_rows) == [("\ufeff1", 1, 1)]


def test_vocabulary_changes(result):
    ocr_rows = [(1, 1, "A", "0201", "Manual", 1), (1, 2, "B", "03", "Manual", 1)]
    assert result(preparation.vocabulary_changes, sub_ocrs=ocr_rows)[:7] == [
        (1, "01", 0, None, "removed", 0),
        (1, "02", 1, 0, "moved", 1),
        (1, "03", None, 1, "added", 1),
        (1, "UNKNOWN", 2, 2, "kept", 0),
        (2, "01", 0, 0, "kept", 1),
        (2, "02", 1, None, "removed", 0),
        (2, "UNKNOWN", 2, 1, "moved", 1),
    ]


def test_class_support(result):
    samples = [
        (1, "train", None, 0, 2, 2, 2, 2),
        (2, "train", None, 0, 2, 2, 2, 2),
        (3, "validation", "A", 0, 2, 2, 2, 2),
        (4, "unseen_categories", "A", 1, 2, 2, 2, 2),
    ]
    assert result(preparation.class_support, labelled_samples=samples)[:3] == [
        (1, 0, "01", 2, 1, 0, False),
        (1, 1, "02", 0, 0, 1, True),
        (1, 2, "UNKNOWN", 0, 0, 0, False),
    ]


def test_taxonomy_checks(result):
    invalid_rows = [
        (3, "01", "Foods", "0201", None),
        (4, "", None, "102", "Milk"),
        (5,),
    ]
    assert result(taxonomy.taxonomy_checks, taxonomy=SHEET + invalid_rows) == [
        (3, 1, "other_name", "01"),
        (3, 2, "missing_name", "0201"),
        (3, 2, "wrong_parent", "0201"),
        (4, 1, "missing_code", None),
        (4, 2, "wrong_length", "102"),
    ]


def test_category_rollup(result):
    ocr_rows = [
        (1, 10, "A", "01", "Manual", 1),
        (2, 10, "A", "0101", "Manual", 2),
        (1, None, "B", "010109", "Manual", None),
        (1, 11, "C", "010", "Manual", 8),
    ]
    assert result(taxonomy.category_rollup, sub_ocrs=ocr_rows, taxonomy=SHEET) == [
        ("01", 1, "Food", 3, 1, 1, 3),
        ("0101", 2, "Food > Bread", 2, 1, 1, 2),
        ("010109", 3, None, 1, 1, 0, 0),
        ("0102", 2, "Food > Milk", 0, 0, 0, 0),
    ]


def test_ingest_manual_export(result):
    records = [
        "a,b,c,d,e,f,g",
        '+1,-2," A,""B""\\",0102,NA,"NULL",',
        "1,2,A,01,Manual,3",
        '1,2,A"B,01,Manual,3,4',
        "1,2,A,01,Manual,3,9223372036854775808",
        "a,b,c,d,e,f,g",
    ]
    lines = [
        (line_no, "a.csv", line_no, record) for line_no, record in enumerate(records, 1)
    ]
    assert [
        row[2:] for row in result(extraction.ingest_manual_export, export_lines=lines)
    ] == [
        ("ok", 1, -2, ' A,"B"\\', "0102", "NA", None, None),
        *[(status, *[None] * 7) for status in ["bad_shape"] * 2 + ["bad_number"] * 2],
    ]


def test_decode_predictions(result):
    predictions = [(0, 1, 2, 0, 0), (0, 1, 0, 2, 2), (1, 2, 2, 2, 2), (2, 0, 0, 0, 0)]
    scores = [
        make_score_row(case_id, "a", [0] * 5, pred_ids)
        for case_id, pred_ids in enumerate(predictions)
    ]
    assert result(
        evaluation.decode_predictions, eval_scores=scores, taxonomy=SHEET
    ) == [
        ("a", 0, "0102", "0102", "Food > Milk", True),
        ("a", 1, "010201", "0102", "Food > Milk", False),
        ("a", 2, "02", None, None, False),
        ("a", 3, "", None, None, False),
    ]


def test_exact_score_from_codes(result):
    codes = {
        "Manual": ["0102", "0102030405"],
        MACHINE_SOURCE: ["01", "0102030499", "0102030499", "010"],
    }
    ocr_rows = [
        (1, 10, "A", code, source) for source in codes for code in codes[source]
    ]
    assert result(evaluation.exact_score_from_codes, sub_ocrs=ocr_rows) == [
        (1, 4, 4, 1.0),
        *[(depth, 4, 2, 0.5) for depth in (2, 3, 4, 5)],
    ]


def test_accuracy_by_group_and_confusion_matrix(result):
    scores = [
        *[make_score_row(1, "a", [0] * 5, [0, 0, 1, 0, 0], group=7)] * 2,
        make_score_row(2, "a", [0] * 5, [1, 0, 0, 0, 0], group=7),
        make_score_row(3, "a", [1, 0, 0, 0, 0], [1, 0, 0, 0, 0]),
        (4, "a", "validation", 7, [0] * 5, None),
    ]
    assert [
        row[2:] for row in result(evaluation.accuracy_by_group, eval_scores=scores)
    ] == [
        (None, 1, [1.0] * 5),
        (7, 2, [0.5, 0.5, 0.0, 0.0, 0.0]),
    ]
    assert_close(
        [row[2:] for row in result(evaluation.confusion_by_level, eval_scores=scores)][
            :6
        ],
        [
            (1, 0, 0, 1, 0.5, 1.0),
            (1, 0, 1, 1, 0.5, 0.5),
            (1, 1, 1, 1, 1.0, 0.5),
            (2, 0, 0, 3, 1.0, 1.0),
            (3, 0, 0, 2, 2 / 3, 1.0),
            (3, 0, 1, 1, 1 / 3, 1.0),
        ],
    )


def test_compare_models(result):
    scores = [
        make_score_row(1, "a", [0] * 5, [0, 0, 0, 1, 0]),
        make_score_row(1, "B", [0] * 5, [0, 1, 0, 0, 0]),
        make_score_row(2, "a", [0] * 5, [1, 0, 0, 0, 0]),
        make_score_row(2, "B", [0] * 5, [0] * 5),
        make_score_row(3, "a", [0] * 5, [0] * 5),
    ]
    expected_counts = [
        (1, 1, 0, 0),
        (0, 1, 1, 0),
        (0, 1, 1, 0),
        (0, 1, 0, 1),
        (0, 1, 0, 1),
    ]
    assert result(evaluation.compare_models, eval_scores=scores) == [
        ("B", "a", "validation", depth, *row)
        for depth, row in enumerate(expected_counts, 1)
    ]


def test_best_checkpoint(result):
    def make_log(log_id, epoch, num_correct, split="validation"):
        return (
            log_id,
            1,
            epoch,
            split,
            0,
            10,
            1.0,
            [10, 10, num_correct, 0, 0],
            datetime(2024, 1, 1),
        )

    logs = [
        make_log(1, 0, 9),
        make_log(2, 0, 2),
        make_log(3, 1, 6),
        make_log(4, 2, 6),
        make_log(5, 3, 4),
    ]
    logs.append(make_log(6, 4, 10, "unseen_categories"))
    assert result(evaluation.best_checkpoint, training_logs=logs) == [
        (1, 4, 1, 0.6, 3, 0.4)
    ]
