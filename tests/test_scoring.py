"""Test tokenization, encoding and checkpoint scoring against row-wise reference implementations."""

from collections import defaultdict
from statistics import fmean

import numpy as np
import pytest

from shelfmark.model.encoders import encode_pretrained
from shelfmark.model.tokenizers import WordPieces
from shelfmark.plans import extraction_sql, preparation_sql, scoring, streams
from tests.brute_force import (
    ReferenceCheckpoint,
    cross_entropy,
    count_leading_true,
    get_targets,
)
from tests.support import (
    assert_close,
    make_df,
    sort_rows,
    collect_sorted,
    run_sql,
    settings,
    read_stored_rows,
)

SPECIAL_TOKENS = ("[PAD]", "[UNK]", "[CLS]", "[SEP]")


@pytest.fixture(scope="session")
def checkpoint(any_dir):
    return ReferenceCheckpoint(any_dir)


@pytest.fixture(scope="session")
def samples(any_dir):
    return sorted(
        read_stored_rows(any_dir, "labelled_samples"), key=lambda row: row["sample_id"]
    )


def group_by_split(samples):
    groups = defaultdict(list)
    for sample in samples:
        groups[sample["split_name"]].append(sample)
    return groups


def split_into_batches(rows):
    return [rows[start : start + 128] for start in range(0, len(rows), 128)]


def apply_to_ocr_texts(samples, *functions):
    return [
        (row["sample_id"], *(func(row["ocr"]) for func in functions)) for row in samples
    ]


@pytest.mark.parametrize("arrow_batch", [10_000, 7])
def test_logits_and_predictions(spark, any_dir, checkpoint, samples, arrow_batch):
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": arrow_batch}):
        actual = collect_sorted(scoring.score_texts(spark, any_dir))
    assert_close(
        actual, apply_to_ocr_texts(samples, checkpoint.logits, checkpoint.predicted)
    )


def test_metrics_per_split(spark, any_dir, checkpoint, samples):
    def evaluate_sample(sample, depth):
        targets = get_targets(sample)
        predicted = checkpoint.predicted(sample["ocr"])
        known_depth = count_leading_true(
            t < len(classes) - 1 for t, classes in zip(targets, checkpoint.levels)
        )
        capped_depth = min(depth, known_depth, 4)
        loss = cross_entropy(
            checkpoint.logits(sample["ocr"])[depth - 1], targets[depth - 1]
        )
        return loss, *(
            predicted[:levels] == targets[:levels] for levels in (depth, capped_depth)
        )

    expected = [
        (
            split,
            depth,
            len(rows),
            *map(fmean, zip(*(evaluate_sample(row, depth) for row in rows))),
        )
        for split, rows in sorted(group_by_split(samples).items())
        for depth in range(1, 6)
    ]
    assert_close(collect_sorted(scoring.evaluate_checkpoint(spark, any_dir)), expected)


def test_evaluation_rows_for_unseen_categories(spark, any_dir, checkpoint, samples):
    expected = []
    for batch_no, batch in enumerate(
        split_into_batches(group_by_split(samples)["unseen_categories"])
    ):
        label_pairs = [
            (checkpoint.predicted(row["ocr"]), get_targets(row)) for row in batch
        ]
        accuracies = [
            fmean(predicted[:k] == targets[:k] for predicted, targets in label_pairs)
            for k in range(1, 6)
        ]
        for row, (predicted, targets) in zip(batch, label_pairs):
            expected.append(
                (row["sample_id"], batch_no, predicted[0], targets[0], *accuracies)
            )
    assert_close(collect_sorted(scoring.evaluation_rows(spark, any_dir)), expected)


def test_box_plot_stats_for_unseen_categories(spark, any_dir, checkpoint, samples):
    results_by_class = defaultdict(list)
    for batch in split_into_batches(group_by_split(samples)["unseen_categories"]):
        correct = [
            checkpoint.predicted(row["ocr"])[0] == row["level_1"] for row in batch
        ]
        for row, is_correct in zip(batch, correct):
            results_by_class[row["level_1"]].append((fmean(correct), is_correct))

    expected = []
    for class_id, results in sorted(results_by_class.items()):
        accuracies, correct = zip(*results)
        q1, q2, q3 = np.percentile(accuracies, [25, 50, 75]).tolist()
        iqr_margin = 1.5 * (q3 - q1)
        inliers = [
            value for value in accuracies if q1 - iqr_margin <= value <= q3 + iqr_margin
        ]
        box_stats = (
            q1,
            q2,
            q3,
            min(inliers),
            max(inliers),
            len(accuracies) - len(inliers),
        )
        expected.append((class_id, len(accuracies), *box_stats, fmean(correct)))
    assert_close(collect_sorted(scoring.evaluation_report(spark, any_dir)), expected)


def test_recheck_machine_labels(spark, any_dir, checkpoint):
    unreviewed_rows = collect_sorted(
        run_sql(extraction_sql.UNREVIEWED_SIGHTINGS, any_dir)
    )
    expected = []
    for group, text_id, text, code in {
        row[:4] for row in unreviewed_rows if row[2] is not None
    }:
        predicted = checkpoint.code(checkpoint.predicted(text))
        matching_levels = (
            count_leading_true(left == right for left, right in zip(code, predicted))
            // 2
        )
        expected.append(
            (group, text_id, text, code, predicted, matching_levels, code == predicted)
        )
    assert_close(
        collect_sorted(scoring.recheck_machine_labels(spark, any_dir)),
        sort_rows(expected),
    )


def test_robustness_to_ocr_errors(spark, any_dir, checkpoint):
    pairs = [
        (checkpoint.predicted(variant), checkpoint.predicted(verified))
        for _, variant, verified in collect_sorted(
            run_sql(preparation_sql.CLEAN_VARIANTS, any_dir)
        )
    ]
    expected = []
    for depth in range(1, 6):
        num_matches = sum(left[:depth] == right[:depth] for left, right in pairs)
        expected.append(
            (
                depth,
                len(pairs),
                num_matches,
                num_matches / len(pairs) if pairs else None,
            )
        )
    assert_close(
        collect_sorted(scoring.misreading_robustness(spark, any_dir)), expected
    )


def test_stream_classifies_uncategorised_texts(spark, any_dir, checkpoint):
    uncategorised = {
        (
            row["mapping_group_id"],
            row["verified_ocr_value_id"],
            row["ocr_value_verified"],
        )
        for row in read_stored_rows(any_dir, "sub_ocrs")
        if row["category_code"] is None and row["ocr_value_verified"]
    }
    predictions = {key: checkpoint.predicted(key[2]) for key in uncategorised}
    expected = [(*key, ids, checkpoint.code(ids)) for key, ids in predictions.items()]
    assert_close(
        collect_sorted(streams.stream_classify_texts(spark, any_dir)),
        sort_rows(expected),
    )


def test_wordpiece_tokenizer_loads_vocabulary_file(spark, tmp_path):
    (tmp_path / "vocab.txt").write_text(
        "\r\n".join([*SPECIAL_TOKENS, "pan", "##es"]) + "\r\n"
    )
    tokenizer = WordPieces.from_file(spark, str(tmp_path / "vocab.txt"), length=6)
    tokenized_df = tokenizer.tokenize(
        make_df(spark, "ocr string", [("P\u00c1NES sal",)])
    )
    assert collect_sorted(tokenized_df.drop("ocr")) == [
        ([2, 4, 5, 1, 3, 0], [1, 1, 1, 1, 1, 0], 3)
    ]


def test_wordpiece_tokenizer_requires_special_tokens():
    with pytest.raises(ValueError, match=r"lack \[SEP\]"):
        WordPieces(SPECIAL_TOKENS[:3], (0, 1, 2))


def test_encode_pretrained_respects_hidden_size_and_batch_size(spark):
    def load_encoder():
        def encoder(ids, mask):
            hidden_states = np.repeat(ids[:, :, None], 768, axis=2)
            return (
                np.full((len(ids), 768), len(ids) <= 2) * mask.sum(axis=1)[:, None],
                hidden_states,
            )

        return encoder

    texts_df = make_df(
        spark, "n int, ocr string", [(n, "pan " * n or None) for n in range(5)]
    )
    tokenizer = WordPieces((*SPECIAL_TOKENS, "pan"), (0, 1, 2, 3, 9))
    encoded = collect_sorted(
        encode_pretrained(texts_df.coalesce(1), tokenizer, load_encoder, batch_size=2)
    )

    assert len(encoded) == 5
    for n, _, pooled, hidden_states in encoded:
        assert pooled == [n + 2] * 768
        assert hidden_states == [
            [token_id] * 768 for token_id in [2, *[9] * n, 3, *[0] * (30 - n)]
        ]
