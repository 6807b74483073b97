"""Test k-nearest-neighbour quality scoring and training example sampling."""

import zlib
from statistics import fmean

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from shelfmark.llm import queries
from shelfmark.llm.labelled import Examples, SampleLimits, sample_examples
from shelfmark.llm.quality import QualityModel, score_quality
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import make_df, collect_sorted, read_stored_rows

LABELS_SCHEMA = "doc_id bigint, quality int"


def generate_corrupted_text(seed):
    """Generate low-quality text by inserting noise characters between words."""
    return generate_text(seed, 40).replace(" ", "### ")


@pytest.fixture(scope="module")
def model():
    texts = [generate_text(seed, 40) for seed in range(30)] + [
        generate_corrupted_text(seed) for seed in range(30, 40)
    ]
    return QualityModel.fit(
        Examples(pa.array(texts), np.repeat([1, 0], [30, 10])), neighbours=5
    )


def test_held_out_predictions_match_labels(spark, data_dir):
    labels = {
        row["doc_id"]: row["quality"] for row in read_stored_rows(data_dir, "labels")
    }
    rows = collect_sorted(queries.quality_scores(spark, data_dir))
    assert len(rows) == len(read_stored_rows(data_dir, "documents"))
    for doc_id, held_out, score, predicted in rows:
        assert held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= score <= 1 and predicted == (score >= 0.3)
    for label in (0, 1):
        held_out = [row for row in rows if row[1] and labels.get(row[0]) == label]
        assert fmean(row[3] == label for row in held_out) > 0.9


def test_scores_match_weighted_vote_of_exact_neighbours(model):
    texts = pa.array(
        [
            f"{generate_text(seed, 3 * seed)} {generate_corrupted_text(seed)}"
            for seed in range(1, 40)
        ]
    )
    for vector, score in zip(model.embed(texts), model.score(texts)):
        neighbours = sorted(zip(model.vectors @ vector, model.labels), reverse=True)[:5]
        weights, votes = zip(
            *[(similarity**model.sharpness, label) for similarity, label in neighbours]
        )
        assert score == pytest.approx(fmean(votes, weights), abs=1e-8)


def test_score_includes_all_tied_neighbours():
    examples = Examples(pa.array([generate_text(0, 20)] * 4), np.array([1, 0, 0, 0]))
    assert (
        QualityModel.fit(examples, neighbours=1).score(examples.texts).tolist()
        == [0.25] * 4
    )


def test_handles_edge_case_texts_duplicates_and_conflicting_columns(spark, model):
    texts = [*EDGE_CASE_TEXTS, generate_text(99, 300_000), generate_corrupted_text(98)]
    docs_df = with_conflicting_columns(documents(spark, texts))
    scored_df = score_quality(docs_df.union(docs_df), model)
    scores = [score for _, score in collect_sorted(scored_df, "doc_id", "score")]
    assert scored_df.columns == docs_df.columns
    assert scores[::2] == scores[1::2] and all(0 <= score <= 1 for score in scores)
    assert scores[:8] == [0.75] * 8 and scores[-3:-1] == [1.0, 0.0]


def test_handles_empty_input_and_empty_training_set(spark, model):
    assert collect_sorted(score_quality(documents(spark, []), model)) == []
    empty_examples = sample_examples(
        documents(spark, ["a"]), make_df(spark, LABELS_SCHEMA, []), "quality"
    )
    scored_df = score_quality(
        documents(spark, ["a", None]), QualityModel.fit(empty_examples)
    )
    assert collect_sorted(scored_df, "score") == [(0.5,), (0.5,)]


def test_sampling_respects_limits_regardless_of_partitioning(spark):
    docs_df = documents(spark, [f"{doc_id:03d} ten by" for doc_id in range(100)])
    labels_df = docs_df.select("doc_id", (col("doc_id") % 2).alias("quality"))
    row_limited = sample_examples(
        docs_df, labels_df, "quality", SampleLimits(max_rows=20)
    )
    byte_limited = sample_examples(
        docs_df.repartition(7), labels_df, "quality", SampleLimits(max_bytes=55)
    )
    assert len(row_limited.texts) == 20 and byte_limited.texts == row_limited.texts[:5]
    assert [
        int(text[:3]) % 2 for text in row_limited.texts.to_pylist()
    ] == row_limited.labels.tolist()


def test_sampling_drops_null_ids_and_labels_and_deduplicates_by_id(spark):
    docs_df = make_df(
        spark, DOCUMENTS_SCHEMA, [(1, "a"), (1, "b"), (2, None), (3, "c"), (None, "d")]
    )
    labels_df = make_df(
        spark, LABELS_SCHEMA, [(1, 0), (1, 1), (2, 0), (3, None), (None, 1), (9, 1)]
    )
    texts, labels = sample_examples(
        with_conflicting_columns(docs_df), labels_df, "quality"
    )
    assert sorted(zip(texts.to_pylist(), labels)) == [("", 0), ("b", 1)]


def test_training_set_excludes_held_out_documents(spark, tmp_path):
    docs_df = documents(spark, [str(doc_id) for doc_id in range(50)])
    docs_df.select("doc_id", lit(1).alias("quality")).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    texts = queries.training_examples(
        docs_df, str(tmp_path), "quality"
    ).texts.to_pylist()
    assert sorted(map(int, texts)) == [
        n for n in range(50) if zlib.crc32(b"%d" % n) % 5
    ]
