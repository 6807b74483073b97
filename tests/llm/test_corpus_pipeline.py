"""Test the corpus pipeline on synthetic documents that exercise each stage."""

from collections import Counter
from itertools import accumulate

import pytest

import corpus_pipeline
from shelfmark.workspace import materialize
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_text,
    with_conflicting_columns,
)
from tests.support import make_df, collect_sorted

CLEAN_DOCS = [(n, generate_text(n, 80), "en", "ab"[n % 4 == 0]) for n in range(40)]
EDGE_CASE_DOCS = [
    (100 + n, text, None, None) for n, text in enumerate(EDGE_CASE_TEXTS)
] + [(None, "no id at all")]
TOXIC_DOCS = [(50, f"{generate_text(50, 30)}. You are a worthless idiot.", "en", "a")]
DUPLICATE_DOCS = [
    (60, generate_text(1, 80), "en", "b"),
    (61, generate_text(2, 78), "en", "a"),
    CLEAN_DOCS[3],
]
CONTAMINATED_DOCS = [
    (70, f"{generate_text(70, 60)} {generate_text(1000, 20)}", "en", "a")
]


@pytest.fixture
def folder(spark, tmp_path):
    benchmark_df = make_df(
        spark, "item_id bigint, text string", [(1, generate_text(1000, 30))]
    )
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    labels_df = make_df(
        spark, "doc_id bigint, toxic int", [(row[0], 0) for row in CLEAN_DOCS]
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    return str(tmp_path)


def test_each_stage_removes_only_expected_documents(spark, folder):
    docs_df = with_conflicting_columns(
        make_df(
            spark,
            DOCUMENTS_SCHEMA,
            CLEAN_DOCS
            + EDGE_CASE_DOCS
            + TOXIC_DOCS
            + DUPLICATE_DOCS
            + CONTAMINATED_DOCS,
        )
    )
    results = [docs_df]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], folder)))
    *filtered_counts, mixed_counts, stored_counts = [
        Counter(row[0] for row in collect_sorted(df)) for df in results[1:]
    ]

    expected = [
        CLEAN_DOCS + EDGE_CASE_DOCS + DUPLICATE_DOCS + CONTAMINATED_DOCS,
        CLEAN_DOCS + EDGE_CASE_DOCS + CONTAMINATED_DOCS,
        CLEAN_DOCS + EDGE_CASE_DOCS,
    ]
    assert filtered_counts == [Counter(row[0] for row in rows) for rows in expected]
    assert all(df.columns == docs_df.columns for df in results[:-1])
    assert (
        set(mixed_counts) < set(filtered_counts[-1]) and max(mixed_counts.values()) == 3
    )
    assert stored_counts == mixed_counts
    starts, lengths = zip(*collect_sorted(results[-1], "start", "n_tokens"))
    assert list(starts) == list(accumulate(lengths[:-1], initial=0))


def test_pipeline_handles_empty_corpus(spark, folder):
    make_df(spark, DOCUMENTS_SCHEMA, []).write.parquet(f"{folder}/documents.parquet")
    result_df = corpus_pipeline.run(spark, folder)
    assert (result_df.columns, result_df.count()) == (
        ["doc_id", "start", "n_tokens", "ids_crc32"],
        0,
    )
