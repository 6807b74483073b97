"""Compare winnowing-based decontamination with brute-force n-gram matching."""

import re
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfmark import bounded
from shelfmark.llm import queries, queries_sql
from shelfmark.llm.winnowing import (
    FingerprintIndex,
    HashedTexts,
    benchmark_overlap,
    decontaminate,
)
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql, make_df, sort_rows, collect_sorted

BENCHMARK_SCHEMA = "item_id bigint, text string"


def tokenize_words(text):
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def matched_word_positions(text, item, window=13):
    words, item = tokenize_words(text), tokenize_words(item)
    width = min(len(item), window)
    ngrams = {item[pos : pos + width] for pos in range(len(item) - width + 1)}
    starts = [pos for pos in range(len(words)) if words[pos : pos + width] in ngrams]
    return {pos + offset for pos in starts for offset in range(width)}


def expected_row(doc_id, text, items):
    matches = [(item_id, matched_word_positions(text, item)) for item_id, item in items]
    n_words = len(tokenize_words(text))
    n_hit = len({pos for _, positions in matches for pos in positions})
    ids = sorted(
        {
            str(item_id)
            for item_id, positions in matches
            if positions and item_id is not None
        }
    )
    return doc_id, n_words, n_hit, ids, n_hit > 0 and 20 * n_hit >= n_words


def test_contamination_matches_sql_on_sample_documents(spark, data_dir):
    result = queries.benchmark_contamination(spark, data_dir)
    assert_matches_sql(result, queries_sql.BENCHMARK_CONTAMINATION, data_dir)


REPETITIVE_TEXTS = st.lists(
    st.lists(st.sampled_from("aaab"), max_size=40).map(" ".join), max_size=4
)


@settings(deadline=None, max_examples=300)
@given(REPETITIVE_TEXTS, REPETITIVE_TEXTS, st.integers(1, 13))
def test_finds_all_shared_ngrams_despite_hash_ties(texts, items, window):
    item_ids = pa.array(range(len(items)), pa.int64())
    index = FingerprintIndex(item_ids, pa.array(items, pa.string()), window)
    for text, overlap in zip(
        texts, index.overlap(pa.array(texts, pa.string())).to_pylist()
    ):
        for item_id, item in enumerate(items):
            item_spans = [
                span for span in overlap["spans"] if span["item_id"] == str(item_id)
            ]
            covered = [
                pos for span in item_spans for pos in range(span["start"], span["end"])
            ]
            assert sorted(covered) == sorted(matched_word_positions(text, item, window))


def test_winnowing_selects_about_a_quarter_of_hashes():
    _, positions = HashedTexts.of(pa.array([generate_text(0, 20_000)])).winnow(13)
    assert (
        len(positions) == pytest.approx(5_000, rel=0.05)
        and np.diff(positions).max() <= 7
    )


@pytest.mark.parametrize("broadcast_rows", [1000, 0], ids=["in tasks", "by shuffle"])
def test_handles_partial_matches_edge_cases_and_column_conflicts(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(bounded, "BROADCAST_ROWS", broadcast_rows)
    items = [
        (n, generate_text(n, n_words))
        for n, n_words in enumerate([40, 13, 12, 5, 3], 8)
    ]
    items += [items[0], (20, items[0][1]), (None, generate_text(30, 15))]
    items += [(21, None), (22, "?!"), (23, "柚子")]
    rng = Random(0)
    texts = [*EDGE_CASE_TEXTS, f"{generate_text(1, 100_000)} {generate_text(9, 13)}"]
    texts += [
        f"{generate_text(2, n_words)} {generate_text(9, 13)}" for n_words in (247, 248)
    ]
    for seed in range(60):
        words = (rng.choice(items)[1] or "").upper().split()
        passage = ", ".join(words[rng.randrange(2) :][: rng.choice([12, 13, 30])])
        texts.append(
            f"{generate_text(100 + seed, seed * 5)}\n{passage}.{passage * (seed % 2)}"
        )
    rows = [
        *enumerate(texts),
        (None, generate_text(9, 13)),
        *[(-1, generate_text(8, 20))] * 2,
    ]
    documents_df = with_conflicting_columns(make_df(spark, DOCUMENTS_SCHEMA, rows))
    benchmark_df = with_conflicting_columns(make_df(spark, BENCHMARK_SCHEMA, items))

    expected = sort_rows(expected_row(*row, items) for row in rows)
    overlap_df = benchmark_overlap(documents_df, benchmark_df)
    assert (
        collect_sorted(
            overlap_df, "doc_id", "n_words", "n_hit", "item_ids", "contaminated"
        )
        == expected
    )
    clean_df = decontaminate(documents_df, benchmark_df)
    assert clean_df.columns == documents_df.columns
    assert collect_sorted(clean_df, "doc_id", "spans") == [
        (row[0], "mine") for row in expected if not row[4]
    ]


def test_handles_empty_inputs(spark):
    benchmark_df = make_df(spark, BENCHMARK_SCHEMA, [(1, "a")])
    assert collect_sorted(benchmark_overlap(documents(spark, []), benchmark_df)) == []
    overlap_df = benchmark_overlap(documents(spark, ["a b"]), benchmark_df.limit(0))
    assert collect_sorted(overlap_df, "n_words", "n_hit", "contaminated") == [
        (2, 0, False)
    ]
