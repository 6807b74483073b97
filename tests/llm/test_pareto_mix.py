"""Test per-source targets, upsampling and weighted sampling in the source mix."""

import re
from collections import Counter, defaultdict
from itertools import cycle
from statistics import fmean

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from shelfmark import bounded
from shelfmark.llm import queries
from shelfmark.llm.pareto_mix import ParetoMix, round_robin_weights, named_weights
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import make_df, collect_sorted, read_stored_rows


def expected_targets(source_sizes):
    sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights, targets, remaining_budget = (
        dict(zip(sources, cycle([1, 2, 3]))),
        {},
        sum(source_sizes.values()),
    )
    while True:
        allocations = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped_sources = [
            source
            for source in allocations
            if allocations[source] > 3 * source_sizes[source]
        ]
        if not capped_sources:
            return targets | allocations
        for source in capped_sources:
            targets[source] = 3 * source_sizes[source]
            remaining_budget -= targets[source]
            del weights[source]


def assert_meets_targets(decisions, rows):
    word_counts = defaultdict(list)
    for _, text, _, source in rows:
        word_counts[source].append(len(re.findall(r"[^\x20\x09-\x0D]+", text or "")))
    targets = expected_targets(
        {source: sum(counts) for source, counts in word_counts.items()}
    )
    for source, target in targets.items():
        source_decisions = [row for row in decisions if row.source == source]
        assert sorted(row.size for row in source_decisions) == sorted(
            word_counts[source]
        )
        for row in source_decisions:
            assert (row.source_size, row.target) == (
                sum(word_counts[source]),
                pytest.approx(target),
            )
            assert row.taken == row.copies * row.size and 0 <= row.copies <= 3
        assert (
            max(row.copies for row in source_decisions)
            - min(row.copies for row in source_decisions)
            <= 1
        )
        assert (
            abs(sum(row.taken for row in source_decisions) - target)
            <= max(word_counts[source]) / 2 + 1e-6
        )


def test_mix_meets_targets_on_sample_documents(spark, data_dir):
    rows = [tuple(row.values())[:4] for row in read_stored_rows(data_dir, "documents")]
    assert_meets_targets(queries.source_mix(spark, data_dir).collect(), rows)


def test_handles_capped_edge_case_and_skewed_sources_regardless_of_partitioning(
    spark, monkeypatch
):
    doc_counts = {
        "hot": 600,
        "Z": 4,
        "a": 60,
        "é": 90,
        "\uffff": 150,
        "🍋": 200,
        "": 1,
        None: 100,
    }
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    rows = [
        (n, generate_text(n, 1 + n % 30), "en", source)
        for n, source in enumerate(sources)
    ]
    rows += [(None, text, None, "hot") for text in EDGE_CASE_TEXTS] + [
        (-1, None, None, "wordless")
    ] * 2
    docs_df = with_conflicting_columns(make_df(spark, DOCUMENTS_SCHEMA, rows))

    mix = ParetoMix(docs_df, round_robin_weights([1, 2, 3]))
    decisions = mix.decisions().collect()
    assert_meets_targets(decisions, rows)
    assert mix.documents().columns == docs_df.columns
    copy_counts = Counter(row.doc_id for row in decisions for _ in range(row.copies))

    monkeypatch.setattr(bounded, "BROADCAST_ROWS", 0)
    repartitioned_mix = ParetoMix(
        docs_df.repartition(5), round_robin_weights([1, 2, 3])
    )
    assert (
        Counter(
            doc_id
            for (doc_id,) in collect_sorted(repartitioned_mix.documents(), "doc_id")
        )
        == copy_counts
    )


def test_sampling_rates_match_inclusion_probabilities(spark):
    docs_df = spark.range(30_000).selectExpr(
        "id AS doc_id", "'' AS text", "'a' AS source"
    )
    size_col = F.pow(3, col("doc_id") % 3)
    weights = named_weights({"a": 1})
    mix = ParetoMix(
        docs_df, weights, share=1.4, size=size_col, priority=lambda size: size
    )
    decisions = mix.decisions().collect()
    assert abs(sum(row.taken for row in decisions) - 1.4 * 130_000) <= 4.5
    for doc_size in (1, 3, 9):
        size_decisions = [row for row in decisions if row.size == doc_size]
        assert size_decisions[0].chance == pytest.approx(doc_size * 0.4 * 13 / 91)
        assert fmean(row.copies - 1 for row in size_decisions) == pytest.approx(
            size_decisions[0].chance, abs=0.015
        )


def test_fixed_size_sample_excludes_source_without_weight(spark):
    rows = [(n, "text", "en", "abc"[n % 3]) for n in range(300)]
    weights = named_weights({"a": 1, "b": 7})
    mix = ParetoMix(
        make_df(spark, DOCUMENTS_SCHEMA, rows), weights, share=0.8, size=lit(1)
    )
    assert collect_sorted(mix.documents().groupBy("source").count()) == [
        ("a", 30),
        ("b", 210),
    ]
    assert collect_sorted(mix.sources(), "source", "certain_copies") == [
        ("a", 0),
        ("b", 2),
        ("c", 0),
    ]


def test_handles_empty_input(spark):
    mix = ParetoMix(documents(spark, []), round_robin_weights([1, 2, 3]))
    assert collect_sorted(mix.decisions()) == collect_sorted(mix.documents()) == []
