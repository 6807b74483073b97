"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

import math
import re
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, concat_ws, lit

from shelfmark import bounded
from shelfmark.llm import jaccard_join, minhash, queries
from shelfmark.llm.components import connected_components, local_connected_components
from shelfmark.llm.jaccard_join import JaccardJoin
from shelfmark.llm.minhash import Similarity
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import (
    assert_close,
    make_df,
    collect_sorted,
    settings,
    read_stored_rows,
)
from tests.test_plans_at_scale import NO_BROADCAST_CONF, get_final_plan


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def brute_force_similar_pairs(texts):
    shingle_sets = sorted((doc_id, shingles(text)) for doc_id, text in texts.items())
    return [
        (left_id, right_id, len(left_set & right_set) / len(left_set | right_set))
        for (left_id, left_set), (right_id, right_set) in combinations(shingle_sets, 2)
        if not left_set.isdisjoint(right_set)
        and 5 * len(left_set & right_set) >= 4 * len(left_set | right_set)
    ]


def expected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    degrees = dict.fromkeys(nodes, 0)
    for left, right, *_ in edges:
        degrees[left] += 1
        degrees[right] += 1
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return [(node, min(components[node]), degrees[node]) for node in sorted(nodes)]


def apply_edits(text, seed, num_edits):
    words, rng = text.split(), Random(seed)
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{seed}"
    return " ".join(words)


def test_clusters_match_brute_force_on_sample_documents(spark, data_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_stored_rows(data_dir, "documents")
    }
    clusters_df = queries.near_duplicate_classes(spark, data_dir)
    assert collect_sorted(clusters_df) == expected_components(
        texts, brute_force_similar_pairs(texts)
    )


def test_clusters_near_duplicates_with_small_tiles_and_no_broadcast(spark, monkeypatch):
    monkeypatch.setattr(bounded, "BROADCAST_ROWS", 0)
    long_text_words = generate_text(3, 400).split()
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *[apply_edits(generate_text(1, 150), seed, seed % 4) for seed in range(120)],
        *[
            f"{generate_text(2, 60)} {generate_text(seed, 20)}"
            for seed in range(10, 50)
        ],
        *[" ".join(long_text_words[start : start + 100]) for start in range(0, 300, 8)],
        *[
            generate_text(4, 104),
            generate_text(4, 84),
            generate_text(4, 83),
            generate_text(5, 200_000),
            generate_text(5, 170_000).upper(),
        ],
    ]
    Random(0).shuffle(texts)
    join = JaccardJoin(
        with_conflicting_columns(documents(spark, texts)), texts_per_block=16
    )
    expected_pairs = brute_force_similar_pairs(dict(enumerate(texts)))
    assert collect_sorted(join.classes()) == expected_components(
        range(len(texts)), expected_pairs
    )

    duplicate_groups = expected_components(
        range(len(texts)), [pair for pair in expected_pairs if pair[2] == 1]
    )
    assert collect_sorted(join.representatives()) == [
        row[:2] for row in duplicate_groups
    ]
    representative_ids = {row[1] for row in duplicate_groups}
    assert_close(
        collect_sorted(join.links()),
        [pair for pair in expected_pairs if {*pair[:2]} <= representative_ids],
    )


def test_counts_dense_cluster_links_without_enumerating_pairs(spark, monkeypatch):
    input_row_counts = []

    def map_tiles_spy(members, *args, map_tiles=jaccard_join.map_tiles):
        input_row_counts.append(members.count())
        return map_tiles(members, *args)

    monkeypatch.setattr(jaccard_join, "map_tiles", map_tiles_spy)
    text_col = concat_ws(" ", lit(generate_text(1, 120)), "id").alias("text")
    clusters_df = JaccardJoin(
        spark.range(20_000).select(col("id").alias("doc_id"), text_col)
    ).classes()
    assert collect_sorted(clusters_df.groupBy("class_id", "n_links").count()) == [
        (0, 19_999, 20_000)
    ]
    assert max(input_row_counts) < 5 * 20_000


def test_shuffles_only_required_signatures_and_partitions_tiles_once(
    spark, monkeypatch
):
    plans = []

    def map_tiles_spy(*args, map_tiles=jaccard_join.map_tiles):
        plans.append(get_final_plan(map_tiles(*args)))
        return map_tiles(*args)

    monkeypatch.setattr(jaccard_join, "map_tiles", map_tiles_spy)
    texts = [
        *[generate_text(seed, 100) for seed in range(20)],
        f"{generate_text(0, 100)} end",
    ]
    with settings(spark, NO_BROADCAST_CONF):
        links_df = JaccardJoin(documents(spark, texts)).links()
        assert collect_sorted(links_df, "left_id", "right_id") == [(0, 20)]
    pruning_plan, verification_plan = plans
    assert re.search("BroadcastHashJoin .* LeftSemi", pruning_plan)
    assert not re.search("FileScan .*signature", verification_plan)
    for plan in plans:
        assert len(re.findall(r"Exchange hashpartitioning\((tile|bucket)", plan)) == 1


def test_duplicate_doc_id_matches_on_only_one_text(spark):
    first_text = generate_text(1, 100)
    second_text = generate_text(2, 100)
    duplicate_id_rows = [
        (1, first_text),
        (1, second_text),
        (1, second_text),
        (1, None),
        (1, ""),
    ]
    other_rows = [
        (2, f"{first_text} end"),
        (3, f"{second_text} end"),
        (None, f"{first_text} too"),
        (4, None),
        (5, " "),
    ]
    clusters_df = JaccardJoin(
        make_df(spark, DOCUMENTS_SCHEMA, duplicate_id_rows + other_rows)
    ).classes()
    assert collect_sorted(clusters_df) == [
        (1, 1, 1),
        (2, 1, 1),
        (3, 3, 0),
        (4, 4, 0),
        (5, 5, 0),
    ]


def test_deduplication_keeps_one_row_per_cluster(spark):
    first_text = generate_text(1, 100)
    second_text = generate_text(2, 100)
    rows = [
        (5, first_text),
        (3, f"{first_text} end"),
        (3, f"{first_text} end"),
        (7, second_text),
        (8, None),
        (9, None),
    ]
    docs_df = with_conflicting_columns(
        make_df(spark, DOCUMENTS_SCHEMA, [*rows, (None, second_text)])
    )
    deduplicated_df = JaccardJoin(docs_df).deduplicated()
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted(deduplicated_df, "doc_id", "text") == [
        (None, second_text),
        *rows[2:],
    ]


def test_handles_empty_input(spark):
    join = JaccardJoin(documents(spark, []))
    assert collect_sorted(join.deduplicated()) == collect_sorted(join.links()) == []


def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs():
    texts = [
        generate_text(seed, num_words)
        for seed in range(1000)
        for num_words in (104, 84, 44)
    ]
    signatures = minhash.signatures(*minhash.shingle_sets(pa.array(texts), 5), 256)
    base_indices = np.arange(0, len(texts), 3)
    assert len(
        minhash.prune_candidates(
            signatures, base_indices, base_indices + 1, Similarity()
        )[0]
    ) == len(base_indices)
    assert (
        len(
            minhash.prune_candidates(
                signatures, base_indices, base_indices + 2, Similarity()
            )[0]
        )
        == 0
    )
    match_rates = (signatures[base_indices] == signatures[base_indices + 1]).mean(
        axis=1
    )
    assert match_rates.mean() == pytest.approx(0.8, abs=0.005)
    assert match_rates.std() == pytest.approx(math.sqrt(0.8 * 0.2 / 256), rel=0.1)


def test_posterior_matches_numerical_integration():
    rates = np.linspace(0, 1, 200_001)
    density = rates**24 * (1 - rates) ** 8
    tail_probability = density[rates >= 0.8 + 0.2 / 256].sum() / density.sum()
    assert Similarity().posterior(32)[24] == pytest.approx(tail_probability, rel=1e-3)


def test_connected_components_on_path_and_star_graphs(spark):
    nodes = Random(0).sample(range(400), 400)
    edges = [
        *zip(nodes[:200], nodes[1:200]),
        *[(nodes[200], node) for node in nodes[201:380]],
    ]
    expected = [row[:2] for row in expected_components(nodes, edges)]
    edges_df = make_df(
        spark,
        "node bigint, root bigint",
        [(max(edge), min(edge)) for edge in edges * 2],
    )
    assert collect_sorted(connected_components(edges_df)) == [
        row for row in expected if row[0] != row[1]
    ]
    assert (
        list(enumerate(local_connected_components(400, *np.array(edges).T))) == expected
    )
