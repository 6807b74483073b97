"""Test the projection forest index against brute-force nearest-neighbour search."""

import math
from statistics import fmean

import numpy as np
import pytest

from shelfmark.llm import queries
from shelfmark.llm.neighbours import ForestIndex
from shelfmark.llm.projection_forest import Forest, ForestShape
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_close, make_df, collect_sorted, read_stored_rows

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def exact_neighbours(vectors, query_ids, k=10):
    return [
        (query_id, rank, vec_id, distance)
        for query_id in query_ids
        for rank, (distance, vec_id) in enumerate(
            sorted(
                (math.dist(vector, vectors[query_id]), vec_id)
                for vec_id, vector in vectors.items()
                if vec_id != query_id and len(vector) == len(vectors[query_id])
            )[:k],
            1,
        )
    ]


def recall(actual, expected):
    retrieved_pairs = {row[:3:2] for row in actual}
    return fmean(row[:3:2] in retrieved_pairs for row in expected)


def test_recall_and_exact_scores_on_sample_embeddings(spark, large_dir):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in read_stored_rows(large_dir, "embeddings")
    }
    expected = exact_neighbours(
        vectors, sorted(key for key in vectors if key % 100 == 0)
    )
    actual = collect_sorted(queries.nearest_neighbours(spark, large_dir))
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert actual == sorted(actual, key=lambda row: (row[0], row[3], row[2]))
    for query_id, _, vec_id, score in actual:
        assert score == pytest.approx(
            math.dist(vectors[query_id], vectors[vec_id]), rel=1e-12
        )
    assert recall(actual, expected) >= 0.9


def test_search_across_shards_and_blocks_with_many_duplicate_vectors(spark, tmp_path):
    matrix = np.random.default_rng(0).normal(size=(6000, 16))
    matrix[::3] = matrix[0]
    vectors = dict(enumerate(matrix.tolist()))
    vectors_df = make_df(spark, VECTORS_SCHEMA, vectors.items())
    index = ForestIndex(spark, f"{tmp_path}/index")
    index.build(vectors_df, ForestShape(leaf_size=8), rows_per_shard=1500)
    actual = collect_sorted(
        index.search(vectors_df.filter("vec_id % 100 = 0"), queries_per_block=25)
    )
    expected = exact_neighbours(vectors, range(0, 6000, 100))

    shard_sizes = [
        num_rows
        for (num_rows,) in collect_sorted(spark.read.parquet(index.path), "rows")
    ]
    assert sum(shard_sizes) == 6000 and max(shard_sizes) < 1700
    assert recall(actual, expected) >= 0.9
    assert [row for row in actual if row[0] % 3 == 0] == [
        row for row in expected if row[0] % 3 == 0
    ]


def test_clustered_vectors_require_few_leaf_visits():
    rng = np.random.default_rng(0)
    matrix = rng.normal(np.repeat(rng.normal(size=(200, 32)), 40, axis=0), scale=1 / 9)
    forest = Forest.grow(np.arange(8000), matrix, ForestShape(), seed=1)
    assert forest.leaves_to_visit <= 32
    for row_idx in range(0, 8000, 400):
        assert (forest.nearest(matrix[row_idx], 10)[0] // 40 == row_idx // 40).all()


def test_handles_invalid_vectors_ties_duplicates_and_conflicting_columns(
    spark, tmp_path
):
    valid_vectors = {0: [1, 0], 7: [1, 2], 5: [1, -2], 2: [1e150, 0]}
    valid_vectors |= {3: [0.1, 2, 3], 4: [-1, 2, 3], 9: [1]}
    invalid_vectors = [
        None,
        [],
        [0, -0.0],
        [1, None],
        [1, math.nan],
        [-math.inf, 1],
        [math.nan] * 2,
    ]
    rows = [
        *valid_vectors.items(),
        (7, [1, 2]),
        (7, [9, 9]),
        (None, [1, 1]),
        *enumerate(invalid_vectors, 100),
    ]
    vectors_df = with_conflicting_columns(make_df(spark, VECTORS_SCHEMA, rows))
    index = ForestIndex(spark, f"{tmp_path}/index")
    index.build(vectors_df, rows_per_shard=6)
    assert_close(
        collect_sorted(index.search(vectors_df)),
        exact_neighbours(valid_vectors, sorted(valid_vectors)),
    )
    self_match_df = index.search(
        vectors_df.filter("vec_id = 5"), count=1, skip_own_id=False
    )
    assert collect_sorted(self_match_df) == [(5, 1, 5, 0.0)]
    assert collect_sorted(index.search(vectors_df.limit(0))) == []


def test_empty_index_returns_no_neighbours(spark, tmp_path):
    index = ForestIndex(spark, f"{tmp_path}/index")
    index.build(make_df(spark, VECTORS_SCHEMA, []))
    assert (
        collect_sorted(index.search(make_df(spark, VECTORS_SCHEMA, [(1, [1.0])]))) == []
    )
