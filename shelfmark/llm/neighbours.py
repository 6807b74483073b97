"""Approximate nearest neighbour search by Euclidean distance, using random-projection forests.

Rows are hash-partitioned by id into shards of bounded size, so dense regions and duplicate vectors
cannot cause task skew. Each shard has its own forest. Queries are sent to every shard in blocks,
each shard returns its nearest rows by exact distance, and these are merged into a global top-k.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_max,
    array_min,
    col,
    explode,
    greatest,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from shelfmark.llm.projection_forest import Forest, ForestShape

ROWS_PER_SHARD = 16_384
QUERIES_PER_BLOCK = 16_384
_SHARD_SCHEMA = "width int, shard int, shards int, rows bigint, forest binary"
_NEIGHBOUR_SCHEMA = "query_id bigint, vec_id bigint, score double"


@dataclass(frozen=True)
class ForestIndex:
    """A vector index stored as a Parquet table with one row per shard.

    Both methods read ``vec_id`` and ``embedding`` and ignore other columns. Rows are excluded if
    the id is null or the vector is null, empty, zero or has a null or non-finite component.
    Duplicate ids keep the lexicographically smallest vector. Only vectors of the same dimension
    are compared.
    """

    spark: SparkSession
    path: str

    def build(
        self,
        vectors: DataFrame,
        shape: ForestShape = ForestShape(),
        rows_per_shard: int = ROWS_PER_SHARD,
        seed: int = 42,
    ) -> None:
        """Index all valid rows. Empty input gives an empty index. Fails if the index exists."""
        num_shards = max(1, math.ceil(vectors.count() / rows_per_shard))

        def build_shard(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
            ids, matrix = _deduplicate_vectors(rows)
            downcast = matrix.astype(np.float32)
            matrix = downcast if np.array_equal(downcast, matrix) else matrix
            forest = Forest.grow(ids, matrix, shape, seed + key[1].as_py())
            return pa.table(
                {
                    "width": [key[0]],
                    "shard": [key[1]],
                    "shards": pa.array([num_shards], pa.int32()),
                    "rows": [len(ids)],
                    "forest": [forest.to_bytes()],
                }
            )

        sharded = _filter_valid_vectors(vectors).withColumn(
            "shard", _hash_partition_id(num_shards)
        )
        forests = sharded.groupBy("width", "shard").applyInArrow(
            build_shard, _SHARD_SCHEMA
        )
        # Write one file per shard so that a reader never holds more than one forest in memory.
        forests.write.option("maxRecordsPerFile", 1).parquet(self.path)

    def search(
        self,
        queries: DataFrame,
        count: int = 10,
        skip_own_id: bool = True,
        queries_per_block: int = QUERIES_PER_BLOCK,
    ) -> DataFrame:
        """Find ``count`` approximate nearest neighbours per query, or all rows if there are fewer.

        Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``, the distance between the
        original vectors in double precision. Ties are broken by ascending ``vec_id``.
        """
        forests = self.spark.read.schema(_SHARD_SCHEMA).parquet(self.path)
        num_shards = forests.agg(F.max("shards")).first()[0] or 1
        num_blocks = max(1, math.ceil(queries.count() / queries_per_block))

        def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
            hits = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
            if shard.num_rows and block.num_rows:
                forest = Forest.from_bytes(shard["forest"][0].as_py())
                for query_id, query in zip(*_deduplicate_vectors(block)):
                    ids, distances = forest.nearest(query, count + skip_own_id)
                    top_k = np.flatnonzero((ids != query_id) | (not skip_own_id))[
                        :count
                    ]
                    hits.append(
                        (np.full(len(top_k), query_id), ids[top_k], distances[top_k])
                    )
            return pa.table(
                list(map(np.concatenate, zip(*hits))), ["query_id", "vec_id", "score"]
            )

        def explode_range(num_partitions: int) -> Column:
            return explode(sequence(lit(0), lit(num_partitions - 1)))

        tile_keys = ["width", "shard", "block"]
        query_blocks = _filter_valid_vectors(queries).withColumn(
            "block", _hash_partition_id(num_blocks)
        )
        candidates = (
            forests.withColumn("block", explode_range(num_blocks))
            .groupBy(*tile_keys)
            .cogroup(
                query_blocks.withColumn("shard", explode_range(num_shards)).groupBy(
                    *tile_keys
                )
            )
            .applyInArrow(search_shard, _NEIGHBOUR_SCHEMA)
        )
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy("score", "vec_id")
        )
        ranked = candidates.select("query_id", rank.alias("rank"), "vec_id", "score")
        return ranked.filter(col("rank") <= count)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    rows = vectors.select(
        col("vec_id").cast("bigint"), col("embedding").cast("array<double>")
    )
    # Spark sorts NaN above infinity, so checking the min and max catches any non-finite component.
    max_abs = greatest(F.abs(array_min("embedding")), F.abs(array_max("embedding")))
    has_no_nulls = size(array_compact("embedding")) == size("embedding")
    is_valid = (
        col("vec_id").isNotNull() & has_no_nulls & (max_abs > 0) & (max_abs < math.inf)
    )
    return rows.filter(is_valid).withColumn("width", size("embedding"))


def _hash_partition_id(num_partitions: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(num_partitions)).cast("int")


def _deduplicate_vectors(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct ids and the lexicographically smallest vector for each."""
    ids = rows["vec_id"].to_numpy()
    matrix = (
        rows["embedding"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
    )
    has_duplicates = len(np.unique(ids)) < len(ids)
    order = np.lexsort([*matrix.T[::-1], ids] if has_duplicates else [ids])
    first_indices = order[np.unique(ids[order], return_index=True)[1]]
    return ids[first_indices], matrix[first_indices]
