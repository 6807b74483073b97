"""Split LSH buckets into tiles of bounded size and compare the candidate pairs in each tile.

Each bucket is split into blocks, and a tile is a pair of blocks. A tile's candidate pairs are only
materialized as arrays within a single task.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    ceil,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from shelfmark.bounded import measure
from shelfmark.llm import minhash
from shelfmark.llm.components import local_connected_components
from shelfmark.llm.minhash import Similarity
from shelfmark.llm.words import utf8_bytes
from shelfmark.operators.joins import lookup_join

TILE_KEY = ["bucket", "left_block", "right_block"]
_ROWS_PER_BATCH = 50_000


@dataclass(frozen=True)
class Tile:
    """A tile's members, sorted by id, and the candidate pairs that remain after pruning."""

    key: dict
    members: pa.StructArray
    left: np.ndarray
    right: np.ndarray
    threshold: float

    def paired_members(self) -> dict:
        """Return members of any candidate pair, with their tile key but without signatures."""
        is_paired = np.zeros(len(self.members), bool)
        is_paired[self.left] = is_paired[self.right] = True
        n_rows = np.count_nonzero(is_paired)
        return {
            "bucket": np.full(n_rows, self.key["bucket"], np.int64),
            "left_block": np.full(n_rows, self.key["left_block"], np.int32),
            "right_block": np.full(n_rows, self.key["right_block"], np.int32),
            "doc_id": self._column("doc_id")[is_paired],
            "block": self._column("block")[is_paired],
            "copies": self._column("copies")[is_paired],
            "clique": self._column("clique")[is_paired],
        }

    def link_counts(self) -> dict:
        """Return each linked member's root and number of linked documents, including copies.

        The root is the smallest id in the member's connected component within this tile.
        """
        left, right, _ = self._verified()
        ids = self._column("doc_id")
        copies = self._column("copies")
        links = np.bincount(np.r_[left, right], copies[np.r_[right, left]], len(ids))
        roots = local_connected_components(len(ids), left, right)
        is_linked = links > 0
        return {
            "doc_id": ids[is_linked],
            "root": ids[roots[is_linked]],
            "links": links[is_linked].astype(np.int64),
        }

    def link_pairs(self) -> dict:
        """Return each verified pair and its Jaccard similarity, with the smaller id first."""
        left, right, jaccard = self._verified()
        left_ids, right_ids = np.sort(
            self._column("doc_id")[np.stack([left, right])], axis=0
        )
        return {"left_id": left_ids, "right_id": right_ids, "jaccard": jaccard}

    def _column(self, name: str) -> np.ndarray:
        return self.members.field(name).to_numpy()

    def _verified(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        shingle_sets = self.members.field("shingles")
        sizes = shingle_sets.value_lengths().to_numpy()
        shingles = shingle_sets.flatten().to_numpy()
        jaccard = minhash.jaccard(sizes, shingles, self.left, self.right)
        is_link = jaccard >= self.threshold
        return self.left[is_link], self.right[is_link], jaccard[is_link]


def assign_single_tile(members: DataFrame) -> DataFrame:
    """Assign ``(bucket, doc_id)`` rows to one tile per bucket, for buckets that fit in a block."""
    block_cols = [lit(0).alias(name) for name in ("left_block", "right_block", "block")]
    return members.select("bucket", "doc_id", *block_cols)


def assign_multiple_tiles(members: DataFrame) -> DataFrame:
    """Assign ``(bucket, doc_id, clique, load)`` rows to tiles, where a load of 1 fills a block.

    Each bucket's largest clique gets dedicated blocks, which need not be compared with each other.
    For a bucket dominated by one clique, the tile count thus grows linearly, not quadratically.
    """
    remaining_blocks = ceil(F.sum("load") - F.max("load")).cast("int")
    layouts = measure(
        members.groupBy("bucket", "clique")
        .agg(F.sum("load").alias("load"))
        .groupBy("bucket")
        .agg(
            F.max(struct("load", "clique"))["clique"].alias("largest"),
            ceil(F.max("load")).cast("int").alias("clique_blocks"),
            remaining_blocks.alias("other_blocks"),
        )
    )
    in_largest = col("clique") == col("largest")
    salt = xxhash64("doc_id", "bucket")
    n_clique = col("clique_blocks")
    n_other = col("other_blocks")
    block = when(in_largest, n_other + pmod(salt, n_clique)).otherwise(
        pmod(salt, n_other)
    )
    replicas = array_repeat(
        lit(0), when(in_largest, n_other).otherwise(n_other + n_clique)
    )
    paired_block = explode(transform(replicas, lambda _, index: index))
    return (
        lookup_join(members, layouts.for_join(), ["bucket"])
        .select(
            "bucket",
            "doc_id",
            block.cast("int").alias("block"),
            paired_block.alias("met"),
        )
        .withColumn("left_block", least("block", "met"))
        .withColumn("right_block", greatest("block", "met"))
        .drop("met")
    )


def map_tiles(
    members: DataFrame,
    similarity: Similarity,
    report: Callable[[Tile], dict],
    schema: str,
) -> DataFrame:
    """Group members by tile, prune candidate pairs, and return the columns built by ``report``.

    ``members`` must have ``block``, ``signature`` and ``clique`` columns. Pairs within the same
    clique are skipped.
    """

    def process_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for key, group in zip(batch["tile"].to_pylist(), batch["members"]):
                group, band = group.values, key["bucket"] % similarity.bands
                signatures = utf8_bytes(group.field("signature"))[0].reshape(
                    len(group), -1
                )
                block, clique = (
                    group.field(name).to_numpy() for name in ("block", "clique")
                )
                masks = block == key["left_block"], block == key["right_block"]
                left, right = minhash.first_collision_pairs(
                    signatures, *masks, band, similarity.band_width
                )
                cross_clique = clique[left] != clique[right]
                left, right = minhash.prune_candidates(
                    signatures, left[cross_clique], right[cross_clique], similarity
                )
                if len(left):
                    yield report(Tile(key, group, left, right, similarity.threshold))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending, pending_rows = [], 0
        for columns in process_tiles(batches):
            pending.append(pa.record_batch(columns))
            pending_rows += pending[-1].num_rows + 1
            if pending_rows >= _ROWS_PER_BATCH:
                yield pa.concat_batches(pending)
                pending, pending_rows = [], 0
        if pending:
            yield pa.concat_batches(pending)

    fields = ["doc_id", *members.drop("doc_id", *TILE_KEY).columns]
    # Use a struct key: Spark drops constant block numbers from a multi-column key, which causes
    # an extra shuffle.
    keyed = members.select(struct(*TILE_KEY).alias("tile"), *fields)
    # Tiles are compute-heavy for their size in bytes, so AQE must not coalesce the partitions.
    n_partitions = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tiles = keyed.repartition(n_partitions, "tile").groupBy("tile")
    tiles = tiles.agg(sort_array(collect_list(struct(*fields))).alias("members"))
    return tiles.mapInArrow(process_partition, schema)
