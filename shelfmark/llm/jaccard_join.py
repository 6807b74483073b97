"""Jaccard similarity self-join on word shingles, with Bayesian candidate pruning.

1. Compute a MinHash signature for each text and deduplicate texts with identical shingle sets.
2. Assign texts to LSH buckets by signature band. Oversized buckets are split into tiles, so the
   work per task is bounded regardless of how many texts are similar.
3. Within each tile, compare signatures incrementally and prune pairs that are unlikely to match.
4. Re-read only the texts in the remaining candidate pairs and verify their exact similarity.
5. Emit a link count and one spanning edge per text from each tile. Pairs are only materialized as
   rows on request.

Jaccard distance satisfies the triangle inequality, so all texts within half the maximum distance
of an oversized bucket's centre form a clique. Its links are counted without enumerating pairs.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_union,
    bit_xor,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    min_by,
    row_number,
    shiftrightunsigned,
    size,
    struct,
    substring,
    xxhash64,
)

from shelfmark.bounded import measure
from shelfmark.llm import minhash
from shelfmark.llm.arrays import list_array, lengths_to_offsets
from shelfmark.llm.components import connected_components
from shelfmark.llm.minhash import Similarity
from shelfmark.llm.tiles import (
    Tile,
    assign_multiple_tiles,
    assign_single_tile,
    map_tiles,
)
from shelfmark.llm.words import map_texts
from shelfmark.operators.joins import lookup_join
from shelfmark.workspace import materialize, materialize_observed

TEXTS_PER_BLOCK = 1_024
SHINGLES_PER_BLOCK = 500_000
_SKETCH_SCHEMA = "struct<digest:binary,size:bigint,signature:binary>"
_SHINGLES_SCHEMA = "struct<digest:binary,shingles:array<bigint>,signature:binary>"
_TILE_ASSIGNMENT_SCHEMA = (
    "bucket bigint, left_block int, right_block int, "
    "doc_id bigint, block int, copies bigint, clique bigint"
)


class JaccardJoin:
    """Find near-duplicate links and clusters among the full texts of ``(doc_id, text)``.

    There are no false positives. The false negative rate is about 1 in 100,000 at the threshold
    and far lower for more similar pairs. The threshold is inclusive.

    Null texts and texts with no words have no links. A text shorter than one shingle is linked to
    texts with the same words. Rows sharing an id are treated as one document, with the text chosen
    by digest if they differ. Rows with a null id are excluded, and other columns are ignored.
    Empty input produces empty results.
    """

    def __init__(
        self,
        documents: DataFrame,
        similarity: Similarity = Similarity(),
        texts_per_block: int = TEXTS_PER_BLOCK,
    ):
        self._documents = documents
        self._similarity = similarity
        self._texts = documents.select(col("doc_id").cast("bigint"), "text").filter(
            col("doc_id").isNotNull()
        )
        sketch = map_texts(
            lambda texts: _sketches(texts, similarity), col("text"), _SKETCH_SCHEMA
        )
        self._sketches = materialize(
            self._texts.select("doc_id", sketch.alias("sketch"))
            .groupBy("doc_id")
            .agg(F.max("sketch").alias("sketch"))
            .select("doc_id", "sketch.*")
        )
        self._distinct = materialize(
            self._sketches.filter(col("size") > 0)
            .groupBy("digest", "size", "signature")
            .agg(F.min("doc_id").alias("doc_id"), count("*").alias("copies"))
        )
        self._members, metrics = materialize_observed(
            self._in_shared_buckets(texts_per_block), crowded=count_if("is_crowded")
        )
        self._has_crowds = metrics["crowded"] > 0

    def classes(self) -> DataFrame:
        """Return the ``class_id`` and ``n_links`` of each ``doc_id``.

        ``class_id`` is the minimum id in the document's connected component. ``n_links`` counts the
        other documents that meet the similarity threshold, including exact duplicates.
        """
        cliques = self._cliques() if self._has_crowds else None
        schema = "doc_id bigint, root bigint, links bigint"
        link_counts = self._verified(Tile.link_counts, schema, cliques)
        link_counts = materialize(
            link_counts if cliques is None else link_counts.union(cliques)
        )
        roots = connected_components(
            link_counts.filter(col("root") != col("doc_id")).selectExpr(
                "doc_id AS node", "root"
            )
        )
        clusters = (
            self._distinct.join(
                link_counts.groupBy("doc_id").sum("links"), "doc_id", "left"
            )
            .join(roots.toDF("doc_id", "root"), "doc_id", "left")
            .select(
                "digest",
                coalesce("root", "doc_id").alias("class_id"),
                (coalesce("sum(links)", lit(0)) + col("copies") - 1).alias("n_links"),
            )
            .filter(col("n_links") > 0)
        )
        return lookup_join(
            self._sketches.select("doc_id", "digest"), clusters, ["digest"]
        ).select(
            "doc_id",
            coalesce("class_id", "doc_id").alias("class_id"),
            coalesce("n_links", lit(0)).alias("n_links"),
        )

    def links(self) -> DataFrame:
        """Return links between representatives: ``left_id`` < ``right_id``, and ``jaccard``."""
        return self._verified(
            Tile.link_pairs, "left_id bigint, right_id bigint, jaccard double"
        )

    def representatives(self) -> DataFrame:
        """Map each ``doc_id`` to its ``representative``, the minimum id with the same shingles."""
        min_ids = self._distinct.select("digest", col("doc_id").alias("least"))
        joined = lookup_join(
            self._sketches.select("doc_id", "digest"), min_ids, ["digest"]
        )
        return joined.select(
            "doc_id", coalesce("least", "doc_id").alias("representative")
        )

    def deduplicated(self) -> DataFrame:
        """Return the input row with the minimum id in each cluster, plus rows with a null id."""
        classes = self.classes()
        duplicates = measure(
            classes.filter(col("doc_id") != col("class_id")).select("doc_id")
        )
        packed = self._documents.select(
            col("doc_id").cast("bigint"), struct("*").alias("row")
        )
        id_window = Window.partitionBy("doc_id").orderBy(col("row.text").desc())
        deduplicated = (
            packed.filter(col("doc_id").isNotNull())
            .withColumn("place", row_number().over(id_window))
            .filter(col("place") == 1)
            .join(duplicates.for_join(), "doc_id", "left_anti")
        )
        return deduplicated.select("row.*").union(
            self._documents.filter(col("doc_id").isNull())
        )

    def _in_shared_buckets(self, texts_per_block: int) -> DataFrame:
        """Return each text's non-singleton buckets and its ``load`` as a fraction of a block."""
        width = self._similarity.band_width
        bands = self._similarity.bands

        def compute_bucket_id(band: int) -> Column:
            band_hash = xxhash64(substring("signature", band * width + 1, width))
            return shiftrightunsigned(band_hash, 16) * bands + band

        load = greatest(lit(1 / texts_per_block), col("size") / SHINGLES_PER_BLOCK)
        members = self._distinct.select(
            "doc_id",
            least(load, lit(1.0)).alias("load"),
            explode(array(*map(compute_bucket_id, range(bands)))).alias("bucket"),
        )
        shared_buckets = (
            members.groupBy("bucket")
            .agg(
                count("*").alias("texts"),
                (F.sum("load") > 1).alias("is_crowded"),
                F.min("doc_id").alias("least"),
                bit_xor(xxhash64("doc_id")).alias("roster"),
            )
            .filter(col("texts") > 1)
            # Among buckets with identical members, only the earliest can be a first collision.
            .groupBy("texts", "is_crowded", "least", "roster")
            .agg(min_by("bucket", col("bucket") % bands).alias("bucket"))
            .select("bucket", "is_crowded")
        )
        return lookup_join(
            members, measure(shared_buckets).for_join(), ["bucket"], "inner"
        )

    def _cliques(self) -> DataFrame:
        """Return the minimum clique id and in-clique link count for each text near its centre.

        A text's centre is the member of its oversized buckets that appears in the most oversized
        buckets overall.
        """
        oversized = self._members.filter("is_crowded").select("doc_id", "bucket")
        centrality = struct(count("*").over(Window.partitionBy("doc_id")), "doc_id")
        scored = oversized.withColumn("merit", centrality)
        bucket_centres = scored.groupBy("bucket").agg(F.max("merit").alias("best"))
        centres = materialize(
            lookup_join(oversized, measure(bucket_centres).for_join(), ["bucket"])
            .groupBy("doc_id")
            .agg(F.max("best")["doc_id"].alias("centre"))
        )
        sets = materialize(self._sets(centres).drop("signature"))
        centre_sets = sets.toDF("centre", "central").join(
            centres.select("centre").distinct(), "centre"
        )
        jaccard = size(array_intersect("shingles", "central")) / size(
            array_union("shingles", "central")
        )
        clique_members = materialize(
            lookup_join(
                centres.join(sets, "doc_id"),
                measure(centre_sets).for_join(),
                ["centre"],
            )
            .filter(jaccard > (1 + self._similarity.threshold) / 2)
            .join(self._distinct, "doc_id")
            .select("doc_id", "centre", "copies")
        )
        clique_totals = clique_members.groupBy("centre").agg(
            F.min("doc_id").alias("root"), F.sum("copies").alias("documents")
        )
        link_count = (col("documents") - col("copies")).alias("links")
        with_totals = lookup_join(
            clique_members, measure(clique_totals).for_join(), ["centre"]
        )
        return with_totals.select("doc_id", "root", link_count)

    def _verified(
        self,
        report: Callable[[Tile], dict],
        schema: str,
        cliques: DataFrame | None = None,
    ) -> DataFrame:
        """Prune pairs outside ``cliques``, load candidate shingles and run ``report`` per tile."""
        texts = _filter_by_doc_ids(self._distinct, self._members).select(
            "doc_id", "signature", "copies"
        )
        if cliques is None:
            texts = texts.withColumn("clique", col("doc_id"))
        else:
            clique = coalesce("root", "doc_id").alias("clique")
            texts = texts.join(cliques, "doc_id", "left").select(*texts.columns, clique)

        assignments = assign_single_tile(self._members.filter(~col("is_crowded")))
        if self._has_crowds:
            oversized = self._members.filter("is_crowded").join(texts, "doc_id")
            assignments = assignments.unionByName(assign_multiple_tiles(oversized))
        with_signatures = assignments.join(texts, "doc_id")
        candidates = materialize(
            map_tiles(
                with_signatures,
                self._similarity,
                Tile.paired_members,
                _TILE_ASSIGNMENT_SCHEMA,
            )
        )
        members = candidates.join(self._sets(candidates, signed=True), "doc_id")
        return map_tiles(members, self._similarity, report, schema)

    def _sets(self, doc_ids: DataFrame, *, signed: bool = False) -> DataFrame:
        """Return ``shingles`` for each of ``doc_ids``, from the text that produced its signature.

        ``signature`` is empty unless ``signed`` is true. Recomputing it for this small subset
        avoids a join with the full signature table.
        """
        shingle_words = self._similarity.shingle_words
        length = self._similarity.signature_length if signed else 0
        shingle_struct = map_texts(
            lambda texts: _compute_shingles(texts, shingle_words, length),
            col("text"),
            _SHINGLES_SCHEMA,
        )
        return (
            _filter_by_doc_ids(self._texts, doc_ids)
            .select("doc_id", shingle_struct.alias("found"))
            .groupBy("doc_id")
            .agg(F.max("found").alias("found"))
            .select("doc_id", "found.shingles", "found.signature")
        )


def _filter_by_doc_ids(rows: DataFrame, doc_ids: DataFrame) -> DataFrame:
    """Semi-join ``rows`` with ``doc_ids``. Small id sets are broadcast to avoid a shuffle."""
    return rows.join(
        measure(doc_ids.select("doc_id").distinct()).for_join(), "doc_id", "left_semi"
    )


def _sketches(texts: pa.Array, similarity: Similarity) -> pa.StructArray:
    sizes, shingles = minhash.shingle_sets(texts, similarity.shingle_words)
    signatures = _compute_signatures(sizes, shingles, similarity.signature_length)
    fields = [_compute_digests(sizes, shingles), pa.array(sizes), signatures]
    return pa.StructArray.from_arrays(fields, ["digest", "size", "signature"])


def _compute_shingles(
    texts: pa.Array, shingle_words: int, signature_length: int
) -> pa.StructArray:
    sizes, shingles = minhash.shingle_sets(texts, shingle_words)
    signatures = _compute_signatures(sizes, shingles, signature_length)
    fields = [
        _compute_digests(sizes, shingles),
        list_array(sizes, shingles.view(np.int64)),
        signatures,
    ]
    return pa.StructArray.from_arrays(fields, ["digest", "shingles", "signature"])


def _compute_signatures(
    sizes: np.ndarray, shingles: np.ndarray, length: int
) -> pa.Array:
    return _to_binary_array(
        minhash.signatures(sizes[sizes > 0], shingles, length), sizes > 0
    )


def _compute_digests(sizes: np.ndarray, shingles: np.ndarray) -> pa.Array:
    return _to_binary_array(minhash.set_digests(sizes[sizes > 0], shingles), sizes > 0)


def _to_binary_array(rows: np.ndarray, is_present: np.ndarray) -> pa.Array:
    """Build a binary array with byte ``rows`` where ``is_present`` and empty values elsewhere."""
    offsets = lengths_to_offsets(is_present * rows.shape[1]).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(rows.tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(is_present), buffers)
