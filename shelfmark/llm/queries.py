"""Named queries that each apply one corpus operator to a full table in a data directory.

The directory contains ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality,
toxic), ``benchmark`` (item_id, text), ``embeddings`` (vec_id, embedding) and ``pages`` (page_id,
url, html).
"""

import zlib
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    col,
    concat_ws,
    sha2,
    size,
    transform,
)

from shelfmark.llm import warc
from shelfmark.llm.jaccard_join import JaccardJoin
from shelfmark.llm.labelled import Examples, sample_examples, is_held_out
from shelfmark.llm.neighbours import ForestIndex
from shelfmark.llm.pareto_mix import ParetoMix, round_robin_weights
from shelfmark.llm.quality import QualityModel, score_quality
from shelfmark.llm.secret_ledger import BASE_RULES, SecretLedger
from shelfmark.llm.token_orc import TokenStore, document_batches
from shelfmark.llm.tokenization import TokenizerFile
from shelfmark.llm.toxicity import ToxicityModel, score_toxicity
from shelfmark.llm.winnowing import benchmark_overlap
from shelfmark.sources.tables import table_path
from shelfmark.workspace import materialize, scratch_folder

TOKENIZER_FILE = "byte_bpe_50k.json"
EOS_TOKEN_ID = 2
SOURCE_WEIGHTS = (1, 2, 3)
QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.5


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def training_examples(documents: DataFrame, data_dir: str, label_col: str) -> Examples:
    """Return a bounded sample of labelled documents, excluding the 20% holdout set."""
    labels = read_corpus_table(documents.sparkSession, data_dir, "labels")
    return sample_examples(
        documents, labels.filter(~is_held_out(col("doc_id"))), label_col
    )


def stored_token_digests(documents: DataFrame, path: str | None = None) -> DataFrame:
    """Write token ids to ORC and return each stored document's offset, token count and checksum.

    ``path`` defaults to a scratch directory.
    """
    spark = documents.sparkSession
    store = TokenStore(spark, path or scratch_folder(spark, "token-ids"))
    store.write(documents, TokenizerFile.load(TOKENIZER_FILE), EOS_TOKEN_ID)
    checksum = arrow_udf(_crc32_of_lists, "bigint")("ids").alias("ids_crc32")
    with document_batches(spark):
        return materialize(store.read().select("doc_id", "start", "n_tokens", checksum))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with k-NN; scores of 0.3 or higher pass."""
    documents = read_corpus_table(spark, data_dir, "documents")
    model = QualityModel.fit(training_examples(documents, data_dir, "quality"))
    return _to_predictions(score_quality(documents, model), QUALITY_THRESHOLD)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity from clauses matching the grammar; 0.5 or higher is toxic."""
    documents = read_corpus_table(spark, data_dir, "documents")
    model = ToxicityModel.fit(training_examples(documents, data_dir, "toxic"))
    return _to_predictions(score_toxicity(documents, model), TOXICITY_THRESHOLD)


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a digest of base-rule findings, plus spans for all rules."""
    ledger = SecretLedger(spark, scratch_folder(spark, "secret-ledger"))
    scanned = ledger.scan(
        read_corpus_table(spark, data_dir, "documents"), ["doc_id"]
    ).versions

    def filter_findings(kind_predicate: Callable[[Column], Column]) -> Column:
        return F.filter("findings", lambda finding: kind_predicate(finding["kind"]))

    def count_findings(kind: str) -> Column:
        return (
            size(filter_findings(lambda k: k == kind)).cast("bigint").alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(parts, ",")

    base_kinds = [rule.kind for rule in BASE_RULES]
    return scanned.select(
        "doc_id",
        *map(count_findings, base_kinds),
        sha2(format_spans(filter_findings(lambda k: k.isin(base_kinds))), 256).alias(
            "base_sha256"
        ),
        format_spans(col("findings")).alias("spans"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count.

    Uses five-word shingles and a Jaccard similarity threshold of 0.8.
    """
    return JaccardJoin(read_corpus_table(spark, data_dir, "documents")).classes()


def token_id_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's offset, token count and checksum in the tokenized corpus."""
    return stored_token_digests(read_corpus_table(spark, data_dir, "documents"))


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest other embeddings for each embedding whose id is a multiple of 100."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    index = ForestIndex(spark, scratch_folder(spark, "forest"))
    index.build(embeddings)
    return index.search(embeddings.filter(col("vec_id") % 100 == 0), count=10)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words sampled per document, weighting sources 1, 2, 3, 1, ... in name order."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return ParetoMix(documents, round_robin_weights(SOURCE_WEIGHTS)).decisions()


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document's word 13-gram overlap with the benchmark and the matching items."""
    documents = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    overlap = benchmark_overlap(
        documents, read_corpus_table(spark, data_dir, "benchmark")
    )
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def web_archive_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the pages, normalise the archives, and read every record back through the index."""
    work_dir = scratch_folder(spark, "web-archives")
    archives = warc.write_archives(
        read_corpus_table(spark, data_dir, "pages"), f"{work_dir}/whole"
    )
    seekable_dir = f"{work_dir}/seekable"
    warc.normalise_archives(archives, seekable_dir)
    records = warc.read_records(
        warc.read_index(spark, seekable_dir), seekable_dir, with_payload=False
    )
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def _to_predictions(scored: DataFrame, threshold: float) -> DataFrame:
    return scored.select(
        "doc_id",
        is_held_out(col("doc_id")).alias("held_out"),
        "score",
        (col("score") >= threshold).cast("int").alias("predicted"),
    )


def _crc32_of_lists(lists: pa.Array) -> pa.Array:
    """Return the CRC-32 of each list, encoded as little-endian unsigned 32-bit integers."""
    values = lists.values.to_numpy().astype("<u4")
    offsets = lists.offsets.to_numpy()
    checksums = [
        zlib.crc32(values[start:stop]) for start, stop in zip(offsets, offsets[1:])
    ]
    return pa.array(np.array(checksums, np.int64))
