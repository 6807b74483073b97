"""Store token ids in ORC files for parallel training reads and single-document lookups.

A store is a directory with two parts:

- ``tokens``: one ORC file of ``(doc_id, shard, offset, n_tokens, ids)`` per shard, sorted by
  ``doc_id`` within and across files. ``offset`` is the document's token offset within its shard.
  All integers use ORC run-length encoding v2. Each row group has an index entry with min/max
  statistics and a Bloom filter for ``doc_id``. Stripes can be read independently.
- ``manifest``: one Parquet row per shard with its counts and the number of tokens in earlier
  shards. It is written last, so a store without a manifest is incomplete.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, xxhash64

from shelfmark.bounded import broadcast_if_small
from shelfmark.llm.arrays import list_array, lengths_to_offsets
from shelfmark.llm.tokenization import ENCODE_BYTES, TokenizerFile
from shelfmark.llm.words import text_chunks
from shelfmark.operators.ranking import add_row_numbers

_TOKENS_SCHEMA = (
    "doc_id bigint, shard int, offset bigint, n_tokens bigint, ids array<int>"
)

# An Arrow batch can exceed its limit by one row, so leave headroom to encode it in a single call.
_DOCUMENT_BATCH_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": ENCODE_BYTES * 3 // 4,
    "spark.sql.orc.columnarReaderBatchSize": 128,
}


@contextmanager
def document_batches(spark: SparkSession) -> Iterator[None]:
    """Temporarily set batch sizes suited to rows that hold full texts or token id arrays.

    Spark's defaults put thousands of such rows in a batch. The file reader, Arrow's buffers and the
    Python worker each hold a copy of the batch, mostly outside the executor heap.
    """
    original_conf = {name: spark.conf.get(name, None) for name in _DOCUMENT_BATCH_CONF}
    for name, value in _DOCUMENT_BATCH_CONF.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@dataclass(frozen=True)
class OrcLayout:
    """ORC writer settings for split size (stripes) and data-skipping granularity (row groups)."""

    stripe_bytes: int = 16 * 2**20
    rows_per_group: int = 1_000
    bloom_false_positives: float = 0.01
    compression: str = "zstd"

    def options(self) -> dict[str, str]:
        return {
            "compression": self.compression,
            "orc.write.format": "0.12",
            "orc.encoding.strategy": "SPEED",
            "orc.stripe.size": str(self.stripe_bytes),
            "orc.rows.between.memory.checks": str(self.rows_per_group),
            "orc.create.index": "true",
            "orc.row.index.stride": str(self.rows_per_group),
            "orc.bloom.filter.columns": "doc_id",
            "orc.bloom.filter.fpp": str(self.bloom_false_positives),
        }


@dataclass(frozen=True)
class TokenStore:
    """A tokenized corpus stored in a directory."""

    spark: SparkSession
    path: str

    def write(
        self,
        documents: DataFrame,
        tokenizer: TokenizerFile,
        end_id: int,
        layout: OrcLayout = OrcLayout(),
    ) -> None:
        """Tokenize each row's full ``text``, append ``end_id``, and write in ``doc_id`` order.

        Null or empty text produces only ``end_id``. Duplicate rows are kept and stored next to each
        other. Rows with the same id are ordered by text hash, and null ids sort first. Other
        columns are ignored. Empty input creates an empty store. Fails if the store already exists.

        Texts are sorted before tokenization, so token ids are written without being shuffled.
        Each partition of the sort becomes one shard.
        """
        get_encoder = tokenizer.on_executors(self.spark)

        def encode_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            shard = TaskContext.get().partitionId()
            tokens_written = 0
            for batch in batches:
                row = 0
                for texts in text_chunks(batch["text"], ENCODE_BYTES):
                    lengths, ids = get_encoder().encode(texts)
                    offsets = tokens_written + lengths_to_offsets(lengths + 1)
                    ids = np.insert(ids, np.cumsum(lengths), end_id)
                    yield pa.record_batch(
                        {
                            "doc_id": batch["doc_id"][row : row + len(texts)],
                            "shard": np.full(len(texts), shard, np.int32),
                            "offset": offsets[:-1],
                            "n_tokens": lengths + 1,
                            "ids": list_array(lengths + 1, ids),
                        }
                    )
                    row = row + len(texts)
                    tokens_written = offsets[-1]
            # The worker outlives the task, and Arrow would otherwise hold freed memory while idle.
            pa.default_memory_pool().release_unused()

        sort_keys = ["doc_id", xxhash64("text")]
        encoded = (
            documents.select(col("doc_id").cast("bigint"), col("text").cast("string"))
            .repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
            .mapInArrow(encode_partition, _TOKENS_SCHEMA)
        )
        with document_batches(documents.sparkSession):
            encoded.write.options(**layout.options()).orc(f"{self.path}/tokens")
        self._write_manifest()

    def manifest(self) -> DataFrame:
        """Return each shard's document and token counts, ``doc_id`` range and ``shard_start``."""
        return self.spark.read.parquet(f"{self.path}/manifest")

    def read(self) -> DataFrame:
        """Return ``doc_id``, ``start`` (the global token offset), ``n_tokens`` and ``ids``.

        Filters on ``doc_id`` are pushed down to the ORC statistics and Bloom filters. To limit
        memory use when reading many documents' tokens, run the action inside ``document_batches``.
        """
        shard_starts = broadcast_if_small(
            self.manifest().select("shard", "shard_start")
        )
        start = (col("shard_start") + col("offset")).alias("start")
        return (
            self._tokens()
            .join(shard_starts, "shard")
            .select("doc_id", start, "n_tokens", "ids")
        )

    def fetch(self, doc_ids: Sequence[int]) -> DataFrame:
        """Look up documents by id, decoding only the row groups that may contain them."""
        return self.read().filter(col("doc_id").isin(list(doc_ids)))

    def _tokens(self) -> DataFrame:
        return self.spark.read.schema(_TOKENS_SCHEMA).orc(f"{self.path}/tokens")

    def _write_manifest(self) -> None:
        shards = (
            self._tokens()
            .groupBy("shard")
            .agg(
                count("*").alias("documents"),
                F.sum("n_tokens").alias("tokens"),
                F.min("doc_id").alias("first_doc_id"),
                F.max("doc_id").alias("last_doc_id"),
            )
        )
        offsets = add_row_numbers(
            shards, "place", ["shard"], running_totals={"shard_end": "tokens"}
        )
        shard_start = (col("shard_end") - col("tokens")).alias("shard_start")
        offsets.select(*shards.columns, shard_start).write.parquet(
            f"{self.path}/manifest"
        )
