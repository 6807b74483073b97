"""Incrementally maintain token totals by source, language and tokenizer version."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, bool_or, col, desc, inline, lit, when

from shelfmark.llm.arrays import list_array
from shelfmark.llm.tokenization import ENCODE_BYTES, TokenizerFile
from shelfmark.llm.words import map_texts
from shelfmark.operators.ranking import first_per_key
from shelfmark.sources.keyed_table import KeyedTable

GROUP_KEY = ["source", "lang", "tokenizer_version"]
_COUNTS_SCHEMA = "doc_id bigint, source string, lang string, versions array<string>, tokens array<bigint>"
_TOTALS_SCHEMA = "source string, lang string, tokenizer_version string, n_documents bigint, n_tokens bigint"


class TokenRollup:
    """An incremental rollup backed by two tables: per-document token counts and group totals.

    Only the texts in each change batch are tokenized. For each document in the batch, the stored
    counts are retracted and the new counts, if any, are added. These signed deltas are summed per
    group and applied to the totals, which are never recomputed from the full corpus.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._counts = KeyedTable(
            spark, f"{path}/documents", _COUNTS_SCHEMA, ["doc_id"]
        )
        self._totals = KeyedTable(spark, f"{path}/totals", _TOTALS_SCHEMA, GROUP_KEY)

    def apply(
        self,
        batch_id: int,
        changes: DataFrame,
        tokenizers: Sequence[TokenizerFile],
        deleted: Column | None = None,
    ) -> bool:
        """Commit a batch of ``(doc_id, text, source, lang)``; return False if already committed.

        Batch ids increase from 0, as in Structured Streaming. Replaying a batch is idempotent, and
        completes the commit if it was interrupted between the two table writes.

        Each row upserts its document, and may change its text, group and tokenizers. Rows where
        ``deleted`` is true delete the document and only need an id. Deleting an unknown id is a
        no-op.

        Null text counts as a document with zero tokens. Null sources and languages form their own
        groups, and null is a valid id. Each batch is deduplicated by id, preferring deletions, then
        the highest token counts, then the lowest source and language, so duplicates count once.
        Other columns are ignored, and an empty batch only advances the batch id.
        """
        if batch_id <= self._totals.latest_version():
            return False
        counts_version = self._counts.latest_version()
        if self._totals.latest_version() < counts_version != batch_id:
            raise ValueError(
                f"batch {counts_version} is unfinished and must be sent again first"
            )
        is_deleted = lit(False) if deleted is None else deleted.eqNullSafe(True)
        token_counts = self._counted(changes, tokenizers, is_deleted)
        self._counts.commit(token_counts, deleted=col("is_deleted"), version=batch_id)

        deltas = self.deltas(batch_id).withColumn("is_changed", lit(True))
        totals = (
            deltas.unionByName(self._totals.read(), allowMissingColumns=True)
            .groupBy(*GROUP_KEY)
            .agg(*_sum_columns(), bool_or("is_changed").alias("is_changed"))
            .filter("is_changed")
        )
        return self._totals.commit(
            totals, deleted=col("n_documents") == 0, version=batch_id
        )

    def deltas(self, batch_id: int) -> DataFrame:
        """Return the signed per-group deltas for ``batch_id``, which must be the latest batch."""
        changes = self._counts.changes(batch_id)
        previous = self._counts.read(
            as_of=batch_id - 1, matching=changes.select("doc_id")
        )
        deltas = _signed_deltas(changes.filter(~col("is_deleted")), 1).union(
            _signed_deltas(previous, -1)
        )
        return deltas.groupBy(*GROUP_KEY).agg(*_sum_columns())

    def totals(self) -> DataFrame:
        """Return ``n_documents`` and ``n_tokens`` for each non-empty group."""
        return self._totals.read()

    def documents(self) -> DataFrame:
        """Return the current ``n_tokens`` for each ``doc_id`` and ``tokenizer_version``."""
        return _signed_deltas(self._counts.read(), 1).drop("n_documents")

    def _counted(
        self,
        changes: DataFrame,
        tokenizers: Sequence[TokenizerFile],
        is_deleted: Column,
    ) -> DataFrame:
        encoders = {tok.version: tok.on_executors(self._spark) for tok in tokenizers}

        def count_tokens(texts: pa.Array) -> pa.Array:
            counts = np.column_stack(
                [encoder().count(texts) for encoder in encoders.values()]
            )
            return list_array(np.full(len(texts), len(encoders)), counts.ravel())

        text = when(~is_deleted, col("text"))
        token_counts = changes.select(
            "doc_id",
            "source",
            "lang",
            lit(list(encoders)).alias("versions"),
            map_texts(count_tokens, text, "array<bigint>", ENCODE_BYTES).alias(
                "tokens"
            ),
            is_deleted.alias("is_deleted"),
        )
        sort_keys = [desc("is_deleted"), desc("tokens"), "source", "lang"]
        return first_per_key(token_counts, ["doc_id"], sort_keys)


def _signed_deltas(counts: DataFrame, sign: int) -> DataFrame:
    per_version = counts.select(
        "doc_id", "source", "lang", inline(arrays_zip("versions", "tokens"))
    )
    return per_version.select(
        "doc_id",
        "source",
        "lang",
        col("versions").alias("tokenizer_version"),
        lit(sign).cast("bigint").alias("n_documents"),
        (col("tokens") * sign).alias("n_tokens"),
    )


def _sum_columns() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("n_documents", "n_tokens")]
