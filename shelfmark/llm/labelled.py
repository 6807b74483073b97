"""Size-limited samples of labelled texts for training classifiers."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, octet_length

from shelfmark.functions.randomness import random_bits
from shelfmark.workspace import materialize


class Examples(NamedTuple):
    """Untruncated, non-null texts and their binary labels (0 or 1)."""

    texts: pa.Array
    labels: np.ndarray


@dataclass(frozen=True)
class SampleLimits:
    """Limits on the document count and total text bytes of a training sample."""

    max_rows: int = 10_000
    max_bytes: int = 32 * 2**20
    seed: int = 42


def is_held_out(doc_id: Column, num_folds: int = 5) -> Column:
    """Return whether a document is in the held-out evaluation fold; false for a null id."""
    return (crc32(doc_id.cast("string").cast("binary")) % num_folds).eqNullSafe(0)


def sample_examples(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str,
    limits: SampleLimits = SampleLimits(),
) -> Examples:
    """Return a reproducible random sample of the documents whose ``label_col`` is 0 or 1.

    Documents are selected in id hash order until either limit is reached. Texts are never
    truncated; any text that exceeds the byte limit on its own is skipped. Duplicate ids count once,
    using their maximum label and text. Null ids and labels are dropped, and null texts become
    empty strings.
    """
    sample_key = random_bits(limits.seed, "examples", col("doc_id")).alias("ticket")
    sampled_labels = (
        labels.select("doc_id", col(label_col).cast("int").alias("label"))
        .filter(col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(documents.select("doc_id"), "doc_id", "left_semi")
        .select("doc_id", "label", sample_key)
        .orderBy("ticket")
        .limit(limits.max_rows)
    )
    texts = documents.select("doc_id", col("text").cast("string")).fillna({"text": ""})
    sample = materialize(
        texts.join(broadcast(sampled_labels), "doc_id")
        .groupBy("ticket", "label")
        .agg(F.max("text").alias("text"))
        .withColumn("size", octet_length("text"))
        .filter(col("size") <= limits.max_bytes)
    )
    sizes = sample.select("ticket", "size").toArrow().sort_by("ticket")
    over_limit = np.flatnonzero(
        np.cumsum(sizes["size"].to_numpy(), dtype=np.int64) > limits.max_bytes
    )
    if len(over_limit):
        sample = sample.filter(col("ticket") < sizes["ticket"][over_limit[0]].as_py())
    rows = sample.toArrow().sort_by("ticket")
    return Examples(rows["text"].combine_chunks(), rows["label"].to_numpy())
