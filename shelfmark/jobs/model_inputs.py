"""Write and read tokenized batches for training or scoring outside Spark."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfmark.conventions import BATCH_SIZE
from shelfmark.model.labels import LabelSet
from shelfmark.model.tokenizers import WordPieces
from shelfmark.operators.batches import assign_batches, pack_batches
from shelfmark.sources.datasets import validate_split_name
from shelfmark.sources.tables import write_table
from shelfmark.workspace import scratch_scope

_BATCHES = (
    "batch_no bigint, sample_ids array<bigint>, input_ids array<array<bigint>>, "
    "attention_masks array<array<int>>, one_hot array<array<array<float>>>, split_name string"
)


@scratch_scope()
def write_model_inputs(
    samples: DataFrame,
    tokenizer: WordPieces,
    labels: LabelSet,
    path: str,
    size: int = BATCH_SIZE,
) -> None:
    """Write one row per batch, partitioned by split.

    Repartitioning by batch happens before tokenization to reduce shuffle size: the texts are
    several times smaller than their token ids.
    """
    batched = assign_batches(samples, "sample_id", ["split_name"], size)
    tokenized = tokenizer.tokenize(batched.repartition("split_name", "batch_no"))
    write_table(
        pack_batches(tokenized, labels.level_sizes), path, partition_by="split_name"
    )


def read_model_inputs(
    spark: SparkSession, path: str, split_name: str | None = None
) -> DataFrame:
    """Read the batches for all splits, or for a single split using partition pruning."""
    batches = spark.read.schema(_BATCHES).parquet(path)
    if split_name is not None:
        batches = batches.filter(col("split_name") == validate_split_name(split_name))
    return batches.select("split_name", *batches.columns[:-1])
