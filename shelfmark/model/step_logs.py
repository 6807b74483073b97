"""Per-batch training logs, in the schema that the metric history expects."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    col,
    current_timestamp,
    lit,
    shiftleft,
    when,
)

from shelfmark.conventions import TRAIN, UNSEEN, VALIDATION
from shelfmark.model.encoders import broadcast_weights
from shelfmark.model.network import Network
from shelfmark.model.training import batch_results, aggregate_results
from shelfmark.sources.schemas import TABLES
from shelfmark.sources.tables import write_table

# Field widths for log_id, which packs the epoch, split and batch from high bits to low bits.
_SET_BITS, _BATCH_BITS = 8, 32


@dataclass(frozen=True)
class StepLogConfig:
    """The output path, run id and evaluation splits for a run's step logs."""

    spark: SparkSession
    path: str
    run_id: int = 0
    measured_sets: Sequence[str] = (VALIDATION, UNSEEN)

    def __post_init__(self) -> None:
        if TRAIN in self.measured_sets:
            raise ValueError(
                "train batches are logged as they are trained; name other sets"
            )

    def read(self) -> DataFrame:
        """Read the logs using the ``training_logs`` schema plus ``learning_rate``."""
        reader = self.spark.read.schema(
            f"{TABLES['training_logs']}, learning_rate double"
        )
        return reader.parquet(self.path, recursiveFileLookup=True)

    def record(
        self,
        epoch_no: int,
        learning_rate: float,
        step_results: Sequence[DataFrame],
        shards: DataFrame,
        network: Network,
    ) -> None:
        """Log an epoch's training batches, and evaluation batches scored by its final ``network``.

        Each epoch is written to its own directory, so rerunning it does not duplicate logs.
        """
        eval_df = shards.filter(col("split_name").isin(list(self.measured_sets)))
        weights = broadcast_weights(network.heads, network.vectors)
        results = [*step_results, batch_results(eval_df, network.level_sizes, weights)]
        split_index = (
            array_position(lit([TRAIN, *self.measured_sets]), col("split_name")) - 1
        )
        log_id = shiftleft(split_index + (epoch_no << _SET_BITS), _BATCH_BITS) + col(
            "batch_no"
        )
        correct_counts = when(
            col("split_name") != TRAIN, col("right_rows").cast("array<int>")
        )
        logs_df = aggregate_results(
            reduce(DataFrame.union, results), "split_name", "batch_no"
        ).select(
            log_id.alias("log_id"),
            lit(self.run_id).cast("bigint").alias("run_id"),
            lit(epoch_no).alias("epoch_no"),
            "split_name",
            col("batch_no").cast("int"),
            col("rows").cast("int").alias("batch_rows"),
            "loss",
            correct_counts.alias("right_rows"),
            current_timestamp().alias("logged_at"),
            lit(float(learning_rate)).alias("learning_rate"),
        )
        write_table(logs_df, f"{self.path}/epoch-{epoch_no:04d}")
