"""Synchronous data-parallel training.

Samples are batched, tokenized once and cached in shards. Each update is one Spark job: every task
sums gradients and curvatures over its rows, the partial sums are tree-aggregated, and one
optimizer step is applied. Batch assignment and randomness are determined by the sample keys and
the seed, so neither the shard count nor executor loss affects results beyond rounding.
"""

import math
import pickle
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    bit_xor,
    col,
    count,
    expr,
    lit,
    pmod,
    xxhash64,
)

from shelfmark.conventions import (
    BATCH_SIZE,
    DEPTH,
    LEVEL_COLUMNS,
    SEED,
    TRAIN,
    VALIDATION,
)
from shelfmark.functions.levels import level_array
from shelfmark.functions.randomness import random_bits
from shelfmark.model.classifier import Classifier
from shelfmark.model.descent import (
    Stage,
    GradientStats,
    merge_gradient_stats,
    apply_noise_and_dropout,
    compute_gradient_stats,
    update,
)
from shelfmark.model.encoders import broadcast_weights
from shelfmark.model.network import Network, as_lists, as_matrix

# A task emits one partial aggregate per update regardless of row count, so shards can be large.
# Small datasets are spread across cores as long as each shard justifies the task overhead.
MAX_SHARD_ROWS = 1_000_000
MIN_SHARD_ROWS = 8_192

# Tree aggregation limits: the maximum count and approximate total size of partials per merge.
FAN_IN = 16
_FAN_IN_BYTES = 256 * 2**20
# A final group up to this size is collected and merged on the driver to avoid a shuffle.
_COLLECTED_BYTES = 4 * 2**20
_GRADIENT_STATS_SCHEMA = "part bigint, sums binary"
_RESULTS_SCHEMA = "split_name string, batch_no bigint, rows bigint, loss double, right_rows array<bigint>"


@dataclass(frozen=True)
class Samples:
    """A dataset with ``split_name``, ``targets``, a ``source`` input column and a unique ``key``.

    If ``batch_no`` is absent, rows are hashed into batches averaging ``batch_size`` rows.
    """

    rows: DataFrame
    source: str
    key: Sequence[str]
    batch_size: int = BATCH_SIZE

    @classmethod
    def of_texts(
        cls, rows: DataFrame, key: Sequence[str], batch_size: int = BATCH_SIZE
    ) -> "Samples":
        """Build samples from rows with ``ocr`` and the class ids ``level_1`` to ``level_5``."""
        return cls(
            rows.withColumn("targets", array(*LEVEL_COLUMNS)), "ocr", key, batch_size
        )

    @cached_property
    def census(self) -> "Census":
        """Summary statistics for the training split, computed in a single pass."""
        targets = col("targets")
        summary_df = self.rows.filter(col("split_name") == TRAIN).agg(
            count("*"),
            bit_xor(xxhash64(*self.key, self.source, targets)),
            F.min(array_min(targets)),
            level_array(lambda level: F.max(targets[level - 1])),
        )
        return Census(*summary_df.first())


class Census(NamedTuple):
    """The row count, checksum and class id range of the training split."""

    rows: int
    fingerprint: int | None
    lowest_id: int | None
    highest_ids: list[int | None]


class Shards(NamedTuple):
    """Cached model inputs and their partition count."""

    rows: DataFrame
    partitions: int


class SplitMetrics(NamedTuple):
    """A model's loss, summed over the levels, and accuracy by depth on one split."""

    rows: int = 0
    loss: float | None = None
    accuracy: list[float] | None = None


def shard_count(rows: int, cores: int) -> int:
    """Return the number of shards to use for the given row and core counts."""
    return max(math.ceil(rows / MAX_SHARD_ROWS), min(cores, 2 + rows // MIN_SHARD_ROWS))


def fit(
    model: Classifier, samples: Samples, stages: Sequence[Stage], seed: int = SEED
) -> Classifier:
    """Train on the full training split without saving checkpoints or metrics."""
    network = model.network
    with cached_shards(model, samples, seed, [TRAIN]) as shards:
        for epoch_no, (_, stage) in enumerate(expand_schedule(stages)):
            network = train_epoch(shards, network, stage, (seed, epoch_no))
    return replace(model, network=network)


def expand_schedule(stages: Sequence[Stage]) -> list[tuple[int, Stage]]:
    """Return a ``(stage_no, stage)`` pair for each epoch, with 1-based stage numbers."""
    return [
        (stage_no, stage)
        for stage_no, stage in enumerate(stages, 1)
        for _ in range(stage.epochs)
    ]


@contextmanager
def cached_shards(
    model: Classifier,
    samples: Samples,
    seed: int,
    sets: Sequence[str] = (TRAIN, VALIDATION),
) -> Iterator[Shards]:
    """Yield cached model inputs for the given splits, with each batch in a single partition."""
    train_stats = samples.census
    if train_stats.rows and (
        train_stats.lowest_id < 0
        or np.greater_equal(train_stats.highest_ids, model.labels.level_sizes).any()
    ):
        raise ValueError("the samples have class ids that the vocabulary lacks")

    df = samples.rows.filter(col("split_name").isin(*sets))
    sample_hash = random_bits(seed, "sample", *[col(name) for name in samples.key])
    if "batch_no" not in df.columns:
        num_batches = max(1, math.ceil(train_stats.rows / samples.batch_size))
        df = df.withColumn("batch_no", pmod(sample_hash, lit(num_batches)))
    num_shards = shard_count(
        train_stats.rows, df.sparkSession.sparkContext.defaultParallelism
    )
    shards_df = (
        df.repartition(num_shards, "batch_no")
        .select(
            "split_name",
            col("batch_no").cast("bigint"),
            sample_hash.alias("ticket"),
            model.inputs(col(samples.source)).alias("inputs"),
            "targets",
        )
        .persist()
    )
    try:
        yield Shards(shards_df, num_shards)
    finally:
        shards_df.unpersist()


def train_epoch(
    shards: Shards,
    network: Network,
    stage: Stage,
    seed: tuple[int, int],
    step_results: list[DataFrame] | None = None,
) -> Network:
    """Train on every training batch once. ``seed`` is the run seed and the epoch number.

    Each update appends its ``batch_results``, using the pre-update weights, to ``step_results``.
    """
    # Each block of stage.updates batches is assigned round-robin, with an epoch-dependent offset.
    offset = pmod(
        xxhash64(expr(f"batch_no div {stage.updates:d}"), lit(str(seed))), 2**32
    )
    assigned_update = (col("batch_no") + offset) % stage.updates
    for update_no in range(stage.updates):
        step_df = shards.rows.filter(
            (col("split_name") == TRAIN) & (assigned_update == update_no)
        )
        weights = broadcast_weights(network.heads, network.vectors)
        stats = _aggregate_gradient_stats(
            shards._replace(rows=step_df), network, weights, stage, seed
        )
        if step_results is None:
            weights.destroy()
        else:
            step_results.append(
                batch_results(step_df, network.level_sizes, weights, stage, seed)
            )
        if stats is not None:
            network = update(network, stats, stage)
    return network


def batch_results(
    shards: DataFrame,
    level_sizes: tuple[int, ...],
    weights: Broadcast,
    stage: Stage | None = None,
    seed: tuple[int, ...] = (),
) -> DataFrame:
    """Compute per-sample ``rows``, ``loss`` and ``right_rows`` by depth, for later aggregation.

    If ``stage`` is given, the features get the same noise and dropout as in training.
    """

    def evaluate_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        network = Network(level_sizes, *weights.value)
        for batch in record_batches:
            features = network.features(batch["inputs"])
            targets = as_matrix(batch["targets"], DEPTH)
            if stage is not None:
                features, _ = apply_noise_and_dropout(
                    features, batch["ticket"].to_numpy(), stage, seed
                )
            logits = network.logits(features)
            losses = -network.log_probabilities(logits)[
                network.target_cells(targets)
            ].sum(axis=1)
            correct = np.cumprod(network.predictions(logits) == targets, axis=1)
            row_counts = np.ones(len(losses), np.int64)
            columns = [
                batch["split_name"],
                batch["batch_no"],
                row_counts,
                losses,
                as_lists(correct),
            ]
            yield pa.record_batch(
                columns, ["split_name", "batch_no", "rows", "loss", "right_rows"]
            )

    return shards.mapInArrow(evaluate_partition, _RESULTS_SCHEMA)


def aggregate_results(results_df: DataFrame, *group: str) -> DataFrame:
    """Aggregate ``batch_results`` into ``rows``, mean ``loss`` and ``right_rows`` per group."""
    return results_df.groupBy(*group).agg(
        F.sum("rows").alias("rows"),
        (F.sum("loss") / F.sum("rows")).alias("loss"),
        level_array(lambda depth: expr(f"sum(right_rows[{depth - 1}])")).alias(
            "right_rows"
        ),
    )


def measure(shards: DataFrame, network: Network) -> dict[str, SplitMetrics]:
    """Evaluate loss and accuracy on each non-empty split, without noise or dropout."""
    weights = broadcast_weights(network.heads, network.vectors)
    results_df = batch_results(shards, network.level_sizes, weights)
    totals = aggregate_results(results_df, "split_name").collect()
    weights.destroy()
    return {
        split: SplitMetrics(
            row_count, loss, [correct / row_count for correct in correct_counts]
        )
        for split, row_count, loss, correct_counts in totals
    }


def _aggregate_gradient_stats(
    shards: Shards,
    network: Network,
    weights: Broadcast,
    stage: Stage,
    seed: tuple[int, ...],
) -> GradientStats | None:
    """Tree-aggregate per-task gradient statistics to bound the data collected on the driver."""
    level_sizes = network.level_sizes

    def serialize_stats(partition_id: int, stats: GradientStats | None) -> pa.Table:
        payloads = [] if stats is None else [pickle.dumps(tuple(stats))]
        columns = [
            np.full(len(payloads), partition_id),
            pa.array(payloads, pa.binary()),
        ]
        return pa.table(columns, ["part", "sums"])

    def merge_partials(table: pa.Table) -> GradientStats | None:
        # Shuffle order is nondeterministic, so sort to keep floating-point sums reproducible.
        payloads = (table["sums"][row] for row in np.argsort(table["part"].to_numpy()))
        return merge_gradient_stats(
            GradientStats(*pickle.loads(payload.as_buffer())) for payload in payloads
        )

    def aggregate_shard(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        local_network = Network(level_sizes, *weights.value)
        stats = merge_gradient_stats(
            compute_gradient_stats(
                local_network,
                inputs,
                as_matrix(targets, DEPTH),
                sample_hashes.to_numpy(),
                stage,
                seed,
            )
            for inputs, targets, sample_hashes in (
                batch.columns for batch in record_batches
            )
        )
        yield from serialize_stats(TaskContext.get().partitionId(), stats).to_batches()

    def aggregate_group(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        return serialize_stats(key[0].as_py(), merge_partials(group))

    partial_bytes = network.heads.nbytes + (
        network.vectors.nbytes if stage.tune_encoder else 0
    )
    fan_in = min(FAN_IN, max(2, _FAN_IN_BYTES // partial_bytes))
    max_driver_partials = min(fan_in, max(1, _COLLECTED_BYTES // partial_bytes))
    stats_df = shards.rows.select("inputs", "targets", "ticket").mapInArrow(
        aggregate_shard, _GRADIENT_STATS_SCHEMA
    )
    num_partials = shards.partitions
    while num_partials > max_driver_partials:
        num_partials = math.ceil(num_partials / fan_in)
        grouped = stats_df.withColumn("next_part", col("part") % num_partials).groupBy(
            "next_part"
        )
        stats_df = grouped.applyInArrow(aggregate_group, _GRADIENT_STATS_SCHEMA)
    return merge_partials(stats_df.toArrow())
