"""Resumable training runs with validation and checkpointing after every epoch."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfmark.conventions import SEED, TRAIN, VALIDATION
from shelfmark.model.classifier import Classifier
from shelfmark.model.descent import Stage
from shelfmark.model.step_logs import StepLogConfig
from shelfmark.model.store import (
    load_model,
    read_manifest,
    save_model,
    write_small_table,
)
from shelfmark.model.training import (
    SplitMetrics,
    Samples,
    cached_shards,
    measure,
    expand_schedule,
    train_epoch,
)
from shelfmark.operators.history import MONITORED_DEPTH
from shelfmark.sources.files import list_names
from shelfmark.workspace import run_concurrently

log = logging.getLogger(__name__)

HISTORY_SCHEMA = (
    "epoch_no int, stage_no int, learning_rate double, train_rows bigint, validation_rows bigint, "
    "train_loss double, validation_loss double, validation_accuracy array<double>, attempt_no int"
)


@dataclass(frozen=True)
class TrainingRun:
    """A run directory holding per-epoch ``checkpoints``, a ``history`` and the ``final`` model.

    The optimizer is stateless and each epoch's randomness is seeded by its number, so resuming
    from a checkpoint's weights gives exactly the same result as an uninterrupted run.
    """

    spark: SparkSession
    folder: str

    @property
    def final_path(self) -> str:
        return f"{self.folder}/final"

    def is_finished(self) -> bool:
        """Return whether the final model has been saved."""
        return read_manifest(self.spark, self.final_path) is not None

    def history(self) -> DataFrame:
        """Return one row per completed epoch. ``attempt_no`` is the attempt that trained it."""
        return self.spark.read.schema(HISTORY_SCHEMA).parquet(f"{self.folder}/history")

    def checkpoints(self) -> list[str]:
        """Return the paths of fully written checkpoints, ordered by epoch."""
        root = f"{self.folder}/checkpoints"
        paths = [f"{root}/{name}" for name in list_names(self.spark, root)]
        return [path for path in paths if read_manifest(self.spark, path)]

    def best_checkpoint(self) -> str | None:
        """Return the checkpoint with the best monitored validation accuracy (earliest on ties)."""

        def read_accuracy(path: str) -> float:
            return (
                _get_monitored_metric(
                    read_manifest(self.spark, path)["notes"]["metrics"]
                )
                or 0.0
            )

        return max(self.checkpoints(), key=read_accuracy, default=None)

    def train(
        self,
        model: Classifier,
        samples: Samples,
        stages: Sequence[Stage],
        *,
        seed: int = SEED,
        stop_after_epoch: int | None = None,
        step_logs: StepLogConfig | None = None,
    ) -> Classifier:
        """Train the epochs that have no checkpoint yet, and return the latest model.

        ``model`` is the initial model for a new run. Resuming requires the original samples,
        stages and seed. If ``step_logs`` is set, every batch of every epoch is logged.
        """
        schedule = expand_schedule(stages)
        run_config = {
            "seed": seed,
            "stages": [stage._asdict() for stage in stages],
            "batch_size": samples.batch_size,
            "classes": [list(classes) for classes in model.labels.classes],
            "encoder_shape": list(np.shape(model.network.vectors)),
            "train_fingerprint": samples.census.fingerprint,
        }
        model, start_epoch, attempt_no = self._resume(model, run_config)
        end_epoch = (
            len(schedule)
            if stop_after_epoch is None
            else min(stop_after_epoch + 1, len(schedule))
        )

        # Each epoch is evaluated and checkpointed while the next one trains.
        splits = [TRAIN, VALIDATION, *(step_logs.measured_sets if step_logs else [])]
        with cached_shards(model, samples, seed, splits) as shards:

            def finalize_epoch(
                trained_model: Classifier,
                epoch_info: dict[str, Any],
                step_results: list | None,
            ) -> None:
                if step_logs:
                    completed_epoch = epoch_info["epoch_no"]
                    learning_rate = epoch_info["learning_rate"]
                    step_logs.record(
                        completed_epoch,
                        learning_rate,
                        step_results,
                        shards.rows,
                        trained_model.network,
                    )
                self._save_checkpoint(
                    shards.rows, trained_model, run_config, epoch_info
                )

            pending_saves = []
            for epoch_no in range(start_epoch, end_epoch):
                stage_no, stage = schedule[epoch_no]
                epoch_seed, step_results = (seed, epoch_no), [] if step_logs else None
                train_task = partial(
                    train_epoch, shards, model.network, stage, epoch_seed, step_results
                )
                network, *_ = run_concurrently(self.spark, train_task, *pending_saves)
                model = replace(model, network=network)
                epoch_info = {
                    "epoch_no": epoch_no,
                    "stage_no": stage_no,
                    "learning_rate": stage.learning_rate,
                    "attempt_no": attempt_no,
                }
                pending_saves = [
                    partial(finalize_epoch, model, epoch_info, step_results)
                ]
            run_concurrently(self.spark, *pending_saves)

        if end_epoch == len(schedule) and not self.is_finished():
            save_model(self.spark, model, self.final_path, {"setup": run_config})
        return model

    def _resume(
        self, initial_model: Classifier, run_config: dict[str, Any]
    ) -> tuple[Classifier, int, int]:
        """Return the model to resume from, the completed epoch count and this attempt's number."""
        checkpoints = self.checkpoints()
        if not checkpoints:
            return initial_model, 0, 1
        notes = read_manifest(self.spark, checkpoints[-1])["notes"]
        changed_keys = [
            name for name, value in run_config.items() if notes["setup"][name] != value
        ]
        if changed_keys:
            raise ValueError(
                f"the run in {self.folder} began with other {', '.join(changed_keys)}"
            )
        metrics = notes["metrics"]
        if not self.is_finished():
            # The run may have been interrupted between writing the checkpoint and its history row.
            self._record(metrics)
        model = load_model(self.spark, checkpoints[-1])
        return model, metrics["epoch_no"] + 1, metrics["attempt_no"] + 1

    def _save_checkpoint(
        self,
        shards: DataFrame,
        model: Classifier,
        run_config: dict[str, Any],
        epoch_info: dict[str, Any],
    ) -> None:
        metrics_by_split = measure(shards, model.network)
        train, validation = (
            metrics_by_split.get(split, SplitMetrics()) for split in (TRAIN, VALIDATION)
        )
        metrics = epoch_info | {
            "train_rows": train.rows,
            "validation_rows": validation.rows,
            "train_loss": train.loss,
            "validation_loss": validation.loss,
            "validation_accuracy": validation.accuracy,
        }
        accuracy = _get_monitored_metric(metrics)
        accuracy_tag = "none" if accuracy is None else f"{accuracy:.3f}"
        name = f"epoch-{metrics['epoch_no']:04d}-depth{MONITORED_DEPTH}-accuracy-{accuracy_tag}"
        notes = {"setup": run_config, "metrics": metrics}
        save_model(self.spark, model, f"{self.folder}/checkpoints/{name}", notes)
        self._record(metrics)
        log.info("saved %s: %s", name, metrics)

    def _record(self, metrics: dict[str, Any]) -> None:
        """Write an epoch's history row. Using one file per epoch makes the write idempotent."""
        row = pa.Table.from_pylist(
            [metrics], to_arrow_schema(StructType.fromDDL(HISTORY_SCHEMA))
        )
        path = f"{self.folder}/history/epoch-{metrics['epoch_no']:04d}.parquet"
        write_small_table(self.spark, row, path)


def _get_monitored_metric(metrics: dict[str, Any]) -> float | None:
    accuracy_by_depth = metrics["validation_accuracy"]
    return accuracy_by_depth[MONITORED_DEPTH - 1] if accuracy_by_depth else None
