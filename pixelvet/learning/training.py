"""Synchronous data-parallel training.

In each step, tasks compute partial gradient sums over their rows, and a single model is updated with
the aggregate. Step assignment and all other random choices are derived from a hash of the seed, epoch
and row ID. The result is therefore independent of partitioning, and the training rows are never
shuffled between partitions.
"""

from __future__ import annotations

import math
import time
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from functools import partial
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pixelvet.functions.numbers import RANKING_DECIMALS
from pixelvet.functions.randomness import random_bits, bits_to_uniform
from pixelvet.imaging.arrays import to_column
from pixelvet.learning import control
from pixelvet.learning.linear import (
    BIAS,
    Parameters,
    compute_gradients,
    log_softmax,
    compute_logits,
)
from pixelvet.learning.shards import CachedShards, Sums, merge_sums, split_batches
from pixelvet.learning.tallies import (
    metrics_from_confusion,
    metrics_from_sums,
    compute_metric_sums,
    metric_sums_bytes,
)
from pixelvet.operators.auc import compute_macro_auc
from pixelvet.operators.groups import Groups
from pixelvet.operators.joins import broadcast_if_small
from pixelvet.operators.losses import with_loss_factor
from pixelvet.operators.metrics import compute_confusion_cells
from pixelvet.operators.outputs import with_predictions
from pixelvet.runtime import pin, run_concurrently
from pixelvet.sources.configs import RunSettings
from pixelvet.sources.run_folder import RunFolder

InputTransform = Callable[[pa.RecordBatch], np.ndarray]
MetricsDict = dict[str, Any]

# Each step is a Spark job, so an epoch uses a few large steps regardless of the row count.
DEFAULT_STEPS_PER_EPOCH = 8
_NO_ROWS_MESSAGE = (
    "Training needs at least one usable train row and one usable val row."
)


@dataclass(frozen=True)
class TrainingData:
    """Cached rows with ``split`` and ``class_index`` columns, and a transform from batches to model inputs.

    ``shards`` maps each split to its cache; a pass over a split scans that entire cache. ``identity`` is
    the unique row ID column, and ``order`` is the stable sort order used to batch held-out rows when
    computing the loss. ``epoch_columns``, such as augmentation settings, are recomputed on the training
    rows for each ``epoch``.
    """

    shards: Mapping[str, CachedShards]
    identity: str
    order: Sequence[Column]
    classes: Sequence[str]
    class_weights: Sequence[float]
    to_inputs: InputTransform
    epoch_columns: Mapping[str, Column] = field(default_factory=dict)

    def part(self, split: str) -> DataFrame:
        return self.shards[split].rows.filter(F.col("split") == split)

    def loss_weights(self, settings: RunSettings) -> np.ndarray:
        return (
            np.array(self.class_weights)
            if settings.use_class_weights
            else np.ones(len(self.classes))
        )


def _get_labels(batch: pa.RecordBatch) -> np.ndarray:
    return batch["class_index"].to_numpy()


def _partial_sums_bytes(parameters: Parameters) -> int:
    return sum(values.nbytes for values in parameters.values()) + metric_sums_bytes(
        len(parameters[BIAS])
    )


def make_split_evaluator(
    data: TrainingData, split: str, settings: RunSettings
) -> Callable[[Parameters], MetricsDict] | None:
    """Return a function that computes a model's exact evaluation metrics on a split, or None if the split is empty."""
    split_df = data.part(split)
    keys = ["split"]
    to_inputs = data.to_inputs
    num_classes = len(data.classes)
    if not (num_rows := split_df.count()):
        return None
    strategy = Groups.of_size(keys, data.identity, num_rows, width=num_classes)
    sort_keys = {f"_order_{index}": column for index, column in enumerate(data.order)}
    labelled_df = split_df.withColumnRenamed("class_index", "true_index")
    projected_df = labelled_df.select(*keys, data.identity, "true_index")
    sortable_df = labelled_df.withColumns(sort_keys).select(
        *projected_df.columns, *sort_keys
    )
    indexed_df = strategy.with_position(sortable_df, list(sort_keys), "sample_index")
    weighted_df = with_loss_factor(
        indexed_df, keys, data.loss_weights(settings), settings.batch_size
    )
    loss_factors_df = broadcast_if_small(
        pin(weighted_df.select(data.identity, "loss_factor"))
    )
    passthrough_cols = projected_df.columns
    schema = f"{projected_df.schema.toDDL()}, logits ARRAY<DOUBLE>"

    def score_batches(
        parameters: Parameters, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            logits = to_column(
                compute_logits(parameters, to_inputs(batch)), pa.list_(pa.float64())
            )
            yield batch.select(passthrough_cols).append_column("logits", logits)

    def evaluate(parameters: Parameters) -> MetricsDict:
        scored_df = with_predictions(
            labelled_df.mapInArrow(partial(score_batches, parameters), schema),
            num_classes,
        )
        if strategy.are_large:
            # Distributed ranking reads the scores twice more, so materialise them to avoid rescanning the inputs.
            # Re-add the split as a literal so that the sort does not have to compare it.
            scored_df = pin(scored_df.drop("logits", "split")).withColumn(
                "split", F.lit(split)
            )
        loss_df = scored_df.join(loss_factors_df, data.identity).withColumn(
            "loss", F.expr("loss * loss_factor")
        )
        actions = [
            compute_confusion_cells(loss_df, []).toArrow,
            lambda: compute_macro_auc(scored_df, strategy).collect(),
        ]
        cells, (auc_row,) = run_concurrently(scored_df.sparkSession, actions)
        labels, predictions, counts, losses = (
            column.to_numpy() for column in cells.columns
        )
        confusion = np.zeros((num_classes, num_classes), np.int64)
        confusion[labels, predictions] = counts
        return metrics_from_confusion(
            confusion, math.fsum(losses) / num_rows, auc_row.auc_macro_ovr
        )

    return evaluate


def _apply_dropout(inputs: np.ndarray, seeds: np.ndarray, rate: float) -> np.ndarray:
    """Apply inverted dropout with per-row ``seeds``: zero values with probability ``rate`` and rescale the rest."""
    draws = np.stack(
        [
            np.random.default_rng(seed).random(inputs.shape[1])
            for seed in seeds.view(np.uint64)
        ]
    )
    return inputs * (draws >= rate) / (1 - rate)


def _sample_epoch_rows(
    data: TrainingData, settings: RunSettings, epoch: int, steps: int
) -> DataFrame:
    """Return the training rows with their ``step``, dropout seed (``bits``) and sample count (``copies``).

    The weighted sampler balances the classes by stochastically rounding each row's class weight.
    """

    def epoch_bits(purpose: str) -> Column:
        return random_bits(settings.seed, f"{purpose}/{epoch}", data.identity)

    copies = F.lit(1)
    if settings.use_weighted_sampler:
        copies = F.floor(
            F.get(F.lit(list(data.class_weights)), "class_index")
            + bits_to_uniform(epoch_bits("copies"))
        )
    columns = {
        "step": F.pmod(epoch_bits("step"), steps),
        "bits": epoch_bits("dropout"),
        "copies": copies,
        "epoch": F.lit(epoch),
    }
    sampled_df = data.part("train").withColumns(columns).filter("copies > 0")
    return sampled_df.withColumns(dict(data.epoch_columns)).drop(data.identity, "epoch")


def _train_epoch(
    data: TrainingData,
    descent: control.MomentumOptimizer,
    settings: RunSettings,
    steps: int,
    epoch: int,
    rate: float,
) -> MetricsDict:
    """Train for one epoch and return the training metrics accumulated over its steps."""
    to_inputs = data.to_inputs
    loss_weights = data.loss_weights(settings)

    def compute_partial_sums(parameters: Parameters, batch: pa.RecordBatch) -> Sums:
        inputs = to_inputs(batch)
        labels = _get_labels(batch)
        copies = batch["copies"].to_numpy()
        if settings.dropout:
            inputs = _apply_dropout(inputs, batch["bits"].to_numpy(), settings.dropout)
        logits = compute_logits(parameters, inputs)
        gradients = compute_gradients(
            inputs, logits, labels, copies * loss_weights[labels]
        )
        return gradients | compute_metric_sums(logits, labels, loss_weights, copies)

    shards = data.shards["train"]
    sampled_df = _sample_epoch_rows(data, settings, epoch, steps)
    epoch_sums = {}
    for step in range(steps):
        params = descent.parameters
        sums = shards.sum(
            sampled_df.filter(f"step = {step}"),
            partial(compute_partial_sums, params),
            _partial_sums_bytes(params),
        )
        if sums:
            descent.step(
                {name: sums.pop(name) / sums["weight"] for name in params}, rate
            )
            # Normalise the loss weights within each step, then weight each step by its row count.
            num_rows = sums["confusion"].sum()
            epoch_sums = merge_sums(
                [
                    epoch_sums,
                    sums
                    | {
                        "loss": sums["loss"] / sums["weight"] * num_rows,
                        "weight": num_rows,
                    },
                ]
            )
    if not epoch_sums:
        raise ValueError(_NO_ROWS_MESSAGE)
    return metrics_from_sums(epoch_sums)


def fit(
    data: TrainingData,
    parameters: Parameters,
    settings: RunSettings,
    run: RunFolder,
    steps_per_epoch: int,
) -> list[MetricsDict]:
    """Train from ``parameters`` as a new attempt of ``run`` and return its history, one record per epoch.

    Each epoch logs its record and saves the last checkpoint, plus the best checkpoint if the score improved.
    Validation runs concurrently with the next training epoch, unless its score could trigger early stopping
    or change the learning rate. No work is discarded, and the history matches a sequential run.
    """
    control.validate_settings(settings)
    if steps_per_epoch < 1:
        raise ValueError("An epoch needs at least one step.")
    optimizer = control.MomentumOptimizer(parameters, settings)
    scheduler = control.LearningRateScheduler(settings)
    early_stopping = control.EarlyStopping(settings.early_stopping_patience)
    base_metadata = {"classes": list(data.classes), "settings": asdict(settings)}
    attempt = run.next_attempt()
    history = []
    validate = make_split_evaluator(data, "val", settings)
    if validate is None:
        raise ValueError(_NO_ROWS_MESSAGE)
    train = partial(_train_epoch, data, optimizer, settings, steps_per_epoch)

    def validate_and_train(epoch: int, rate: float | None) -> list[MetricsDict]:
        """Return the current model's validation metrics, plus training metrics for ``epoch`` if ``rate`` is known."""
        train_jobs = (
            []
            if rate is None or epoch > settings.epochs
            else [partial(train, epoch, rate)]
        )
        return run_concurrently(
            data.shards["val"].rows.sparkSession,
            [partial(validate, optimizer.parameters), *train_jobs],
        )

    start_time = time.monotonic()
    val_metrics, *next_train_metrics = validate_and_train(1, scheduler.rate)
    for epoch in range(1, settings.epochs + 1):
        train_metrics = (
            next_train_metrics[0]
            if next_train_metrics
            else train(epoch, scheduler.rate)
        )
        trained_params = optimizer.parameters
        previous_val_loss = val_metrics["loss"]
        next_rate = (
            None if early_stopping.should_stop(epoch) else scheduler.sure_rate(epoch)
        )
        val_metrics, *next_train_metrics = validate_and_train(epoch + 1, next_rate)
        score = val_metrics[settings.monitor_metric]
        scheduler.finish_epoch(epoch, score)
        improved = early_stopping.improves(epoch, score)
        history.append(
            {
                "attempt": attempt,
                "epoch": epoch,
                "learning_rate": scheduler.rate,
                "epoch_time_seconds": round(time.monotonic() - start_time, 2),
                **{f"train_{name}": value for name, value in train_metrics.items()},
                **{f"val_{name}": value for name, value in val_metrics.items()},
                "val_loss_before": previous_val_loss,
                "improved": improved,
                "best_score": early_stopping.best_score,
            }
        )
        metadata = base_metadata | {
            "epoch": epoch,
            "best_score": early_stopping.best_score,
        }
        start_time = time.monotonic()
        run.record_epoch(history, trained_params, metadata, improved)
        if early_stopping.should_stop(epoch):
            break
    return history


def train_full_batch(
    shards: CachedShards,
    to_inputs: InputTransform,
    parameters: Parameters,
    settings: RunSettings,
) -> Iterator[MetricsDict]:
    """Run full-batch training with one update per epoch, yielding the metrics after each update.

    ``shards`` holds both training and validation rows, identified by ``split``. Training is deterministic,
    and a single pass evaluates an update and computes the gradients for the next one.
    """
    uniform_weights = np.ones(len(parameters[BIAS]))

    def compute_gradients_and_metrics(
        params: Parameters,
    ) -> tuple[Parameters, float, MetricsDict]:
        def compute_partial_sums(batch: pa.RecordBatch) -> Sums:
            inputs = to_inputs(batch)
            labels = _get_labels(batch)
            is_train = batch["split"].to_numpy(zero_copy_only=False) == "train"
            logits = compute_logits(params, inputs)
            train_sums = {
                "train_loss": -log_softmax(logits)[is_train, labels[is_train]].sum(),
                "rows": is_train.sum(),
            }
            val_sums = compute_metric_sums(
                logits, labels, uniform_weights, copies=~is_train
            )
            return (
                compute_gradients(inputs, logits, labels, is_train)
                | train_sums
                | val_sums
            )

        sums = shards.sum(
            shards.rows, compute_partial_sums, _partial_sums_bytes(params)
        )
        if not (sums and sums["rows"] and sums["weight"]):
            raise ValueError(_NO_ROWS_MESSAGE)
        num_rows = sums["rows"]
        return (
            {name: sums[name] / num_rows for name in params},
            float(sums["train_loss"] / num_rows),
            metrics_from_sums(sums),
        )

    control.validate_settings(settings)
    optimizer = control.MomentumOptimizer(parameters, settings)
    scheduler = control.LearningRateScheduler(settings)
    early_stopping = control.EarlyStopping(settings.early_stopping_patience)
    gradients, _, _ = compute_gradients_and_metrics(parameters)
    for epoch in range(1, settings.epochs + 1):
        optimizer.step(gradients, scheduler.rate)
        gradients, train_loss, val_metrics = compute_gradients_and_metrics(
            optimizer.parameters
        )
        score = val_metrics[settings.monitor_metric]
        improved = early_stopping.improves(
            epoch, score and round(score, RANKING_DECIMALS)
        )
        val_fields = {f"val_{name}": value for name, value in val_metrics.items()}
        yield {
            "epoch": epoch,
            "rate_used": scheduler.rate,
            "train_loss": train_loss,
            **val_fields,
            "improved": improved,
        }
        scheduler.finish_epoch(epoch, score)
        if early_stopping.should_stop(epoch):
            break
