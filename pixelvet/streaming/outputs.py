"""Streaming metrics over model outputs.

Each row is counted exactly once, even if it is duplicated or arbitrarily late, so deduplication state
is kept without a watermark. State is keyed by pass and sample block, and holds a bitmap (one bit per
sample) and the block's totals. A micro-batch only updates the blocks that its rows belong to, and a
very large pass is distributed across many blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from pixelvet.operators.outputs import (
    PASS,
    SAMPLE,
    filter_valid_outputs,
    with_predictions,
)
from pixelvet.sources.keyed_table import KeyedTable
from pixelvet.streaming.live import LiveResult

BLOCK_SAMPLES = 8_192

_UNIX_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_STATE_FIELDS = "seen BINARY, totals BINARY"
# Aggregates per ``kind`` within a block: row count, total loss and latest timestamp in microseconds.
_TOTALS_DTYPE = np.dtype(
    [("kind", "<i8"), ("n", "<i8"), ("loss", "<f8"), ("latest", "<i8")]
)
_BLOCK_KEYS = (*PASS, "block")
_BLOCK_FIELDS = "run_id BIGINT, epoch INT, split STRING, block BIGINT"
_TOTAL_FIELDS = "kind BIGINT, n BIGINT, loss DOUBLE, latest BIGINT"


def _sum_by_kind(rows: np.ndarray) -> np.ndarray:
    rows = rows[np.argsort(rows["kind"], kind="stable")]
    group_starts = np.flatnonzero(np.diff(rows["kind"], prepend=-1))
    totals = rows[group_starts]
    for name, ufunc in (("n", np.add), ("loss", np.add), ("latest", np.maximum)):
        totals[name] = ufunc.reduceat(rows[name], group_starts)
    return totals


def _update_block(
    block: tuple, batches: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Add previously unseen samples to a block's state, and emit its totals if they changed."""
    bitmap, totals_bytes = (
        state.get if state.exists else (bytes(BLOCK_SAMPLES // 8), b"")
    )
    seen, totals = np.unpackbits(np.frombuffer(bitmap, np.uint8)), np.frombuffer(
        totals_bytes, _TOTALS_DTYPE
    )
    previous_count = totals["n"].sum()
    for batch in batches:
        offsets, row_indices = np.unique(
            batch["sample_index"].to_numpy() % BLOCK_SAMPLES, return_index=True
        )
        if len(row_indices := row_indices[seen[offsets] == 0]):
            seen[offsets], new_rows = 1, np.ones(len(row_indices), _TOTALS_DTYPE)
            for name in ("kind", "loss", "latest"):
                new_rows[name] = batch[name].to_numpy()[row_indices]
            totals = _sum_by_kind(np.concatenate([totals, new_rows]))
    if totals["n"].sum() > previous_count:
        state.update((np.packbits(seen).tobytes(), totals.tobytes()))
        yield pd.DataFrame(
            dict(zip(_BLOCK_KEYS, block))
            | {name: totals[name] for name in _TOTALS_DTYPE.names}
        )


def _aggregate_block_totals(
    outputs: DataFrame,
    output: str,
    num_classes: int,
    kind: Column,
    build_report: Callable[[DataFrame], DataFrame],
) -> LiveResult:
    """Upsert the block totals changed by each micro-batch. Counts only increase, so the highest is the latest."""
    logged_at_micros = F.expr(
        f"timestampdiff(MICROSECOND, {_UNIX_EPOCH}, logged_at) AS latest"
    )
    block = F.expr(f"sample_index DIV {BLOCK_SAMPLES} AS block")
    predictions = with_predictions(
        filter_valid_outputs(outputs, num_classes), num_classes
    )
    blocks = predictions.select(
        *SAMPLE, block, kind.cast("bigint").alias("kind"), "loss", logged_at_micros
    ).groupBy(*_BLOCK_KEYS)
    totals = blocks.applyInPandasWithState(
        _update_block,
        f"{_BLOCK_FIELDS}, {_TOTAL_FIELDS}",
        _STATE_FIELDS,
        "update",
        GroupStateTimeout.NoTimeout,
    )
    table = KeyedTable(
        outputs.sparkSession, f"{output}/table", [*_BLOCK_KEYS, "kind"], ["n"]
    )
    writer = totals.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, _: table.upsert(batch_df)
    )
    return LiveResult(writer, output, lambda: build_report(table.read()))


def running_metrics(outputs: DataFrame, output: str, num_classes: int) -> LiveResult:
    """Compute the running sample count, mean loss, accuracy and latest timestamp for each pass."""

    def build_report(totals: DataFrame) -> DataFrame:
        return totals.groupBy(*PASS).agg(
            F.expr("sum(n) AS samples_seen"),
            F.expr("sum(loss) / sum(n) AS running_loss"),
            F.expr("sum(n * kind) / sum(n) AS running_accuracy"),
            F.expr(
                f"{_UNIX_EPOCH} + max(latest) * INTERVAL '0.000001' SECOND AS last_logged_at"
            ),
        )

    return _aggregate_block_totals(
        outputs, output, num_classes, F.col("is_correct"), build_report
    )


def confusion_counts(outputs: DataFrame, output: str, num_classes: int) -> LiveResult:
    """Compute the non-zero cells of each pass's confusion matrix."""

    def build_report(totals: DataFrame) -> DataFrame:
        cell_exprs = (
            f"int(kind DIV {num_classes}) AS true_index",
            f"int(kind % {num_classes}) AS predicted_index",
        )
        return totals.groupBy(*PASS, *map(F.expr, cell_exprs)).agg(
            F.sum("n").alias("n")
        )

    return _aggregate_block_totals(
        outputs,
        output,
        num_classes,
        F.expr(f"true_index * {num_classes}L + predicted_index"),
        build_report,
    )
