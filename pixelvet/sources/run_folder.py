"""Output directory for a training run's log, history and checkpoints."""

from __future__ import annotations

import csv
import io
import json
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import SparkSession

from pixelvet.learning.linear import Parameters
from pixelvet.sources.checkpoints import serialize_checkpoint
from pixelvet.sources.storage import Location


class RunFolder:
    """Training run artifacts. The log covers all attempts; the history CSV covers only the current one."""

    def __init__(self, spark: SparkSession, path: str):
        self.root = Location(spark, path)
        self.log = self.root / "logs/training_log.jsonl"
        self.history = self.root / "training_history.csv"
        self.best_checkpoint = self.root / "checkpoints/best.npz"
        self.last_checkpoint = self.root / "checkpoints/last.npz"

    def _log_text(self) -> str:
        return self.log.read_text() if self.log.exists() else ""

    def next_attempt(self) -> int:
        """Return the next attempt number, starting at 1."""
        return 1 + max(
            (json.loads(line)["attempt"] for line in self._log_text().splitlines()),
            default=0,
        )

    def record_epoch(
        self,
        history: Sequence[Mapping[str, Any]],
        parameters: Parameters,
        metadata: Mapping[str, Any],
        is_best: bool,
    ) -> None:
        """Save checkpoints before logging the last ``history`` record, so an epoch is never logged without weights."""
        checkpoint = serialize_checkpoint(parameters, metadata)
        if is_best:
            self.best_checkpoint.write_bytes(checkpoint)
        self.last_checkpoint.write_bytes(checkpoint)
        # Rewrite the log because object stores cannot append. This is cheap at one short line per epoch.
        self.log.write_text(
            self._log_text() + json.dumps(history[-1], allow_nan=False) + "\n"
        )
        csv_buffer = io.StringIO()
        writer = csv.DictWriter(csv_buffer, list(history[-1]), lineterminator="\n")
        writer.writeheader()
        writer.writerows(history)
        self.history.write_text(csv_buffer.getvalue())
