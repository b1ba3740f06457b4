"""Streaming ingestion of epoch logs from running experiments."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixelvet.operators.history import (
    DEFAULT_PATIENCE,
    analyse_parsed,
    compute_run_progress,
)
from pixelvet.runtime import pin
from pixelvet.sources import logs
from pixelvet.sources.keyed_table import KeyedTable
from pixelvet.sources.reports import JSON_OPTIONS, read_json
from pixelvet.streaming.live import LiveResult

# Maximum number of run IDs to push down as an IN filter, which lets the scan skip files of other runs.
_MAX_LISTED_RUNS = 10_000


def combined_log(
    lines: DataFrame, output: str, figures: Sequence[str] = logs.METRIC_COLUMNS
) -> LiveResult:
    """Append each run's records to one JSON Lines log exactly once, even with late or duplicate input.

    Valid records go to ``log/kind=record``; invalid lines go to ``log/kind=quarantine`` with a reason.
    A single file sink writes both partitions, so they are committed together and existing files are never modified.
    """
    path = f"{output}/log"
    parsed = logs.parse_lines(lines.dropDuplicates(list(logs.LINE_KEYS)), figures)
    record_columns = [*logs.LINE_KEYS, "epoch", *figures, "logged_at"]
    is_valid = F.isnotnull("epoch")
    entries = parsed.select(
        F.when(is_valid, "record").otherwise("quarantine").alias("kind"),
        F.when(is_valid, F.to_json(F.struct(*record_columns), JSON_OPTIONS))
        .otherwise(
            F.to_json(F.struct(*lines.columns, logs.rejection_reason()), JSON_OPTIONS)
        )
        .alias("value"),
    )

    def read_records() -> DataFrame:
        schema = parsed.select(*record_columns, F.lit("").alias("kind")).schema
        return (
            read_json(lines.sparkSession, path, schema)
            .filter("kind = 'record'")
            .drop("kind")
        )

    return LiveResult(
        entries.writeStream.format("text").partitionBy("kind").option("path", path),
        output,
        read_records,
    )


def _filter_by_runs(records: DataFrame, runs: DataFrame) -> DataFrame:
    run_ids = runs.limit(_MAX_LISTED_RUNS + 1).toArrow()["run_id"].to_pylist()
    if 0 < len(run_ids) <= _MAX_LISTED_RUNS:
        return records.filter(f"run_id IN ({', '.join(map(str, run_ids))})")
    return records.join(runs, "run_id", "left_semi") if run_ids else records.limit(0)


def standings(
    lines: DataFrame, output: str, patience: int = DEFAULT_PATIENCE
) -> LiveResult:
    """Maintain one row per run with its last and best epoch, regardless of the order in which lines arrive.

    A late line can shift the boundary between attempts, so a running aggregate is not sufficient. Epochs
    and scores are stored in a narrow table instead of per-run streaming state, and only the runs present
    in a micro-batch are recomputed.
    """
    spark = lines.sparkSession
    records_table = KeyedTable(spark, f"{output}/records", logs.LINE_KEYS, ["epoch"])
    standings_table = KeyedTable(spark, f"{output}/table", ["run_id"], ["batch_id"])

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        updates = pin(batch)
        records_table.upsert(updates)
        affected_records = pin(
            records_table.read(
                lambda df: _filter_by_runs(df, updates.select("run_id").distinct())
            )
        )
        progress = analyse_parsed(
            affected_records, lambda history: compute_run_progress(history, patience)
        )
        standings_table.upsert(
            progress.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        )

    parsed = logs.parse_lines(lines, ["val_f1_macro"]).filter("epoch IS NOT NULL")
    writer = parsed.select(
        *logs.LINE_KEYS, "epoch", "val_f1_macro"
    ).writeStream.foreachBatch(upsert_batch)
    return LiveResult(writer, output, lambda: standings_table.read().drop("batch_id"))
