"""Streaming deduplication and scoring of incoming image files."""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pixelvet.functions import paths
from pixelvet.learning.scoring import score_deliveries
from pixelvet.operators.audit import content_sha256, file_size
from pixelvet.operators.resident import PartitionPinnedTable
from pixelvet.runtime import pin, run_concurrently
from pixelvet.sources.checkpoints import ModelSet
from pixelvet.sources.keyed_table import KeyedTable
from pixelvet.sources.storage import Location
from pixelvet.streaming.live import LiveResult

MAX_DAYS_LATE = 3
_SECONDS_PER_DAY = 86_400
_GLOB_METACHARACTERS = re.compile(r"[\\*?\[\]{}]")


def _source_position() -> Column:
    """Return a struct of each row's source file path and row index."""
    return F.struct(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.row_index").alias("row"),
    )


def _append_deduplicated(
    deliveries: DataFrame, candidates: DataFrame, keys: Sequence[str], output: str
) -> LiveResult:
    """Deduplicate deliveries by ``keys`` and content hash, and append them to ``accepted.parquet``.

    Only hashes and source positions are aggregated, so image bytes are never shuffled, and map-side partial
    aggregation keeps frequent images from becoming hot keys. The retained rows are then reread from their
    source files. Each micro-batch directory is committed atomically and exactly once, even on retries.
    """
    spark = deliveries.sparkSession
    table = Location(deliveries.sparkSession, f"{output}/accepted.parquet")
    output_columns = (
        content_sha256(),
        file_size(),
        "*",
        F.col("sent_at").cast("date").alias("sent_day"),
    )
    images = candidates.filter(paths.has_extension() & F.isnotnull("content"))
    dedup_state = (
        images.withColumn("batch_time", F.current_timestamp())
        .groupBy(*keys, content_sha256())
        .agg(
            F.min("origin").alias("origin"),
            (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
        )
    )

    def append_batch(batch: DataFrame, batch_id: int) -> None:
        new_origins = pin(batch)
        target = table / f"batch={batch_id}"
        # Safe to collect: these are a subset of the batch's file paths, which the stream already holds in memory.
        source_paths = [
            unquote(row.path)
            for row in new_origins.select("origin.path").distinct().collect()
        ]
        if source_paths and not target.exists():
            escaped_paths = [
                _GLOB_METACHARACTERS.sub(r"\\\g<0>", path) for path in source_paths
            ]
            source = batch.sparkSession.read.schema(deliveries.schema).parquet(
                *escaped_paths
            )
            joined = PartitionPinnedTable(
                source.withColumn("origin", _source_position()), "origin"
            ).attach(new_origins, "origin")
            staging = table / f"_draft-{uuid.uuid4().hex}"
            joined.filter("is_new").select("row.*").drop("origin").select(
                *output_columns
            ).write.parquet(staging.path)
            staging.move_to(target)

    table.make_folder()
    writer = (
        dedup_state.filter("is_new")
        .select("origin", "is_new")
        .writeStream.outputMode("update")
        .foreachBatch(append_batch)
    )
    schema = deliveries.select(*output_columns).schema
    return LiveResult(
        writer,
        output,
        lambda: spark.read.schema(schema).parquet(table.path).select(*schema.names),
    )


def distinct_files(deliveries: DataFrame, output: str) -> LiveResult:
    """Deduplicate images by content across the whole stream. State keeps one row per content hash indefinitely."""
    return _append_deduplicated(
        deliveries, deliveries.withColumn("origin", _source_position()), [], output
    )


def distinct_files_per_day(
    deliveries: DataFrame, output: str, max_days_late: int = MAX_DAYS_LATE
) -> LiveResult:
    """Deduplicate images by content within each ``sent_day``, evicting state for days behind the watermark.

    Rows at most ``max_days_late`` days behind the latest row of earlier batches are never dropped as late.
    """
    day_start = F.timestamp_seconds(
        F.unix_date(F.col("sent_at").cast("date")).cast("bigint") * _SECONDS_PER_DAY
    )
    candidates = deliveries.withColumns(
        {"origin": _source_position(), "day_start": day_start}
    )
    # A row exactly on the watermark counts as late, hence the extra day.
    watermarked = candidates.withWatermark("day_start", f"{max_days_late + 1} days")
    return _append_deduplicated(deliveries, watermarked, ["day_start"], output)


def latest_predictions(
    deliveries: DataFrame, output: str, models: ModelSet
) -> LiveResult:
    """Upsert the prediction for the latest scorable delivery per path, regardless of arrival order.

    Deliveries that cannot be scored are written to the ``quarantine`` keyed table with a reason.
    """
    spark = deliveries.sparkSession
    table = KeyedTable(
        spark, f"{output}/table", ["relative_path"], ["sent_at", "delivery_id"]
    )
    quarantine = KeyedTable(spark, f"{output}/quarantine", ["delivery_id"], ["sent_at"])
    delivery_columns = ["relative_path", "delivery_id", "checkpoint_id", "sent_at"]

    def upsert_batch(batch: DataFrame, _: int) -> None:
        batch_results = pin(batch)
        scored = batch_results.filter("reason IS NULL").drop("reason")
        rejected = batch_results.filter("reason IS NOT NULL").select(
            *delivery_columns, "reason"
        )
        run_concurrently(
            spark, [lambda: table.upsert(scored), lambda: quarantine.upsert(rejected)]
        )

    results = score_deliveries(deliveries, models, top_k=1)
    predictions = results.select(
        *delivery_columns, "predicted_index", "predicted_class", "confidence", "reason"
    )
    return LiveResult(
        predictions.writeStream.foreachBatch(upsert_batch), output, table.read
    )
