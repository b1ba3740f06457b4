"""Plans that backfill streaming jobs from stored tables and return the final persisted results."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelvet.sources.checkpoints import load_released_models
from pixelvet.sources.tables import NUM_CLASSES, read_classes, read_table
from pixelvet.streaming import inbox, logs, outputs
from pixelvet.streaming.replay import replay

LOGGED_METRICS = ("epoch_time_seconds", "train_loss", "val_loss", "val_f1_macro")


def stream_running_metrics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update the running loss and accuracy for each pass as model outputs arrive."""
    return replay(
        spark,
        data_dir,
        "model_outputs",
        partial(outputs.running_metrics, num_classes=NUM_CLASSES),
        output,
    )


def stream_confusion_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update the confusion matrix counts for each pass as model outputs arrive."""
    return replay(
        spark,
        data_dir,
        "model_outputs",
        partial(outputs.confusion_counts, num_classes=NUM_CLASSES),
        output,
    )


def stream_duplicate_filter(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate inbox deliveries by content."""
    deduplicated_df = replay(
        spark, data_dir, "inbox_files", inbox.distinct_files, output
    )
    return deduplicated_df.select(
        "sha256", "file_size_bytes", "delivery_id", "relative_path"
    )


def stream_duplicate_filter_daily(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate inbox deliveries by content within each day, replaying in date order to avoid late data."""
    sent_day = F.unix_date(F.col("sent_at").cast("date"))
    deduplicated_df = replay(
        spark,
        data_dir,
        "inbox_files",
        inbox.distinct_files_per_day,
        output,
        order=sent_day,
    )
    return deduplicated_df.select(
        "sent_day", "sha256", "file_size_bytes", "delivery_id"
    )


def stream_epoch_log_append(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append the completed epochs of all runs to a combined log."""
    return replay(
        spark,
        data_dir,
        "epoch_log",
        partial(logs.combined_log, figures=LOGGED_METRICS),
        output,
    )


def stream_best_epoch_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the best and latest epoch for each run as log lines arrive."""
    return replay(spark, data_dir, "epoch_log", logs.standings, output)


def stream_inbox_inference(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the latest prediction for each path in the inbox."""
    models = load_released_models(
        read_table(spark, data_dir, "checkpoints"), read_classes(spark, data_dir)
    )
    return replay(
        spark,
        data_dir,
        "inbox_files",
        partial(inbox.latest_predictions, models=models),
        output,
    )
