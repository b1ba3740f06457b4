"""Run a streaming job on a landing folder."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from pixelvet.sources.checkpoints import open_models
from pixelvet.sources.tables import NUM_CLASSES
from pixelvet.streaming import inbox, logs, outputs
from pixelvet.streaming.live import read_landing

# Maps each streaming query to the standard table whose schema it expects in the landing folder.
SOURCE_TABLE_BY_QUERY = {
    "running-metrics": "model_outputs",
    "confusion-counts": "model_outputs",
    "distinct-files": "inbox_files",
    "distinct-files-per-day": "inbox_files",
    "latest-predictions": "inbox_files",
    "combined-log": "epoch_log",
    "standings": "epoch_log",
}


def follow(
    spark: SparkSession,
    name: str,
    landing: str,
    output: str,
    every: str | None = None,
    num_classes: int = NUM_CLASSES,
    checkpoint: str | None = None,
    default_classes: Sequence[str] = (),
) -> DataFrame:
    """Incrementally process a landing folder with the named streaming job and return its stored result.

    The job resumes from where it last stopped. If ``every`` is set, it keeps running at that trigger interval.
    """
    if name == "latest-predictions" and checkpoint is None:
        raise ValueError("Scoring a stream needs a checkpoint.")
    stream_df = read_landing(spark, landing, SOURCE_TABLE_BY_QUERY[name])
    models = checkpoint and open_models(spark, checkpoint, default_classes)
    job = {
        "running-metrics": lambda: outputs.running_metrics(
            stream_df, output, num_classes
        ),
        "confusion-counts": lambda: outputs.confusion_counts(
            stream_df, output, num_classes
        ),
        "distinct-files": lambda: inbox.distinct_files(stream_df, output),
        "distinct-files-per-day": lambda: inbox.distinct_files_per_day(
            stream_df, output
        ),
        "latest-predictions": lambda: inbox.latest_predictions(
            stream_df, output, models
        ),
        "combined-log": lambda: logs.combined_log(stream_df, output),
        "standings": lambda: logs.standings(stream_df, output),
    }[name]()
    if every:
        job.start(processingTime=every).awaitTermination()
    else:
        job.catch_up()
    return job.read()
