"""Preprocess images into model-ready tensors for downstream training or evaluation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelvet.functions.randomness import DEFAULT_SEED
from pixelvet.operators import images
from pixelvet.operators.layout import samples
from pixelvet.runtime import spread, stage
from pixelvet.sources.collections import open_collection
from pixelvet.sources.releases import publish
from pixelvet.sources.reports import write_quarantine

# The quarantine query reads every Parquet page containing an error; narrow columns default to 20,000 rows per page.
# A limit below this one would also split the pages of small tensors, which are otherwise capped at 1 MB.
_ROWS_PER_PAGE = 200


def _publish_tensors(decoded_df: DataFrame, output: str) -> DataFrame:
    """Store the outcome of one decoding pass as ``tensors.parquet``, and take the quarantine from that."""
    with publish(decoded_df.sparkSession, output) as release:
        staged_df = stage(decoded_df, f"{release}/tensors.parquet", _ROWS_PER_PAGE)
        write_quarantine(
            images.unreadable(staged_df, "file_id", "relative_path"), release
        )
    return images.readable(staged_df).drop("relative_path")


def prepare_eval_tensors(
    spark: SparkSession, source: str, output: str, size: int
) -> DataFrame:
    """Publish and return the evaluation tensor of every readable sample; unreadable files are quarantined."""
    return _publish_tensors(
        images.with_eval_tensors(spread(samples(open_collection(spark, source))), size),
        output,
    )


def prepare_training_tensors(
    spark: SparkSession,
    source: str,
    output: str,
    size: int,
    epoch: int = 1,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Publish and return one epoch's tensors and their augmentation parameters; unreadable files are quarantined."""
    train_df = spread(samples(open_collection(spark, source), ["train"])).withColumn(
        "epoch", F.lit(epoch)
    )
    with_params_df = train_df.withColumns(images.sample_augmentation_params(seed)).drop(
        "split", "epoch"
    )
    return _publish_tensors(images.with_training_tensors(with_params_df, size), output)
