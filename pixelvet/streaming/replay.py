"""Replay a stored table through a streaming job to backfill its result."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelvet.runtime import make_scratch_path
from pixelvet.sources.storage import Location
from pixelvet.sources.tables import read_table, table_path
from pixelvet.streaming.live import LiveResult, read_landing

DEFAULT_NUM_BATCHES = 3
_MAX_FILES_PER_BATCH = 1_000


def file_row_index() -> Column:
    """Return each row's index within its Parquet file."""
    return F.col("_metadata.row_index")


def assign_batch_index(df: DataFrame, order: Column, num_batches: int) -> Column:
    """Return a zero-based batch index by splitting the numeric ``order`` into ``num_batches`` equal-width ranges."""
    min_value, max_value = df.agg(F.min(order), F.max(order)).first()
    if min_value is None:
        return F.lit(0)
    return F.least(
        F.floor((order - min_value) / (max_value - min_value + 1) * num_batches),
        F.lit(num_batches - 1),
    )


def replay(
    spark: SparkSession,
    data_dir: str,
    table: str,
    job: Callable[[DataFrame, str], LiveResult],
    output: str | None = None,
    order: Column | None = None,
    num_batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Stream a whole table through ``job(stream, output)`` in several batches, and return the job's result.

    Without ``order``, a single run of the job processes the table. It is read in place unless it has
    fewer than ``num_batches`` files, in which case it is first rewritten as smaller files.

    With a numeric ``order``, the table is partitioned into batches in a single write. The batches are
    moved to the landing directory one at a time, and the job resumes from its checkpoint for each.
    """
    df = read_table(spark, data_dir, table)
    output = output or make_scratch_path(spark, "stream")
    landing = Location(spark, f"{output}/landing")
    if order is None:
        source_path = table_path(data_dir, table)
        if len(df.inputFiles()) < num_batches:
            df.write.option(
                "maxRecordsPerFile", math.ceil(df.count() / num_batches)
            ).parquet(landing.path)
            source_path = landing.path
            df = spark.read.schema(df.schema).parquet(landing.path)
        files_per_batch = min(
            max(len(df.inputFiles()) // num_batches, 1), _MAX_FILES_PER_BATCH
        )
        live_result = job(
            read_landing(spark, source_path, table, files_per_batch), output
        )
        live_result.catch_up()
        return live_result.read()

    staging = Location(spark, f"{output}/waiting")
    df.withColumn("load", assign_batch_index(df, order, num_batches)).write.partitionBy(
        "load"
    ).parquet(staging.path)
    live_result = job(read_landing(spark, landing.path, table), output)
    for partition_dir in (f"load={batch_index}" for batch_index in range(num_batches)):
        if (staging / partition_dir).exists():
            (staging / partition_dir).move_to(landing / partition_dir)
        live_result.catch_up()
    return live_result.read()
