"""Shared streaming utilities: a landing directory source and a checkpointed job wrapper."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from pixelvet.sources.storage import Location
from pixelvet.sources.tables import SCHEMAS

# Soft limit on the input size of each micro-batch when processing a backlog.
MAX_BYTES_PER_BATCH = 64 << 30


def read_landing(
    spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files arriving under ``folder``, using the standard schema for ``table``."""
    Location(spark, folder).make_folder()
    limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": MAX_BYTES_PER_BATCH}
    )
    return (
        spark.readStream.schema(SCHEMAS[table])
        .options(recursiveFileLookup=True, **limit)
        .parquet(folder)
    )


@dataclass(frozen=True)
class LiveResult:
    """A streaming job and a reader for the result it stores under ``output``.

    The checkpoint is also stored under ``output``, so a restarted job resumes where it stopped.
    """

    writer: DataStreamWriter
    output: str
    read: Callable[[], DataFrame]

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start the query in the background with a trigger such as ``processingTime="1 minute"``."""
        return (
            self.writer.option("checkpointLocation", f"{self.output}/progress")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self) -> StreamingQuery:
        """Process all currently available data, then stop."""
        query = self.start(availableNow=True)
        query.awaitTermination()
        return query
