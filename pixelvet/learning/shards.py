"""Executor-side caching of training rows and tree aggregation of NumPy results over them."""

from __future__ import annotations

import copy
import io
import math
from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Sums = dict[str, np.ndarray]

# Limits on the number and total bytes of partial results merged in one task or on the driver.
FAN_IN, FAN_IN_BYTES = 64, 64 << 20
# Rows are processed in chunks of about this many bytes so that they fit in the CPU cache.
_BYTES_PER_STRETCH = 1 << 20
# Arrow batch size limit, used unless the session sets one. Each task allocates new memory to buffer a batch.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BYTES_PER_BATCH = 8_000_000
_PARTIAL_SUMS_SCHEMA = "shard BIGINT, sums BINARY"


def merge_sums(partials: Iterable[Mapping[str, np.ndarray]]) -> Sums:
    """Merge partial results by summing their arrays by key."""
    totals = {}
    for partial in partials:
        for name, values in partial.items():
            totals[name] = totals.get(name, 0) + values
    return totals


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Slice record batches into chunks of about ``_BYTES_PER_STRETCH`` bytes."""
    for batch in filter(len, batches):
        rows_per_chunk = max(1, _BYTES_PER_STRETCH * len(batch) // batch.nbytes)
        yield from (
            batch.slice(offset, rows_per_chunk)
            for offset in range(0, len(batch), rows_per_chunk)
        )


def _serialize_sums(shard: int, sums: Sums) -> pa.RecordBatch:
    buffer = io.BytesIO()
    np.savez(buffer, **sums)
    return pa.record_batch({"shard": [shard], "sums": [buffer.getvalue()]})


def _merge_serialized_sums(partials: pa.Table) -> Sums:
    """Deserialize and merge partial sums in shard order, so that reruns are bit-identical."""
    return merge_sums(
        np.load(io.BytesIO(payload.as_py()))
        for payload in partials.sort_by("shard")["sums"]
    )


class CachedShards:
    """Context manager that caches rows in their existing partitions for iterative jobs.

    Only sums leave a partition, so results are independent of partitioning, up to floating-point rounding.
    Caching is only an optimisation: a lost partition is recomputed from the stored input.
    """

    def __init__(self, rows: DataFrame):
        self.rows = rows

    def __enter__(self) -> CachedShards:
        self._count = self.rows.persist().rdd.getNumPartitions()
        conf = self.rows.sparkSession.conf
        self._limits_batches = conf.get(_BATCH_SETTING, None) is None
        if self._limits_batches:
            conf.set(_BATCH_SETTING, _BYTES_PER_BATCH)
        return self

    def __exit__(self, *_) -> None:
        if self._limits_batches:
            self.rows.sparkSession.conf.unset(_BATCH_SETTING)
        self.rows.unpersist()

    def view(self, filter_fn: Callable[[DataFrame], DataFrame]) -> CachedShards:
        """Return a view of the same cached shards, filtered by ``filter_fn``."""
        filtered = copy.copy(self)
        filtered.rows = filter_fn(self.rows)
        return filtered

    def sum(
        self,
        subset_df: DataFrame,
        map_fn: Callable[[pa.RecordBatch], Sums],
        num_bytes: int,
    ) -> Sums:
        """Apply ``map_fn`` to a subset of the cached rows and sum the results using tree aggregation.

        ``num_bytes`` is the approximate size of one result.
        """

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            yield _serialize_sums(
                TaskContext.get().partitionId(),
                merge_sums(map(map_fn, split_batches(batches))),
            )

        def merge_group(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
            return pa.Table.from_batches(
                [_serialize_sums(key[0].as_py(), _merge_serialized_sums(group))]
            )

        fan_in = max(2, min(FAN_IN, FAN_IN_BYTES // num_bytes))
        partials_df = subset_df.mapInArrow(sum_partition, _PARTIAL_SUMS_SCHEMA)
        num_partials = self._count
        while num_partials > fan_in:
            groups = partials_df.withColumn(
                "parent", F.expr(f"shard DIV {fan_in}")
            ).groupBy("parent")
            partials_df = groups.applyInArrow(merge_group, _PARTIAL_SUMS_SCHEMA)
            num_partials = math.ceil(num_partials / fan_in)
        return _merge_serialized_sums(partials_df.toArrow())
