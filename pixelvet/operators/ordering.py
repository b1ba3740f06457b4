"""Row numbers and running totals for groups that are too large for one task.

A standard window function sends a whole group to one task. Here each group is split into consecutive
blocks; each block is processed independently and then offset by the totals of the preceding blocks.
Only those totals, one row per block, go to a single task. Running totals require non-null keys.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pixelvet.operators.joins import broadcast_if_small, join_null_safe
from pixelvet.runtime import pin

# Maximum number of rows from one group that a task processes as a single block.
BLOCK_ROWS = 65_536
_RANDOM_BLOCK_BITS = 12

NamedColumns = Mapping[str, Column]


def with_running(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    block_id: Column | None,
    *,
    sum_before: NamedColumns | None = None,
    max_before: NamedColumns | None = None,
    sum_overall: NamedColumns | None = None,
) -> DataFrame:
    """Add running sums and maxima over the preceding rows of each group, and sums over the whole group.

    ``block_id`` must be non-decreasing in ``order``. Pass ``None`` only for groups known to be small.
    With no preceding rows, the sum is 0 and the maximum is null.
    """
    sums = sum_before or {}
    maxima = max_before or {}
    group_sums = sum_overall or {}
    if block_id is None:
        window = Window.partitionBy(*keys).orderBy(*order)
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        full_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return rows.withColumns(
            {
                name: F.coalesce(F.sum(value).over(preceding_window), F.lit(0))
                for name, value in sums.items()
            }
            | {
                name: F.max(value).over(preceding_window)
                for name, value in maxima.items()
            }
            | {
                name: F.sum(value).over(full_window)
                for name, value in group_sums.items()
            }
        )

    block_keys = [*keys, "_block"]
    blocked = rows.withColumn("_block", block_id)
    block_totals = blocked.groupBy(*block_keys).agg(
        *(F.sum(value).alias(name) for name, value in {**sums, **group_sums}.items()),
        *(F.max(value).alias(name) for name, value in maxima.items()),
    )
    offset_cols = {name: f"_carried_{name}" for name in (*sums, *maxima)}
    offsets = with_running(
        block_totals,
        keys,
        ["_block"],
        None,
        sum_before={offset_cols[name]: F.col(name) for name in sums},
        max_before={offset_cols[name]: F.col(name) for name in maxima},
        sum_overall={name: F.col(name) for name in group_sums},
    )
    adjusted_cols = {name: F.col(name) + F.col(offset_cols[name]) for name in sums}
    adjusted_cols |= {name: F.greatest(name, offset_cols[name]) for name in maxima}
    within_block = with_running(
        blocked, block_keys, order, None, sum_before=sums, max_before=maxima
    )
    joined = within_block.join(offsets.drop(*offset_cols), block_keys, "left")
    return joined.withColumns(adjusted_cols).select(
        *rows.columns, *sums, *maxima, *group_sums
    )


def with_position(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], name: str
) -> DataFrame:
    """Add a zero-based row number within each group, sorted by ``order``, which must have no ties.

    The blocks are range partitions, so they are balanced regardless of data skew.
    Spark resamples the range boundaries for every job, so the sorted rows are pinned.
    """
    sort_keys = [*keys, *order]
    sorted_df = rows.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    sorted_df = pin(
        sorted_df.withColumns(
            {"_range": F.spark_partition_id(), "_id": F.monotonically_increasing_id()}
        )
    )
    block_stats = sorted_df.groupBy(*keys, "_range").agg(
        F.min("_id").alias("_first"), F.count("*").alias("_rows")
    )
    offsets = with_running(
        block_stats, keys, ["_range"], None, sum_before={"_before": F.col("_rows")}
    )
    # Without keys there is only one offset per partition, so broadcasting is safe.
    offsets = broadcast_if_small(offsets) if keys else F.broadcast(offsets)
    joined = join_null_safe(sorted_df, offsets, [*keys, "_range"], "left")
    return joined.select(*rows.columns, F.expr("_before + _id - _first").alias(name))


def with_random_position(
    rows: DataFrame, keys: Sequence[str], bits: Column, identity: str, name: str
) -> DataFrame:
    """Add a zero-based row number within each group, sorted by the random ``bits``.

    The high-order bits already give balanced blocks, so no sampling or pinning is needed. The unique
    column ``identity`` breaks ties.
    """
    block_id = F.shiftright("_bits", 64 - _RANDOM_BLOCK_BITS)
    with_bits = rows.withColumn("_bits", bits)
    return with_running(
        with_bits, keys, ["_bits", identity], block_id, sum_before={name: F.lit(1)}
    ).drop("_bits")


def index_block(index_col: str) -> Column:
    """Return a row's block ID from an integer ``index_col`` that is unique within its group."""
    return F.expr(f"{index_col} DIV {BLOCK_ROWS}")
