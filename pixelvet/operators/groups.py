"""Skew-aware grouped operations for data where most groups are small and a few are huge.

Group sizes are computed first, from the key columns alone. Groups that fit in a block are shuffled once,
and all later windows and aggregations reuse that partitioning. Only the remaining groups use the more
expensive strategy that distributes one group across many tasks. Both strategies give the same result.

The row counts also determine the number of partitions. Spark would size partitions by compressed bytes,
but the hash tables built from them take about fifty times as much memory.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pixelvet.operators import ordering
from pixelvet.operators.joins import join_null_safe, salted_lookup_join
from pixelvet.runtime import pin

# Maximum number of large-group keys to broadcast; above this, all groups are treated as large.
MAX_LISTED_GROUPS = 100_000
# Maximum number of values in a small group, regardless of row width.
_MAX_GROUP_VALUES = 4_000_000
# Upper bounds on the average number of rows and values per task.
_ROWS_PER_TASK = 131_072
_VALUES_PER_TASK = 1_000_000


@dataclass(frozen=True)
class Groups:
    """Execution strategy for operations on either small or large groups.

    ``keys`` are the grouping columns, and the ``identity`` column identifies a row within its group. Joins and
    running aggregates require non-null keys. If ``partitions`` is not set, Spark chooses the partition count.
    """

    keys: Sequence[str]
    identity: str
    are_large: bool
    partitions: int | None = None

    @classmethod
    def of_size(
        cls, keys: Sequence[str], identity: str, num_rows: int, width: int = 1
    ) -> Groups:
        """Create the strategy for groups known to have at most ``num_rows`` rows of ``width`` values."""
        return cls(keys, identity, are_large=num_rows > _max_small_group_rows(width))

    def gather(self, rows: DataFrame) -> DataFrame:
        """Repartition by key to co-locate each small group; large groups are not repartitioned."""
        if self.are_large:
            return rows
        return (
            rows.repartition(self.partitions, *self.keys)
            if self.partitions
            else rows.repartition(*self.keys)
        )

    def deal(self, rows: DataFrame) -> DataFrame:
        """Repartition like ``gather``, but also size partitions for large groups, which deduplication shuffles anyway."""
        if self.are_large and self.partitions:
            return rows.repartition(self.partitions, *self.keys, self.identity)
        return self.gather(rows)

    def distinct(self, rows: DataFrame) -> DataFrame:
        """Deduplicate on the keys and identity column; rows that share them are assumed to be identical."""
        return self.deal(rows).dropDuplicates([*self.keys, self.identity])

    def attach(
        self, rows: DataFrame, table: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join a lookup table that has at most one row per group, salting the join for large groups."""
        if self.are_large:
            return salted_lookup_join(rows, table, self.keys, [self.identity], how)
        return rows.join(table, list(self.keys), how)

    def with_position(
        self, rows: DataFrame, order: Sequence[Column | str], name: str
    ) -> DataFrame:
        """Add a 0-based row number within each group, sorted by ``order``, which must have no ties."""
        if self.are_large:
            return ordering.with_position(rows, self.keys, order, name)
        row_number = F.row_number().over(Window.partitionBy(*self.keys).orderBy(*order))
        return rows.withColumn(name, row_number.cast("bigint") - 1)

    def with_running(
        self, rows: DataFrame, **aggregates: ordering.NamedColumns
    ) -> DataFrame:
        """Add ``ordering.with_running`` aggregates ordered by the identity column, which must be an integer."""
        if self.are_large:
            block = ordering.index_block(self.identity)
            return ordering.with_running(
                pin(rows), self.keys, [self.identity], block, **aggregates
            )
        return ordering.with_running(
            rows, self.keys, [self.identity], None, **aggregates
        )

    def with_previous(self, rows: DataFrame, *columns: str) -> DataFrame:
        """Add a ``previous`` struct with ``columns`` lagged by one row; null on a group's first row."""
        return self.with_running(
            rows, max_before={"previous": F.struct(self.identity, *columns)}
        )


GroupTransform = Callable[[DataFrame, Groups], DataFrame]


def _max_small_group_rows(width: int) -> int:
    return min(ordering.BLOCK_ROWS, _MAX_GROUP_VALUES // width)


def _partitions_for(num_rows: int, width: int, num_cores: int) -> int | None:
    """Return the smallest multiple of ``num_cores`` that meets the task size limits, or None if one wave suffices."""
    num_waves = math.ceil(
        max(num_rows / _ROWS_PER_TASK, num_rows * width / _VALUES_PER_TASK) / num_cores
    )
    return num_waves * num_cores if num_waves > 1 else None


def apply_by_group_size(
    rows: DataFrame,
    keys: Sequence[str],
    identity: str,
    transform: GroupTransform,
    width: int = 1,
) -> DataFrame:
    """Apply ``transform`` separately to the small and the large groups, and union the results.

    ``width`` is the number of values that ``transform`` holds per row. Rows with a null key also count as a
    group. The keys of ``rows`` are read twice, so pin the input if they are expensive to compute.
    """
    sizes = rows.groupBy(*keys).count()
    is_oversized = F.col("count") > _max_small_group_rows(width)
    totals = sizes.agg(
        F.count_if(is_oversized),
        F.sum("count"),
        F.sum(F.when(is_oversized, F.col("count"))),
    )
    num_large_groups, total_rows, num_large_rows = (
        total or 0 for total in totals.first()
    )
    num_cores = rows.sparkSession.sparkContext.defaultParallelism

    def build_strategy(num_rows: int, are_large: bool) -> Groups:
        return Groups(
            keys, identity, are_large, _partitions_for(num_rows, width, num_cores)
        )

    if not num_large_groups:
        return transform(rows, build_strategy(total_rows, are_large=False))
    if num_large_groups > MAX_LISTED_GROUPS:
        return transform(rows, build_strategy(total_rows, are_large=True))

    small_strategy = build_strategy(total_rows - num_large_rows, are_large=False)
    large_strategy = build_strategy(num_large_rows, are_large=True)
    large_group_keys = F.broadcast(pin(sizes.filter(is_oversized).drop("count")))
    small_group_rows, large_group_rows = (
        join_null_safe(rows, large_group_keys, keys, how) for how in ("anti", "semi")
    )
    return transform(small_group_rows, small_strategy).unionByName(
        transform(large_group_rows, large_strategy)
    )
