"""Join helpers that handle data skew."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_ROWS = 100_000
MAX_BROADCAST_BYTES = 32 << 20
_NARROW_ROW_BYTES = 1_024
# Join keys with more rows than this are salted across multiple buckets.
ROWS_PER_PART = 10_000
# Any key outside the top N holds less than 1/N of the rows and does not need salting.
_MAX_HOT_KEYS = 10_000
_MAX_SALT_BUCKETS = 4_096


def _try_broadcast(table: DataFrame) -> DataFrame | None:
    """Collect ``table`` and return it with a broadcast hint, or return None if it exceeds the limits.

    To bound driver memory, the first pass collects only narrow rows and row sizes. Wide rows are
    collected only after the size check passes.
    """
    head = table.limit(MAX_BROADCAST_ROWS + 1)
    head_with_sizes = head.withColumn(
        "_bytes", F.octet_length(F.to_json(F.struct("*")))
    )
    masked_cols = (
        F.expr(f"if(_bytes <= {_NARROW_ROW_BYTES}, `{name}`, NULL) AS `{name}`")
        for name in table.columns
    )
    collected = head_with_sizes.select("_bytes", *masked_cols).toArrow()
    row_sizes = collected["_bytes"].to_numpy()
    if len(row_sizes) > MAX_BROADCAST_ROWS or row_sizes.sum() > MAX_BROADCAST_BYTES:
        return None
    rows = (
        head.toArrow()
        if (row_sizes > _NARROW_ROW_BYTES).any()
        else collected.drop_columns("_bytes")
    )
    return F.broadcast(table.sparkSession.createDataFrame(rows, table.schema))


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Materialize ``table`` with a broadcast hint if it is small; otherwise return it as is for a shuffle join."""
    broadcast_table = _try_broadcast(table)
    return table if broadcast_table is None else broadcast_table


def prefilter(rows: DataFrame, filter_keys: DataFrame) -> DataFrame:
    """Prune large ``rows`` before a join by semi-joining to ``filter_keys``, if those can be broadcast."""
    keys = _try_broadcast(filter_keys.distinct())
    return (
        rows
        if keys is None
        else rows.join(keys, filter_keys.columns, "semi").select(*rows.columns)
    )


def join_null_safe(
    rows: DataFrame, table: DataFrame, join_keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``join_keys`` with null-safe equality, so nulls match as they do in ``groupBy``."""
    aliases = {key: f"_matched_{key}" for key in join_keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    ]
    return rows.join(table.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )


def salted_lookup_join(
    rows: DataFrame,
    table: DataFrame,
    join_keys: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "inner",
    rows_per_part: int | None = None,
) -> DataFrame:
    """Join ``rows`` to a lookup ``table`` with one row per key, salting the hot keys in ``rows``.

    Rows with a hot key are hashed into salt buckets by ``salt_cols``, and the lookup row is replicated
    to each bucket. ``how`` must be ``inner`` or ``left``. The join keys of ``rows`` are evaluated twice,
    so call ``pin`` first if they are expensive to compute.
    """
    rows_per_part = rows_per_part or ROWS_PER_PART
    num_buckets = F.least(
        F.ceil(F.count("*") / rows_per_part), F.lit(_MAX_SALT_BUCKETS)
    ).alias("_parts")
    bucket_counts = rows.groupBy(*join_keys).agg(num_buckets)
    hot_keys_arrow = (
        bucket_counts.filter("_parts > 1")
        .orderBy(F.desc("_parts"))
        .limit(_MAX_HOT_KEYS)
        .toArrow()
    )
    if not hot_keys_arrow.num_rows:
        return rows.join(table, list(join_keys), how)

    hot_keys = F.broadcast(
        rows.sparkSession.createDataFrame(hot_keys_arrow, bucket_counts.schema)
    )
    # Rows with a null join key never match, so they can go to any salt bucket.
    has_null_key = reduce(or_, (F.isnull(key) for key in join_keys))
    salt_range = F.when(has_null_key, _MAX_SALT_BUCKETS).otherwise(
        F.coalesce("_parts", F.lit(1))
    )
    salt = F.pmod(F.xxhash64(*salt_cols), salt_range)
    all_salts = F.explode(F.sequence(F.lit(0), F.coalesce("_parts", F.lit(1)) - 1))
    salted_rows = (
        rows.join(hot_keys, list(join_keys), "left")
        .withColumn("_part", salt)
        .drop("_parts")
    )
    replicated_table = (
        table.join(hot_keys, list(join_keys), "left")
        .withColumn("_part", all_salts)
        .drop("_parts")
    )
    return salted_rows.join(replicated_table, [*join_keys, "_part"], how).drop("_part")
