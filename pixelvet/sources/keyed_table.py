"""Merge-on-read upserts on plain Parquet."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelvet.sources.releases import list_complete_releases, publish
from pixelvet.sources.storage import Location

_TIER_MANIFEST_FILE = "tiers.json"


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table that returns the row with the highest ``precedence`` for each key.

    Each upsert atomically publishes a release containing only its own rows, so the write cost scales
    with the batch size. Because duplicates are resolved by precedence, batches can be replayed,
    reordered or split differently without changing the result.

    Compaction is tiered: when a tier exceeds ``max_loads`` releases, only that tier is compacted into one
    key-sorted release in the next tier. This keeps write amplification low over the table's lifetime.
    """

    spark: SparkSession
    path: str
    keys: Sequence[str]
    precedence: Sequence[str]
    max_loads: int = 15

    def upsert(self, updates: DataFrame) -> None:
        """Insert new keys and update existing keys where ``updates`` has a row with higher precedence."""
        tiers, level = self._tiers(), 0
        self._publish(updates, tiers, level)
        while len(tiers[level]) > self.max_loads:
            compacted = self._winners(self._rows(tiers[level])).orderBy(*self.keys)
            tiers[level], level = [], level + 1
            self._publish(compacted, tiers, level)

    def read(
        self, key_filter: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame:
        """Return the current row for each key. ``key_filter`` can drop keys before deduplication."""
        release_names = [name for tier in self._tiers() for name in tier]
        if not release_names:
            raise FileNotFoundError(f"Nothing has been loaded into {self.path}.")
        return self._winners(key_filter(self._rows(release_names)))

    def _tiers(self) -> list[list[str]]:
        """Read the active release names, grouped by tier, from the latest release's manifest."""
        latest = next(list_complete_releases(self.spark, self.path), None)
        return (latest / _TIER_MANIFEST_FILE).read_json() if latest else []

    def _publish(self, df: DataFrame, tiers: list[list[str]], level: int) -> None:
        if level == len(tiers):
            tiers.append([])
        with publish(self.spark, self.path) as release:
            df.write.parquet(f"{release}/rows")
            tiers[level].append(release.rpartition("/")[2])
            Location(self.spark, f"{release}/{_TIER_MANIFEST_FILE}").write_json(tiers)

    def _rows(self, release_names: Sequence[str]) -> DataFrame:
        return self.spark.read.parquet(
            *(f"{self.path}/{name}/rows" for name in release_names)
        )

    def _winners(self, df: DataFrame) -> DataFrame:
        value_columns = [name for name in df.columns if name not in self.keys]
        top_row = F.max_by(F.struct(*value_columns), F.struct(*self.precedence)).alias(
            "winner"
        )
        return df.groupBy(*self.keys).agg(top_row).select(*self.keys, "winner.*")
