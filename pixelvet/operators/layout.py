"""Dataset folder layouts: ``CLASS/...`` for raw datasets and ``SPLIT/CLASS/...`` for prepared ones.

The layout is derived from paths alone, so Parquet scans skip the image bytes. Window functions run on
data already aggregated to one row per class. A listing may also include folders, as paths with a
trailing slash, so that an empty folder still counts as a class.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pixelvet.functions import paths
from pixelvet.functions.paths import SPLITS
from pixelvet.operators.groups import Groups, apply_by_group_size
from pixelvet.operators.joins import broadcast_if_small
from pixelvet.runtime import collect_bounded, create_literal_df
from pixelvet.sources.tables import MAX_CLASSES

DEFAULT_BATCH_SIZE = 8
# Placeholder for the aggregated split or class in subtotal and total rows.
ALL = "(all)"
# Scope of the class folders that are outside any split.
ROOT = "root"


def batch_index(
    position_col: str, batch_size: int | str = DEFAULT_BATCH_SIZE
) -> Column:
    """Return the ``batch_index`` for a zero-based row position; ``batch_size`` is a number or a column name."""
    return F.expr(f"{position_col} DIV {batch_size}").alias("batch_index")


def filter_class_images(
    files: DataFrame, extensions: Iterable[str] | None = None
) -> DataFrame:
    """Return the image files in the class folders of a raw dataset, with their ``class_name``."""
    images = files.filter(paths.in_class_folder() & paths.has_extension(extensions))
    return images.withColumn("class_name", paths.top_folder())


def discover_classes(
    entries: DataFrame, extensions: Iterable[str] | None = None
) -> DataFrame:
    """List the class folders of a raw dataset, indexed by lowercase name, with image counts and sizes.

    ``entries`` must have ``relative_path`` and ``file_size_bytes``. A folder without images still gets an
    index. Raises ``ValueError`` if there are no class folders.
    """
    class_entries = entries.filter(paths.in_class_folder())
    if class_entries.isEmpty():
        raise ValueError(
            "There is no class folder: expected images in one top folder per class."
        )
    return build_class_inventory(class_entries, extensions).drop("scope")


def build_class_inventory(
    entries: DataFrame, extensions: Iterable[str] | None = None
) -> DataFrame:
    """List each class folder's index, image count and total bytes by ``scope`` (``root`` or its split).

    Root-level classes are indexed by lowercase name, to match splitting. Classes within a split are
    indexed by case-sensitive name, to match training.
    """
    at_root = paths.in_class_folder()
    is_image = paths.has_extension(extensions)
    class_entries = entries.filter(
        at_root | (_has_split_prefix(SPLITS) & paths.second_level_folder().isNotNull())
    )
    classes = class_entries.groupBy(
        F.when(at_root, ROOT).otherwise(paths.top_folder()).alias("scope"),
        F.when(at_root, paths.top_folder())
        .otherwise(paths.second_level_folder())
        .alias("class_name"),
    ).agg(
        F.count_if(is_image).alias("num_images"),
        F.sum(F.when(is_image, F.col("file_size_bytes")).otherwise(0)).alias(
            "total_bytes"
        ),
    )
    window = Window.partitionBy("scope").orderBy(
        F.when(F.col("scope") == ROOT, F.lower("class_name")), "class_name"
    )
    index = F.row_number().over(window) - 1
    return classes.select(
        "scope", "class_name", index.alias("class_index"), "num_images", "total_bytes"
    )


def _has_split_prefix(splits: Sequence[str]) -> Column:
    """Build a path prefix predicate that can be pushed down to Parquet row group statistics."""
    return reduce(
        or_, (F.col("relative_path").startswith(f"{split}/") for split in splits)
    )


def is_sample(splits: Sequence[str] = SPLITS) -> Column:
    """Return whether a file is an image at any depth below ``SPLIT/CLASS/``."""
    return (
        _has_split_prefix(splits)
        & paths.second_level_folder().isNotNull()
        & paths.has_extension()
    )


def samples(files: DataFrame, splits: Sequence[str] = SPLITS) -> DataFrame:
    """Return the samples of a prepared dataset, with their ``split`` and ``class_name``."""
    return files.filter(is_sample(splits)).withColumns(
        {"split": paths.top_folder(), "class_name": paths.second_level_folder()}
    )


def _count_by_folder(files: DataFrame, splits: Sequence[str]) -> DataFrame:
    """Count files and samples per split and class folder; files outside a class folder get a null class."""
    split_files = files.filter(_has_split_prefix(splits))
    return split_files.groupBy(
        paths.top_folder().alias("split"),
        paths.second_level_folder().alias("class_name"),
    ).agg(
        F.count("*").alias("num_files"),
        F.count_if(is_sample(splits)).alias("num_samples"),
    )


def list_class_folders(files: DataFrame, splits: Sequence[str] = SPLITS) -> DataFrame:
    """List each split's class folders with their ``class_index`` (ordered by name) and ``num_samples``."""
    index = F.row_number().over(Window.partitionBy("split").orderBy("class_name")) - 1
    folders = _count_by_folder(files, splits).filter("class_name IS NOT NULL")
    return folders.select(
        "split", index.alias("class_index"), "class_name", "num_samples"
    )


def validate(files: DataFrame) -> DataFrame:
    """Report folder counts, file counts and a validation status for each of train, val and test."""
    counts = _count_by_folder(files, SPLITS)
    zero_counts = create_literal_df(
        files.sparkSession,
        [(split, None, 0, 0) for split in SPLITS],
        counts.schema.toDDL(),
    )
    status = (
        F.when(F.sum("num_files") == 0, "missing_split")
        .when(F.count("class_name") == 0, "no_class_folders")
        .otherwise("ok")
    )
    return (
        counts.union(zero_counts)
        .groupBy("split")
        .agg(
            F.count("class_name").alias("num_class_folders"),
            F.sum("num_samples").alias("num_images"),
            (F.sum("num_files") - F.sum("num_samples")).alias("num_ignored_files"),
            status.alias("status"),
        )
    )


def class_consistency(files: DataFrame) -> DataFrame:
    """Return each class's index in train, val and test, and whether all three exist and match."""
    indexes = (
        F.max(F.when(F.col("split") == split, F.col("class_index"))).alias(
            f"{split}_index"
        )
        for split in SPLITS
    )
    is_consistent = F.expr(
        "(train_index = val_index AND val_index = test_index) IS TRUE"
    )
    return (
        list_class_folders(files)
        .groupBy("class_name")
        .agg(*indexes)
        .withColumn("is_consistent", is_consistent)
    )


@dataclass(frozen=True)
class DatasetLayout:
    """The classes shared by all splits, in index order, and each split's sample counts per class."""

    classes: list[str]
    counts: dict[str, list[int]]

    def class_index(self) -> Column:
        """Return the index of a row's ``class_name``."""
        return (F.array_position(F.lit(self.classes), F.col("class_name")) - 1).cast(
            "int"
        )


def require_layout(files: DataFrame) -> DatasetLayout:
    """Return a prepared dataset's layout, raising unless train, val and test have the same class folders."""
    folders = sorted(
        collect_bounded(
            list_class_folders(files), len(SPLITS) * MAX_CLASSES, "class folders"
        )
    )
    counts = {
        split: {
            row.class_name: row.num_samples for row in folders if row.split == split
        }
        for split in SPLITS
    }
    if missing := [split for split in SPLITS if not counts[split]]:
        raise ValueError(
            f"These splits are missing or hold no class folder: {', '.join(missing)}."
        )
    for split in SPLITS:
        if mismatched := sorted(counts[split].keys() ^ counts["train"].keys()):
            raise ValueError(
                f"The class folders of train and {split} differ in: {', '.join(mismatched)}."
            )
    return DatasetLayout(
        list(counts["train"]), {split: list(counts[split].values()) for split in SPLITS}
    )


def sample_order() -> list[Column]:
    """Return the deterministic sort keys for a split's samples: class, parent folder, then file name."""
    return [F.col("class_name"), paths.parent_path(), paths.file_name()]


def with_sample_index(rows: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Add a zero-based ``sample_index`` within each group, ordered by ``sample_order``."""
    sort_cols = {
        f"_order_{index}": column for index, column in enumerate(sample_order())
    }

    def add_index(group_rows: DataFrame, strategy: Groups) -> DataFrame:
        return strategy.with_position(
            group_rows.withColumns(sort_cols), list(sort_cols), "sample_index"
        )

    return apply_by_group_size(rows, group_keys, "relative_path", add_index).drop(
        *sort_cols
    )


def labelled_samples(
    files: DataFrame, batch_size: int = DEFAULT_BATCH_SIZE
) -> DataFrame:
    """Return every sample with its class index, deterministic position within its split, and batch index."""
    indexed = with_sample_index(
        samples(files).select("file_id", "relative_path", "split", "class_name"),
        ["split"],
    )
    labelled = indexed.join(
        broadcast_if_small(list_class_folders(files)), ["split", "class_name"]
    )
    return labelled.select(
        "file_id",
        "split",
        "class_name",
        "class_index",
        "sample_index",
        batch_index("sample_index", batch_size),
    )


def count_by_split_and_class(labelled: DataFrame) -> DataFrame:
    """Return ``num_images`` for each non-empty combination of split and class."""
    return labelled.groupBy("split", "class_name").agg(F.count("*").alias("num_images"))


def rollup_counts(counts: DataFrame) -> DataFrame:
    """Add split, class and grand totals to the output of ``count_by_split_and_class``, including empty splits."""
    schema_ddl = "split STRING, class_name STRING, num_images BIGINT"
    zero_counts = create_literal_df(
        counts.sparkSession, [(split, None, 0) for split in SPLITS], schema_ddl
    )
    level = F.get(
        F.lit(["split_class", "split", "class", "total"]), F.grouping_id().cast("int")
    )
    cube = counts.unionByName(zero_counts).cube("split", "class_name")
    totals = cube.agg(level.alias("level"), F.sum("num_images").alias("num_images"))
    filtered_totals = totals.filter("num_images > 0 OR level IN ('split', 'total')")
    return filtered_totals.select("level", "split", "class_name", "num_images").fillna(
        ALL
    )


def build_nested_summary(counts: DataFrame) -> DataFrame:
    """Aggregate ``count_by_split_and_class`` output into one record of sorted classes and per-split distributions."""

    def build_distribution(count_col: str) -> Column:
        entry = F.when(F.col(count_col) > 0, F.struct("class_name", count_col))
        return F.map_from_entries(F.sort_array(F.collect_list(entry)))

    def sum_counts(count_col: str) -> Column:
        return F.coalesce(F.sum(count_col), F.lit(0))

    split_structs = (
        F.struct(
            sum_counts(split).alias("num_images"),
            build_distribution(split).alias("class_distribution"),
        ).alias(split)
        for split in SPLITS
    )
    return _pivot_by_split(counts).agg(
        sum_counts("class_total").alias("total_images"),
        F.sort_array(F.collect_list("class_name")).alias("classes"),
        build_distribution("class_total").alias("class_distribution_total"),
        F.struct(*split_structs).alias("splits"),
    )


def _pivot_by_split(counts: DataFrame) -> DataFrame:
    """Pivot to one row per class, with a count column per split and their sum as ``class_total``."""
    split_counts = (
        F.expr(f"sum(if(split = '{split}', num_images, 0)) AS {split}")
        for split in SPLITS
    )
    return counts.groupBy("class_name").agg(
        F.sum("num_images").alias("class_total"), *split_counts
    )


def build_balance_report(counts: DataFrame) -> DataFrame:
    """Report each class's share, deviation from its overall share, and imbalance ratio per non-empty split."""
    split_window = Window.partitionBy("split")
    unpivoted = _pivot_by_split(counts).unpivot(
        ["class_name", "class_total"], list(SPLITS), "split", "num_images"
    )
    counts_with_stats = unpivoted.withColumns(
        {
            "split_size": F.sum("num_images").over(split_window),
            "largest": F.max("num_images").over(split_window),
            "overall_share": F.col("class_total")
            / F.sum("class_total").over(split_window),
        }
    )
    return counts_with_stats.filter("split_size > 0").selectExpr(
        "split",
        "class_name",
        "num_images",
        "split_size",
        "num_images / split_size AS class_share",
        "overall_share",
        "abs(num_images / split_size - overall_share) AS share_gap",
        "try_divide(largest, num_images) AS imbalance_ratio",
    )
