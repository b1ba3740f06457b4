"""Detect byte-identical files in a dataset.

File content is hashed map-side and then dropped, so only digests and paths are shuffled. The data
can be heavily skewed towards one digest, such as that of a blank image, so groups are summarized
with aggregations and a large group is never moved into a single partition.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pixelvet.functions import paths
from pixelvet.operators.groups import Groups, apply_by_group_size
from pixelvet.operators.images import with_image_error
from pixelvet.operators.joins import salted_lookup_join
from pixelvet.operators.ordering import with_position, with_running
from pixelvet.runtime import spread

NO_EXTENSION = "<no_extension>"
STATUSES = ("unreadable", "duplicate", "kept")
# 2**15 HyperLogLog registers keep the standard error of a distinct count near 0.6%.
_SKETCH_BITS = 15


def content_sha256() -> Column:
    """Return the ``sha256`` digest of the ``content`` column as lowercase hex."""
    return F.sha2("content", 256).alias("sha256")


def file_size() -> Column:
    """Return the length of the ``content`` column as ``file_size_bytes``."""
    return F.octet_length("content").cast("bigint").alias("file_size_bytes")


def file_metadata_columns() -> list[Column]:
    """Return the ``file_name``, ``extension`` and ``file_size_bytes`` column expressions."""
    return [
        paths.file_name().alias("file_name"),
        paths.extension().alias("extension"),
        file_size(),
    ]


def require_images(
    files: DataFrame, extensions: Iterable[str] | None = None
) -> DataFrame:
    """Filter files by extension, raising ``ValueError`` if none match."""
    allowed_extensions = paths.normalize_extensions(extensions)
    images = files.filter(paths.has_extension(allowed_extensions))
    if images.isEmpty():
        raise ValueError(
            f"There is no image file with any of the extensions {', '.join(allowed_extensions)}."
        )
    return images


def fingerprint_files(images: DataFrame, check_images: bool = True) -> DataFrame:
    """Compute each file's name, size, inferred split and class, and digest in a single pass.

    ``image_error`` holds the reason a file is unreadable; it is always null if ``check_images`` is false.
    """
    fingerprint_cols = [
        "relative_path",
        *file_metadata_columns(),
        paths.infer_split().alias("split"),
        paths.infer_class().alias("class_name"),
        content_sha256(),
    ]
    if check_images:
        return with_image_error(spread(images).select(*fingerprint_cols, "content"))
    return images.select(
        *fingerprint_cols, F.lit(None).cast("string").alias("image_error")
    )


def build_manifest(fingerprints: DataFrame) -> DataFrame:
    """Index the fingerprints from 1 in directory traversal order, comparing paths segment by segment."""
    # NUL sorts lowest and cannot appear in file names, so this key sorts like the list of path segments.
    sort_key = F.replace("relative_path", F.lit("/"), F.lit("\0"))
    indexed = with_position(
        fingerprints.withColumn("walk_key", sort_key), [], ["walk_key"], "position"
    )
    output_cols = [name for name in fingerprints.columns if name != "image_error"]
    return indexed.selectExpr(
        "position + 1 AS file_index",
        *output_cols,
        "image_error IS NULL AS is_valid_image",
    )


def find_corrupted_files(fingerprints: DataFrame) -> DataFrame:
    """Return the unreadable files, each with its ``error``."""
    corrupted = fingerprints.filter("image_error IS NOT NULL")
    return corrupted.selectExpr(
        "relative_path", "split", "class_name", "image_error AS error"
    )


def deduplicate_by_content(fingerprints: DataFrame) -> DataFrame:
    """Return one row per digest, with its first path in sort order and the number of duplicates removed."""
    return fingerprints.groupBy("sha256").agg(
        F.min("relative_path").alias("relative_path"),
        F.min("file_size_bytes").alias("file_size_bytes"),
        (F.count("*") - 1).alias("copies_removed"),
    )


def group_by_content(fingerprints: DataFrame) -> DataFrame:
    """Return one row per digest, with its file counts, reference copy and the splits it appears in."""
    split_exprs = (
        F.when(F.bool_or(F.col("split") == split), split)
        for split in sorted(paths.SPLITS)
    )
    groups = fingerprints.groupBy("sha256").agg(
        F.count("*").alias("num_files_in_group"),
        F.count("image_error").alias("num_unreadable"),
        F.min("relative_path").alias("reference_relative_path"),
        F.concat_ws(",", *split_exprs).alias("involved_splits"),
    )
    return groups.withColumn(
        "possible_split_leakage", F.col("involved_splits").contains(",")
    )


def build_duplicate_report(
    fingerprints: DataFrame, groups: DataFrame | None = None
) -> DataFrame:
    """Return one row per file whose content occurs more than once.

    Groups are numbered by digest and members by path; the first member is the group's reference copy.
    A group that spans multiple splits is flagged as possible leakage. Pass ``groups`` to reuse a
    precomputed ``group_by_content`` result.
    """
    duplicate_groups = (groups or group_by_content(fingerprints)).filter(
        "num_files_in_group > 1"
    )
    digest_prefix = F.substring("sha256", 1, 3)
    indexed_groups = with_running(
        duplicate_groups,
        [],
        ["sha256"],
        digest_prefix,
        sum_before={"groups_before": F.lit(1)},
    )

    def index_duplicates(files: DataFrame, strategy: Groups) -> DataFrame:
        return strategy.with_position(
            strategy.attach(files, indexed_groups), ["relative_path"], "position"
        )

    return apply_by_group_size(
        fingerprints, ["sha256"], "relative_path", index_duplicates
    ).selectExpr(
        "groups_before + 1 AS duplicate_group_id",
        "position + 1 AS duplicate_index",
        "sha256",
        "relative_path",
        "file_name",
        "file_size_bytes",
        "split",
        "class_name",
        "reference_relative_path",
        "position = 0 AS is_reference",
        "num_files_in_group",
        "involved_splits",
        "possible_split_leakage",
    )


def build_audit_summary(
    fingerprints: DataFrame,
    extensions: Iterable[str] | None = None,
    groups: DataFrame | None = None,
) -> DataFrame:
    """Return one row of file, digest, duplicate and corruption counts, plus class and split distributions."""
    group_size = F.col("num_files_in_group")
    totals = (groups or group_by_content(fingerprints)).agg(
        F.sum(group_size).alias("total_image_files"),
        F.count("*").alias("unique_hashes"),
        F.count_if(group_size > 1).alias("duplicate_groups"),
        F.sum(F.when(group_size > 1, group_size).otherwise(0)).alias(
            "duplicate_files_including_references"
        ),
        F.sum(group_size - 1).alias("duplicated_files_beyond_reference"),
        F.count_if("possible_split_leakage").alias("possible_split_leakage_groups"),
        F.sum("num_unreadable").alias("corrupted_or_unreadable_images"),
        F.lit(paths.normalize_extensions(extensions)).alias("extensions_used"),
    )
    for column, name in (
        ("class_name", "class_distribution"),
        ("split", "split_distribution"),
    ):
        counts = fingerprints.filter(F.isnotnull(column)).groupBy(column).count()
        entries = F.sort_array(F.collect_list(F.struct(column, "count")))
        totals = totals.unionByName(
            counts.agg(F.map_from_entries(entries).alias(name)),
            allowMissingColumns=True,
        )
    return totals.agg(
        *(F.first(name, ignorenulls=True).alias(name) for name in totals.columns)
    )


def with_status(fingerprints: DataFrame) -> DataFrame:
    """Add ``status``: ``unreadable``, else ``duplicate`` if an earlier path has the same digest, else ``kept``."""
    references = fingerprints.groupBy("sha256").agg(
        F.min("relative_path").alias("first_path"), F.count("*").alias("n")
    )
    joined = salted_lookup_join(
        fingerprints, references.filter("n > 1"), ["sha256"], ["relative_path"], "left"
    )
    status = (
        F.when(F.isnotnull("image_error"), "unreadable")
        .when(F.col("relative_path") != F.col("first_path"), "duplicate")
        .otherwise("kept")
    )
    return joined.select(*fingerprints.columns, status.alias("status"))


def count_by_status(files_with_status: DataFrame) -> DataFrame:
    """Count the files in each class, in total and by ``status``."""
    status_counts = (
        F.count_if(F.col("status") == status).alias(f"{status}_files")
        for status in STATUSES
    )
    return files_with_status.groupBy("class_name").agg(
        F.count("*").alias("original_files"), *status_counts
    )


def class_dedup_counts(class_images: DataFrame) -> DataFrame:
    """Count files per class and overall, before and after deduplicating to the first path of each digest."""
    hashed = class_images.select("class_name", "relative_path", content_sha256())
    references = hashed.groupBy("sha256").agg(
        F.min_by("class_name", "relative_path").alias("class_name")
    )
    indicators = class_images.selectExpr(
        "class_name", "1 AS original", "0 AS kept"
    ).union(references.selectExpr("class_name", "0", "1"))
    counts = indicators.groupBy("class_name").agg(
        F.sum("original").alias("original"), F.sum("kept").alias("kept")
    )
    total = counts.selectExpr(
        "true", "'Total'", "ifnull(sum(original), 0)", "ifnull(sum(kept), 0)"
    )
    return (
        counts.selectExpr("false AS is_total", "*")
        .union(total)
        .selectExpr(
            "is_total",
            "class_name",
            "original AS original_files",
            "kept AS unique_files",
            "original - kept AS duplicates_removed",
        )
    )


def approx_count_distinct_contents(class_images: DataFrame) -> DataFrame:
    """Count files and estimate distinct contents per class; each task shuffles only one HLL sketch per class."""
    estimate = F.hll_sketch_estimate(
        F.hll_sketch_agg(F.xxhash64("content"), _SKETCH_BITS)
    )
    return class_images.groupBy("class_name").agg(
        F.count("*").alias("num_files"),
        F.least(estimate, F.count("*")).alias("approx_unique"),
    )


def extension_counts(files: DataFrame) -> DataFrame:
    """Count the files per extension."""
    counts = files.groupBy(paths.extension().alias("extension")).agg(
        F.count("*").alias("num_files")
    )
    return counts.replace("", NO_EXTENSION, "extension")
