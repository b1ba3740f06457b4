"""Audit a collection for duplicate and unreadable files, in a single batch or incrementally."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelvet.functions import paths
from pixelvet.operators import audit
from pixelvet.operators.joins import salted_lookup_join
from pixelvet.operators.layout import build_class_inventory
from pixelvet.runtime import pin, run_concurrently
from pixelvet.sources.collections import (
    FileCollection,
    open_collection,
    write_collection,
)
from pixelvet.sources.folders import list_tree, scan_folder
from pixelvet.sources.keyed_table import KeyedTable
from pixelvet.sources.releases import publish
from pixelvet.sources.reports import write_csv, write_json


def list_folder(
    spark: SparkSession, root: str, extensions: Sequence[str] | None = None
) -> DataFrame:
    """List the name, size and content hash of every file under ``root`` with a matching extension.

    Includes hidden and empty files. Fails if the folder is missing or no file matches.
    """
    return scan_folder(spark, root, extensions).select(
        "relative_path", *audit.file_metadata_columns(), audit.content_sha256()
    )


def take_inventory(
    spark: SparkSession,
    folder: str,
    output: str,
    extensions: Sequence[str] | None = None,
) -> DataFrame:
    """List the class folders in a directory tree, including empty ones, with their index, image count and size.

    Publishes ``inventory`` and ``empty_train_classes`` (classes that would make training fail) as CSV. File
    contents are not read. Fails if the folder is missing or has no class folders.
    """
    inventory = pin(build_class_inventory(list_tree(spark, folder), extensions))
    if inventory.isEmpty():
        raise ValueError(f"There is no class folder below {folder}.")
    sorted_inventory = inventory.orderBy("scope", "class_index")
    with publish(spark, output) as release_dir:
        write_csv(sorted_inventory, f"{release_dir}/inventory")
        write_csv(
            sorted_inventory.filter("scope = 'train' AND num_images = 0"),
            f"{release_dir}/empty_train_classes",
        )
    return inventory


def write_duplicate_report(
    fingerprints: DataFrame, release_dir: str, groups: DataFrame | None = None
) -> DataFrame:
    """Write the ``duplicates`` CSV, sorted by duplicate group, and return its rows."""
    duplicates = pin(audit.build_duplicate_report(fingerprints, groups))
    write_csv(
        duplicates.orderBy("duplicate_group_id", "duplicate_index"),
        f"{release_dir}/duplicates",
    )
    return duplicates


def audit_collection(
    spark: SparkSession,
    source: str,
    output: str,
    extensions: Sequence[str] | None = None,
    check_images: bool = True,
) -> DataFrame:
    """Hash every image once and publish ``duplicates`` and ``corrupted`` (CSV) and ``summary`` (JSON).

    Returns the duplicate report. Fails if the collection has no image files.
    """
    images = audit.require_images(open_collection(spark, source), extensions)
    fingerprints = pin(audit.fingerprint_files(images, check_images))
    groups = pin(audit.group_by_content(fingerprints))
    summary = audit.build_audit_summary(fingerprints, extensions, groups).select(
        F.lit(str(source)).alias("data_dir"), "*"
    )
    with publish(spark, output) as release_dir:
        duplicates, *_ = run_concurrently(
            spark,
            [
                lambda: write_duplicate_report(fingerprints, release_dir, groups),
                lambda: write_csv(
                    audit.find_corrupted_files(fingerprints), f"{release_dir}/corrupted"
                ),
                lambda: write_json(summary, f"{release_dir}/summary"),
            ],
        )
    return duplicates


def deduplicate_collection(
    spark: SparkSession,
    source: str,
    output: str,
    extensions: Sequence[str] | None = None,
    layout: str = "table",
) -> DataFrame:
    """Publish a deduplicated copy of the collection, keeping the first path in sort order per content hash.

    Returns one row per retained file with the number of duplicates removed. The source is not modified.
    """
    collection = FileCollection(spark, source)
    images = collection.files.filter(paths.has_extension(extensions))
    deduplicated_files = pin(
        audit.deduplicate_by_content(
            audit.fingerprint_files(images, check_images=False)
        )
    )
    with publish(spark, output) as release_dir:
        write_collection(
            collection.with_content(deduplicated_files.select("relative_path")),
            release_dir,
            layout,
        )
    return deduplicated_files


class StoredManifest:
    """A persistent manifest of content hashes, updated incrementally without rehashing the collection.

    Deliveries to the same path are resolved by latest ``sent_at``, then highest ``delivery_id``. Loads are
    idempotent, order-independent and atomic: an interrupted load leaves the manifest unchanged.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(
            spark, path, ["origin", "relative_path"], ["sent_at", "delivery_id"]
        )

    def add_collection(self, files: DataFrame) -> None:
        """Upsert the raw collection's image files, versioned by ``modified_at``."""
        self._load(
            "raw", files.selectExpr("*", "modified_at AS sent_at", "0L AS delivery_id")
        )

    def add_deliveries(self, deliveries: DataFrame) -> None:
        """Upsert delivered image files, skipping failed transfers (null content)."""
        self._load("inbox", deliveries.filter("content IS NOT NULL"))

    def _load(self, origin: str, files: DataFrame) -> None:
        images = files.filter(paths.has_extension())
        manifest_columns = [
            F.lit(origin).alias("origin"),
            "relative_path",
            audit.content_sha256(),
            "sent_at",
            "delivery_id",
        ]
        self._table.upsert(images.select(*manifest_columns))

    def read(self) -> DataFrame:
        """Return the current entries with duplicate group sizes, preferring raw files as reference copies."""
        sort_key = F.struct(
            (F.col("origin") != "raw").alias("is_delivered"), "relative_path"
        )
        entries = pin(self._table.read().select("origin", "relative_path", "sha256"))
        groups = entries.groupBy("sha256").agg(
            F.count("*").alias("num_files_in_group"), F.min(sort_key).alias("preferred")
        )
        entries_with_groups = salted_lookup_join(
            entries, groups, ["sha256"], ["relative_path"]
        )
        is_reference = (sort_key == F.col("preferred")).alias("is_reference")
        return entries_with_groups.select(
            *entries.columns, "num_files_in_group", is_reference
        )
