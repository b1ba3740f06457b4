"""Queries for auditing, splitting and class-balancing an image collection."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelvet.functions import paths
from pixelvet.jobs.audit import StoredManifest, audit_collection, deduplicate_collection
from pixelvet.jobs.split import curate_dataset, split_dataset, summarize_dataset
from pixelvet.operators import audit, balance, layout, leakage, splitting
from pixelvet.operators.naming import with_destination_name
from pixelvet.runtime import pin, make_scratch_path
from pixelvet.sources.collections import FileCollection
from pixelvet.sources.tables import read_table, table_path
from pixelvet.streaming.replay import assign_batch_index, file_row_index

SHUFFLED_EPOCHS = 3


def _read_raw_images(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_files").filter(paths.has_extension())


def _read_class_images(spark: SparkSession, data_dir: str) -> DataFrame:
    return layout.filter_class_images(read_table(spark, data_dir, "raw_files"))


def _read_class_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_class_images(spark, data_dir).select("relative_path", "class_name")


def _read_train_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return layout.samples(read_table(spark, data_dir, "split_files"), ["train"]).select(
        "file_id", "class_name"
    )


def _count_split_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return layout.count_by_split_and_class(
        layout.samples(read_table(spark, data_dir, "split_files"))
    )


def _check_raw_and_prepared(
    spark: SparkSession, data_dir: str, check: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    raw_results, prepared_results = (
        check(read_table(spark, data_dir, table_name)).select(
            F.lit(table_name).alias("tree"), "*"
        )
        for table_name in ("raw_files", "split_files")
    )
    return raw_results.union(prepared_results)


def duplicate_audit_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Audit the raw collection and return every file that has a byte-identical duplicate."""
    return audit_collection(
        spark,
        table_path(data_dir, "raw_files"),
        output or make_scratch_path(spark, "audit"),
    )


def file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an indexed manifest of image files with size, inferred split and class, digest and validity."""
    return audit.build_manifest(
        pin(audit.fingerprint_files(_read_raw_images(spark, data_dir)))
    )


def corrupted_image_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the image files that cannot be opened, with the failure reason."""
    return audit.find_corrupted_files(
        audit.fingerprint_files(_read_raw_images(spark, data_dir))
    )


def audit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the duplicate audit of the raw collection in a single row."""
    return audit.build_audit_summary(
        pin(
            audit.fingerprint_files(
                audit.require_images(read_table(spark, data_dir, "raw_files"))
            )
        )
    )


def deduplicated_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a deduplicated copy of the raw collection and return the retained files."""
    output = output or make_scratch_path(spark, "deduplicated")
    return deduplicate_collection(spark, table_path(data_dir, "raw_files"), output)


def dedup_class_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count images per class before and after deduplication, with totals."""
    return audit.class_dedup_counts(_read_class_images(spark, data_dir))


def extension_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count files per extension to show what an image filter includes and excludes."""
    return audit.extension_counts(read_table(spark, data_dir, "raw_files"))


def approx_unique_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a low-cost approximate count of distinct images per class."""
    return audit.approx_count_distinct_contents(_read_class_images(spark, data_dir))


def audit_incremental_merge(
    spark: SparkSession, data_dir: str, loads: int = 2, output: str | None = None
) -> DataFrame:
    """Write the raw collection's manifest, merge the inbox into it in ``loads`` batches, and return the result."""
    manifest = StoredManifest(spark, output or make_scratch_path(spark, "manifest"))
    manifest.add_collection(read_table(spark, data_dir, "raw_files"))
    inbox = read_table(spark, data_dir, "inbox_files")
    batch_index_col = assign_batch_index(inbox, file_row_index(), loads)
    for batch_index in range(loads):
        manifest.add_deliveries(inbox.filter(batch_index_col == batch_index))
    return manifest.read()


def leakage_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every pair of identical images in different splits of the prepared dataset."""
    return leakage.find_leaked_pairs(read_table(spark, data_dir, "split_files"))


def leaked_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per image that has an exact duplicate in another split, with copy counts per split."""
    return leakage.find_leaked_samples(read_table(spark, data_dir, "split_files"))


def split_overlap_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the content overlap between each pair of splits."""
    return leakage.count_split_overlap(read_table(spark, data_dir, "split_files"))


def class_folder_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the classes in the raw collection with their image counts and sizes."""
    return layout.discover_classes(
        FileCollection(spark, table_path(data_dir, "raw_files")).entries
    )


def split_dataset_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a stratified 70/15/15 split of the raw collection and return its manifest."""
    return split_dataset(
        spark,
        table_path(data_dir, "raw_files"),
        output or make_scratch_path(spark, "split"),
    )


def curate_dataset_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a leakage-free split of the raw collection and return the outcome for each image."""
    return curate_dataset(
        spark,
        table_path(data_dir, "raw_files"),
        output or make_scratch_path(spark, "curated"),
    )


def stratified_split_quotas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many files from each class would be allocated to each split."""
    return splitting.compute_quotas(_read_class_paths(spark, data_dir))


def random_split_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an unstratified split with exact sizes."""
    return splitting.random_split(_read_class_paths(spark, data_dir))


def approx_stable_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a split with approximate sizes whose assignments are stable as files are added."""
    return splitting.stable_split(_read_class_paths(spark, data_dir))


def destination_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each image a unique file name for flattening its class into one folder."""
    files = _read_class_paths(spark, data_dir).withColumn(
        "file_name", paths.file_name()
    )
    return with_destination_name(files, ["class_name"]).selectExpr(
        "*", "destination_name != file_name AS renamed"
    )


def split_summary_totals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the prepared dataset's JSON summary and return its image counts at every aggregation level."""
    return summarize_dataset(
        spark,
        table_path(data_dir, "split_files"),
        output or make_scratch_path(spark, "summary"),
    )


def layout_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the raw and prepared datasets have train, val and test folders with class subfolders."""
    return _check_raw_and_prepared(spark, data_dir, layout.validate)


def class_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each class has the same index across splits, separately for the raw and prepared datasets."""
    return _check_raw_and_prepared(spark, data_dir, layout.class_consistency)


def labelled_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prepared dataset's samples with class indexes and deterministic sample and batch indexes."""
    return layout.labelled_samples(read_table(spark, data_dir, "split_files"))


def split_balance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each split's class imbalance and its drift from the overall class distribution."""
    return layout.build_balance_report(_count_split_samples(spark, data_dir))


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute inverse-frequency loss weights from the train folder."""
    return balance.class_weights(read_table(spark, data_dir, "split_files"))


def weighted_sampler_draws(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample one training epoch with replacement so that all classes are equally likely."""
    return balance.sample_balanced_with_replacement(
        _read_train_samples(spark, data_dir), "file_id", "class_name"
    )


def balanced_resample_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the copies of each training sample under exact undersampling and oversampling."""
    return balance.compute_resample_counts(
        _read_train_samples(spark, data_dir), "file_id", "class_name"
    )


def epoch_shuffle_batches(
    spark: SparkSession, data_dir: str, epochs: int = SHUFFLED_EPOCHS
) -> DataFrame:
    """Assign each training sample a shuffled position and a batch for every epoch."""
    return balance.assign_epoch_batches(
        _read_train_samples(spark, data_dir), "file_id", epochs
    )
