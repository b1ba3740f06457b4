"""Jobs that split a collection with one folder per class into train, val and test sets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelvet.functions import paths
from pixelvet.functions.randomness import DEFAULT_SEED
from pixelvet.jobs.audit import write_duplicate_report
from pixelvet.operators import audit, leakage
from pixelvet.operators.images import unreadable
from pixelvet.operators.joins import broadcast_if_small
from pixelvet.operators.layout import (
    filter_class_images,
    discover_classes,
    build_nested_summary,
    samples,
    count_by_split_and_class,
    rollup_counts,
)
from pixelvet.operators.naming import with_destination_name
from pixelvet.operators.splitting import Ratios, stratified_split
from pixelvet.runtime import pin, run_concurrently
from pixelvet.sources.collections import (
    FileCollection,
    open_collection,
    write_collection,
    read_written_file_sizes,
)
from pixelvet.sources.releases import publish, ensure_output_absent
from pixelvet.sources.reports import write_csv, write_json, write_quarantine

_LISTING_COLUMNS = ("relative_path", "file_name", "class_name", "extension")
_MANIFEST_COLUMNS = (
    "relative_path",
    "file_name",
    "class_name",
    "class_index",
    "extension",
    "file_size_bytes",
    "split",
    "destination_relative_path",
)


def _plan_split(
    listing_df: DataFrame, classes_df: DataFrame, ratios: Ratios, seed: int
) -> DataFrame:
    """Assign a split and destination path to each file without reading its content."""
    spark = listing_df.sparkSession
    assignments_df, class_index_df = run_concurrently(
        spark,
        [
            lambda: pin(
                stratified_split(listing_df.select(*_LISTING_COLUMNS), ratios, seed)
            ),
            lambda: broadcast_if_small(classes_df.select("class_name", "class_index")),
        ],
    )
    named_df = with_destination_name(assignments_df, ["split", "class_name"]).join(
        class_index_df, "class_name"
    )
    destination = F.concat_ws("/", "split", "class_name", "destination_name").alias(
        "destination_relative_path"
    )
    return pin(named_df.select(*_LISTING_COLUMNS, "class_index", "split", destination))


def _write_split(
    collection: FileCollection, plan_df: DataFrame, release: str, layout: str
) -> tuple[str, DataFrame]:
    """Write the split files, manifest and count reports, and return the dataset path and manifest.

    File sizes in the manifest come from the written files, so source content is read only for the copy.
    """
    spark = plan_df.sparkSession
    counts_df = count_by_split_and_class(plan_df)

    def write_files() -> tuple[str, DataFrame]:
        content_df = collection.with_content(
            plan_df.select("relative_path", "destination_relative_path")
        )
        output_df = content_df.selectExpr(
            "destination_relative_path AS relative_path", "content"
        )
        dataset_path = write_collection(output_df, release, layout, by_class=True)
        sizes_df = read_written_file_sizes(spark, dataset_path).withColumnRenamed(
            "relative_path", "destination_relative_path"
        )
        manifest_df = pin(
            plan_df.join(sizes_df, "destination_relative_path", "left").select(
                *_MANIFEST_COLUMNS
            )
        )
        write_csv(
            manifest_df.orderBy("split", "class_name", "file_name", "relative_path"),
            f"{release}/split_manifest",
        )
        return dataset_path, manifest_df

    write_result, *_ = run_concurrently(
        spark,
        [
            write_files,
            lambda: write_csv(
                counts_df.orderBy("split", "class_name"),
                f"{release}/split_class_distribution",
            ),
            lambda: write_json(
                build_nested_summary(counts_df), f"{release}/split_summary"
            ),
        ],
    )
    return write_result


def split_dataset(
    spark: SparkSession,
    source: str,
    output: str,
    ratios: Ratios = Ratios(),
    seed: int = DEFAULT_SEED,
    extensions: Sequence[str] | None = None,
    layout: str = "table",
    overwrite: bool = False,
) -> DataFrame:
    """Publish a stratified split of the class folders with its reports, and return its manifest.

    The files are stored as a Parquet table partitioned by split and class, or as individual files with the
    ``tree`` layout. Fails if the output already exists, unless ``overwrite`` is set.
    """
    if not overwrite:
        ensure_output_absent(spark, output)
    collection = FileCollection(spark, source)
    classes_df = discover_classes(collection.entries, extensions)
    images_df = audit.require_images(
        filter_class_images(collection.entries, extensions), extensions
    )
    listing_df = images_df.withColumns(
        {"file_name": paths.file_name(), "extension": paths.extension()}
    )
    plan_df = _plan_split(listing_df, classes_df, ratios, seed)
    with publish(spark, output) as release:
        _, manifest_df = _write_split(collection, plan_df, release, layout)
    return manifest_df


def curate_dataset(
    spark: SparkSession,
    source: str,
    output: str,
    ratios: Ratios = Ratios(),
    seed: int = DEFAULT_SEED,
    extensions: Sequence[str] | None = None,
    layout: str = "table",
    overwrite: bool = False,
) -> DataFrame:
    """Like ``split_dataset``, but first quarantine unreadable files and deduplicate to prevent data leakage.

    The written files are rehashed, and the result is published only if no content appears in more than one
    split. Returns every image with its ``status`` and, if it was kept, its ``split``.
    """
    if not overwrite:
        ensure_output_absent(spark, output)
    collection = FileCollection(spark, source)
    classes_df = discover_classes(collection.entries, extensions)
    images_df = audit.require_images(
        filter_class_images(collection.files, extensions), extensions
    )
    fingerprints_df = pin(
        audit.fingerprint_files(images_df).withColumn("class_name", paths.top_folder())
    )
    status_df = pin(audit.with_status(fingerprints_df))
    with publish(spark, output) as release:
        plan_df, *_ = run_concurrently(
            spark,
            [
                lambda: _plan_split(
                    status_df.filter("status = 'kept'"), classes_df, ratios, seed
                ),
                lambda: write_duplicate_report(fingerprints_df, release),
                lambda: write_quarantine(
                    unreadable(
                        fingerprints_df, "relative_path", "class_name", "sha256"
                    ),
                    release,
                ),
                lambda: write_csv(
                    audit.count_by_status(status_df).orderBy("class_name"),
                    f"{release}/cleaning_counts",
                ),
            ],
        )
        dataset_path, _ = _write_split(collection, plan_df, release, layout)
        if (
            overlap := leakage.count_split_overlap(open_collection(spark, dataset_path))
            .filter("shared_contents > 0")
            .first()
        ):
            raise RuntimeError(
                f"{overlap.split_a} and {overlap.split_b} share content; did the source change?"
            )
    result_df = status_df.select("relative_path", "class_name", "sha256", "status")
    return result_df.join(
        plan_df.select("relative_path", "split"), "relative_path", "left"
    )


def summarize_dataset(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Publish the nested JSON ``split_summary`` of a prepared dataset and return its rollup counts."""
    counts_df = pin(count_by_split_and_class(samples(open_collection(spark, source))))
    with publish(spark, output) as release:
        write_json(build_nested_summary(counts_df), f"{release}/split_summary")
    return rollup_counts(counts_df)
