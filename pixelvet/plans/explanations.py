"""Model explainability plans: Grad-CAM heatmaps, saliency maps and overlays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pixelvet.jobs.explain import (
    explain_images,
    publish_explanation_summaries,
    get_model_names,
)
from pixelvet.operators import attribution
from pixelvet.runtime import make_scratch_path, spread
from pixelvet.sources.tables import read_classes, read_table, table_path


def _read_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "layer_captures")


def gradcam_heatmaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a Grad-CAM heatmap at image resolution for each capture with a valid layer."""
    valid_df = spread(_read_captures(spark, data_dir)).filter(
        attribution.has_valid_layer()
    )
    return valid_df.select(
        "capture_id", "img_size", attribution.gradcam().alias("heatmap")
    )


def saliency_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a saliency map for each capture with valid input gradients."""
    valid_df = spread(_read_captures(spark, data_dir)).filter(
        attribution.has_input_gradients()
    )
    return valid_df.select(
        "capture_id", "img_size", attribution.saliency().alias("saliency")
    )


def heatmap_overlays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overlay each colour-mapped Grad-CAM heatmap on its source image."""
    return attribution.build_overlays(
        spread(_read_captures(spark, data_dir)),
        read_table(spark, data_dir, "split_files"),
    )


def class_mean_heatmaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean Grad-CAM heatmap per target class to reveal attention to artefacts."""
    return attribution.compute_class_mean_heatmaps(
        spread(_read_captures(spark, data_dir))
    )


def explain_images_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all explanation outputs and return each capture's prediction with its Grad-CAM and saliency maps."""
    return explain_images(
        spark,
        table_path(data_dir, "split_files"),
        output or make_scratch_path(spark, "explanations"),
        captures=table_path(data_dir, "layer_captures"),
        run_configs=table_path(data_dir, "run_configs"),
        classes=read_classes(spark, data_dir),
    )


def explanation_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each explanation's image, model, prediction and available visualisations, and write them as JSON."""
    files_df = read_table(spark, data_dir, "split_files")
    model_names = get_model_names(read_table(spark, data_dir, "run_configs"))
    classes = read_classes(spark, data_dir)
    output = output or make_scratch_path(spark, "records")
    return publish_explanation_summaries(
        _read_captures(spark, data_dir), files_df, model_names, classes, output
    ).select(
        "capture_id",
        "image_path",
        "model_name",
        "image_size",
        "predicted_class_index",
        "predicted_class_name",
        "confidence",
        "target_class_index",
        "target_class_name",
        "has_gradcam",
        "has_overlay",
        "has_saliency",
    )
