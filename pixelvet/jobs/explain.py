"""Explain predictions with Grad-CAM and saliency heatmaps."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelvet.learning.scoring import capture_gradients
from pixelvet.operators import attribution
from pixelvet.operators.audit import require_images
from pixelvet.operators.images import readable, unreadable, with_image_error
from pixelvet.operators.joins import prefilter
from pixelvet.runtime import create_literal_df, pin, run_concurrently, spread, stage
from pixelvet.sources import configs
from pixelvet.sources.checkpoints import load_trained_checkpoint
from pixelvet.sources.collections import open_collection
from pixelvet.sources.releases import publish
from pixelvet.sources.reports import write_json, write_quarantine
from pixelvet.sources.tables import SCHEMAS


def capture_layers(
    spark: SparkSession,
    source: str,
    checkpoint: str,
    output: str,
    target_class: int | None = None,
) -> DataFrame:
    """Run a trained model over every image and publish its inputs and gradients with ``run_id`` 0.

    The result follows the ``layer_captures`` schema. Unreadable images are quarantined.
    """
    parameters, metadata = load_trained_checkpoint(spark, checkpoint)
    images_df = spread(require_images(open_collection(spark, source)))
    keyed_df = images_df.selectExpr("file_id AS capture_id", "0L AS run_id", "*")
    captures_df = capture_gradients(
        keyed_df, parameters, metadata["settings"]["img_size"], target_class
    )
    with publish(spark, output) as release:
        staged_df = stage(captures_df, f"{release}/layer_captures.parquet")
        write_quarantine(unreadable(staged_df, "file_id", "relative_path"), release)
    return readable(staged_df).drop("relative_path")


def get_model_names(run_configs: DataFrame) -> DataFrame:
    """Return the ``model_name`` of each run with a valid config."""
    return configs.select_valid_settings(configs.parse_configs(run_configs)).select(
        "run_id", "model_name"
    )


def publish_explanation_summaries(
    captures: DataFrame,
    files_df: DataFrame,
    models: DataFrame,
    classes: Sequence[str],
    output: str,
) -> DataFrame:
    """Publish the explanation records as JSON under ``summaries`` and return them, without rendering images."""
    explanations_df = pin(attribution.build_explanation_records(captures, classes))
    images_df = files_df.select("file_id", "relative_path", "content")
    checked_images_df = with_image_error(
        prefilter(images_df, explanations_df.select("file_id"))
    )
    has_overlay = F.expr(
        "has_gradcam AND image_path IS NOT NULL AND image_error IS NULL"
    )
    records_df = pin(
        attribution.with_image_and_model_metadata(
            explanations_df, checked_images_df, models
        ).withColumn("has_overlay", has_overlay)
    )
    with publish(captures.sparkSession, output) as release:
        write_json(records_df, f"{release}/summaries")
    return records_df


def explain_captures(
    captures: DataFrame,
    files_df: DataFrame,
    models: DataFrame,
    classes: Sequence[str],
    output: str,
    saliency: bool = True,
) -> DataFrame:
    """Publish the full explanation of each capture and return its record with the Grad-CAM and saliency maps.

    ``explanations`` holds the records with their numeric maps, and ``summaries`` holds them as JSON with
    the image path and model name. The ``heatmaps`` and ``overlays`` tables hold PNG files.
    Captures with invalid logits or target classes are quarantined.
    """
    spark = captures.sparkSession
    reason = attribution.prediction_rejection_reason()
    valid_df = spread(captures).filter(reason.isNull())
    rejected_df = captures.select(
        "capture_id", "logits", "target_class", reason.alias("reason")
    ).dropna(subset="reason")
    map_columns = ("gradcam", "saliency")
    context_columns = ("run_id", "file_id", "img_size")
    maps_df = valid_df.withColumn(
        "maps", attribution.compute_attribution_maps(saliency)
    )
    records_df = attribution.build_prediction_records(
        maps_df, classes, *context_columns, "maps.*"
    )

    def write_summaries() -> None:
        explanations_df = pin(
            attribution.build_explanation_records(captures, classes, saliency)
        )
        summaries_df = attribution.with_image_and_model_metadata(
            explanations_df, files_df.select("file_id", "relative_path"), models
        )
        write_json(summaries_df, f"{release}/summaries")

    def write_heatmaps(staged_df: DataFrame) -> None:
        heatmaps_df = staged_df.select(
            "capture_id",
            *(attribution.heatmap_to_png(name).alias(name) for name in map_columns),
        )
        heatmaps_df.write.parquet(f"{release}/heatmaps")

    def write_overlays(staged_df: DataFrame) -> None:
        attribution.build_overlays_from_raw_cams(
            staged_df, files_df, as_pictures=True
        ).write.parquet(f"{release}/overlays")

    def write_maps() -> DataFrame:
        staged_df = stage(records_df, f"{release}/explanations")
        run_concurrently(
            spark,
            [partial(write, staged_df) for write in (write_overlays, write_heatmaps)],
        )
        return staged_df

    with publish(spark, output) as release:
        staged_df, *_ = run_concurrently(
            spark,
            [
                write_maps,
                write_summaries,
                lambda: write_quarantine(rejected_df, release),
            ],
        )
    return staged_df.drop(*context_columns, "evidence")


def explain_images(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str | None = None,
    captures: str | None = None,
    run_configs: str | None = None,
    classes: Sequence[str] = (),
    target_class: int | None = None,
    saliency: bool = True,
) -> DataFrame:
    """Explain the predictions for an image or a collection with heatmaps, overlays and saliency maps.

    Activations and gradients are either computed from a ``checkpoint``, for the given ``target_class``,
    or read from a precomputed ``captures`` table. The optional ``run_configs`` table provides the model
    names for precomputed captures.
    """
    if (checkpoint is None) == (captures is None):
        raise ValueError("Give exactly one of a checkpoint and a table of captures.")
    if checkpoint is None:
        captures_df = spark.read.schema(SCHEMAS["layer_captures"]).parquet(
            str(captures)
        )
        models_df = (
            get_model_names(configs.read_configs(spark, run_configs))
            if run_configs
            else _create_models_df(spark, [])
        )
    else:
        captures_df = capture_layers(
            spark, source, checkpoint, f"{output}/captures", target_class
        )
        _, metadata = load_trained_checkpoint(spark, checkpoint)
        classes = classes or metadata["classes"]
        models_df = _create_models_df(spark, [metadata["settings"]["model_name"]])
    return explain_captures(
        captures_df,
        open_collection(spark, source),
        models_df,
        classes,
        output,
        saliency,
    )


def _create_models_df(spark: SparkSession, model_names: Sequence[str]) -> DataFrame:
    return create_literal_df(
        spark, enumerate(model_names), "run_id BIGINT, model_name STRING"
    )
