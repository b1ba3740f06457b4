"""Explanations from recorded activations and gradients: Grad-CAM, saliency and overlays."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pixelvet.functions import scores
from pixelvet.functions.numbers import all_finite, is_finite_vector
from pixelvet.imaging.arrays import to_batches, to_column, to_vectors
from pixelvet.imaging.codec import encode_png
from pixelvet.imaging.heatmaps import (
    blend,
    compute_grad_cam,
    colourize,
    to_heatmap,
    to_saliency,
)
from pixelvet.imaging.transforms import cubic, resize
from pixelvet.operators.images import map_images, readable
from pixelvet.operators.joins import salted_lookup_join, prefilter
from pixelvet.runtime import pin

EXPLAINED_TOP_K = 5
# Decoding and blending are expensive per row, so use a low threshold for salting an image's captures.
_OVERLAYS_PER_PARTITION = 500
_DOUBLE_LIST_TYPE = pa.list_(pa.float64())
_RAW_CAM_TYPE = "STRUCT<cells: ARRAY<DOUBLE>, width: INT, img_size: INT>"


def has_valid_layer() -> Column:
    """Check that the layer has positive dimensions and finite activations and gradients of matching size."""
    expected_size = F.expr(
        "try_multiply(bigint(layer.channels) * layer.height, layer.width)"
    )
    has_positive_dims = F.expr(
        "(layer.channels > 0 AND layer.height > 0 AND layer.width > 0) IS TRUE"
    )
    return (
        has_positive_dims
        & is_finite_vector("activations", expected_size)
        & is_finite_vector("gradients", expected_size)
    )


def has_input_gradients() -> Column:
    """Check that there is a finite gradient for every channel of every input pixel."""
    return is_finite_vector("input_gradients", F.expr("3D * img_size * img_size"))


def prediction_rejection_reason() -> Column:
    """Return the reason a capture's prediction cannot be explained, or null if it is valid."""
    is_out_of_range = ~F.col("target_class").between(0, F.array_size("logits") - 1)
    logits_reason = F.when(
        ~all_finite("logits"), "the logits are missing, empty or not finite"
    )
    return logits_reason.when(
        is_out_of_range, "the target class is no position in the logits"
    )


def explained_class() -> Column:
    """Return the target class if specified, otherwise the predicted class."""
    return F.coalesce("target_class", scores.argmax("logits"))


def _layer_columns() -> list[Column | str]:
    return [
        F.when(has_valid_layer(), F.col("layer.channels")),
        "layer.width",
        "img_size",
        "activations",
        "gradients",
    ]


def _compute_raw_cams(
    channels: pa.Array,
    width: pa.Array,
    img_size: pa.Array,
    activations: pa.Array,
    gradients: pa.Array,
) -> pa.StructArray:
    cams = [
        (
            None
            if num_channels is None
            else compute_grad_cam(
                acts.reshape(num_channels, -1), grads.reshape(num_channels, -1)
            )
        )
        for num_channels, acts, grads in zip(
            channels.to_pylist(), to_vectors(activations), to_vectors(gradients)
        )
    ]
    return pa.StructArray.from_arrays(
        [to_column(cams, _DOUBLE_LIST_TYPE), width, img_size],
        ["cells", "width", "img_size"],
    )


def _raw_cam_column() -> Column:
    """Return the Grad-CAM map at layer resolution, with its shape; ``cells`` is null without a valid layer."""

    @F.arrow_udf(_RAW_CAM_TYPE)
    def raw_cam_udf(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        return (_compute_raw_cams(*layer) for layer in batches)

    return raw_cam_udf(*_layer_columns())


def _iter_heatmaps(raw_cams: pa.StructArray) -> Iterator[np.ndarray | None]:
    cells, widths, sizes = raw_cams.flatten()
    for values, width, size in zip(
        to_vectors(cells), widths.to_pylist(), sizes.to_pylist()
    ):
        yield None if values is None else to_heatmap(values.reshape(-1, width), size)


def gradcam() -> Column:
    """Return the row-major Grad-CAM heatmap at image size, in [0, 1]; null where ``has_valid_layer`` is false."""

    @F.arrow_udf("ARRAY<DOUBLE>")
    def heatmap_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for raw_cams in batches:
            yield from to_batches(_iter_heatmaps(raw_cams), _DOUBLE_LIST_TYPE)

    return heatmap_udf(_raw_cam_column())


def _compute_saliency(gradients: pa.Array) -> pa.Array:
    return to_column(
        [None if flat is None else to_saliency(flat) for flat in to_vectors(gradients)],
        _DOUBLE_LIST_TYPE,
    )


def saliency() -> Column:
    """Return the row-major saliency map, in [0, 1]; null where ``has_input_gradients`` is false."""

    @F.arrow_udf("ARRAY<DOUBLE>")
    def saliency_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(_compute_saliency, batches)

    return saliency_udf(F.when(has_input_gradients(), F.col("input_gradients")))


def compute_attribution_maps(with_saliency: bool = True) -> Column:
    """Compute a struct of ``gradcam``, ``saliency`` and ``evidence`` (the raw CAM) in a single UDF call."""

    @F.arrow_udf(
        f"gradcam ARRAY<DOUBLE>, saliency ARRAY<DOUBLE>, evidence {_RAW_CAM_TYPE}"
    )
    def attribution_udf(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for *layer, gradients in batches:
            raw_cams, start = _compute_raw_cams(*layer), 0
            for heatmaps in to_batches(_iter_heatmaps(raw_cams), _DOUBLE_LIST_TYPE):
                rows = slice(start, start + len(heatmaps))
                start = start + len(heatmaps)
                columns = [heatmaps, _compute_saliency(gradients[rows]), raw_cams[rows]]
                yield pa.StructArray.from_arrays(
                    columns, ["gradcam", "saliency", "evidence"]
                )

    return attribution_udf(
        *_layer_columns(),
        F.when(has_input_gradients() & F.lit(with_saliency), F.col("input_gradients")),
    )


def heatmap_to_png(heatmap: Column | str) -> Column:
    """Render a square heatmap of side ``img_size`` as a coloured PNG, preserving nulls."""

    @F.arrow_udf("BINARY")
    def png_udf(heatmaps: pa.Array, sizes: pa.Array) -> pa.Array:
        pngs = [
            None if flat is None else encode_png(colourize(flat.reshape(size, size)))
            for flat, size in zip(to_vectors(heatmaps), sizes.to_pylist())
        ]
        return pa.array(pngs, pa.binary())

    return png_udf(heatmap, "img_size")


def build_overlays(
    captures: DataFrame, files: DataFrame, as_pictures: bool = False
) -> DataFrame:
    """Blend each coloured Grad-CAM heatmap over its image, for captures whose file is readable."""
    valid_captures = captures.filter(has_valid_layer() & F.isnotnull("file_id"))
    raw_cams = valid_captures.select(
        "capture_id", "file_id", "img_size", _raw_cam_column().alias("evidence")
    )
    return build_overlays_from_raw_cams(pin(raw_cams), files, as_pictures)


def build_overlays_from_raw_cams(
    captures: DataFrame, files: DataFrame, as_pictures: bool = False
) -> DataFrame:
    """Build overlays for materialised captures that have the ``evidence`` from ``compute_attribution_maps``.

    Returns ``overlay_pixels`` in (row, column, channel) order, or with ``as_pictures`` two PNG files:
    ``overlay``, and ``panel`` with image, heatmap and overlay side by side. Only the low-resolution CAMs
    are joined to the images; they are upsampled after the join.
    """

    def render_overlays(images: list[np.ndarray], batch: pa.RecordBatch):
        heatmaps = list(_iter_heatmaps(batch["evidence"]))
        backgrounds = [
            resize([image], len(heatmap), cubic)[0].clip(0, 1)
            for image, heatmap in zip(images, heatmaps)
        ]
        blended = list(map(blend, backgrounds, heatmaps))
        if as_pictures:
            panels = map(np.hstack, zip(backgrounds, map(colourize, heatmaps), blended))
            yield list(map(encode_png, blended)), list(map(encode_png, panels))
        else:
            yield [blended]

    valid_captures = captures.filter(
        "evidence.cells IS NOT NULL AND file_id IS NOT NULL"
    )
    raw_cams = valid_captures.select("capture_id", "file_id", "img_size", "evidence")
    max_img_size = raw_cams.agg(F.max("img_size")).first()[0] or 0
    images = prefilter(files.select("file_id", "content"), raw_cams.select("file_id"))
    # A left join never broadcasts the CAMs, which would put all captures of an image in the task that reads it.
    with_images = salted_lookup_join(
        raw_cams, images, ["file_id"], ["capture_id"], "left", _OVERLAYS_PER_PARTITION
    )
    schema = (
        "overlay BINARY, panel BINARY"
        if as_pictures
        else "overlay_pixels ARRAY<DOUBLE>"
    )
    overlays = map_images(
        with_images.select(*raw_cams.columns, "content"),
        schema,
        render_overlays,
        9 * max_img_size**2,
    )
    return readable(overlays).drop("evidence")


def compute_class_mean_heatmaps(captures: DataFrame) -> DataFrame:
    """Compute the pixel-wise mean Grad-CAM heatmap per explained class and image size.

    The pixel index is part of the grouping key, so captures are partially aggregated before the shuffle.
    """
    valid_captures = captures.filter(
        has_valid_layer() & prediction_rejection_reason().isNull()
    )
    heatmaps = valid_captures.select(
        explained_class().alias("class_index"), "img_size", gradcam().alias("heatmap")
    )
    pixels = heatmaps.selectExpr(
        "class_index", "img_size", "posexplode_outer(heatmap) AS (pixel, heat)"
    )
    means = pixels.groupBy("class_index", "img_size", "pixel").agg(
        F.avg("heat").alias("heat"), F.count("*").alias("n")
    )
    return means.groupBy("class_index", "img_size").agg(
        F.max("n").alias("num_captures"),
        F.expr("sort_array(collect_list(struct(pixel, heat))).heat AS mean_heatmap"),
    )


def build_prediction_records(
    captures: DataFrame, classes: Sequence[str], *extra_cols: Column | str
) -> DataFrame:
    """Return the predicted, target and explained class and the top five classes for each valid capture.

    A class outside ``classes`` is labelled with its index, and probability ties go to the higher index.
    """

    def get_label(index: Column) -> Column:
        return F.coalesce(scores.class_name(index, classes), index.cast("string"))

    def to_prediction_struct(index: Column) -> Column:
        probability = F.get("probabilities", index).alias("probability")
        return F.struct(
            index.alias("class_index"),
            get_label(index).alias("class_name"),
            probability,
        )

    predicted = scores.argmax("logits")
    top_indices = scores.top_k_indices(
        "probabilities", EXPLAINED_TOP_K, ties_to_higher=True
    )
    valid_captures = captures.filter(prediction_rejection_reason().isNull())
    return valid_captures.withColumn(
        "probabilities", scores.softmax(F.col("logits"))
    ).select(
        "capture_id",
        predicted.alias("predicted_class_index"),
        get_label(predicted).alias("predicted_class_name"),
        F.col("target_class").alias("target_class_index"),
        scores.class_name("target_class", classes).alias("target_class_name"),
        explained_class().alias("explained_class_index"),
        F.transform(top_indices, to_prediction_struct).alias("top_predictions"),
        *extra_cols,
    )


def build_explanation_records(
    captures: DataFrame, classes: Sequence[str], with_saliency: bool = True
) -> DataFrame:
    """Extend ``build_prediction_records`` with image size, confidence and map availability; no maps are computed."""
    metadata_cols = (
        F.col("img_size").alias("image_size"),
        F.array_max("probabilities").alias("confidence"),
        has_valid_layer().alias("has_gradcam"),
        (has_input_gradients() & F.lit(with_saliency)).alias("has_saliency"),
    )
    return build_prediction_records(
        captures, classes, "run_id", "file_id", *metadata_cols
    )


def with_image_and_model_metadata(
    records: DataFrame, images: DataFrame, models: DataFrame
) -> DataFrame:
    """Left join materialised ``records`` to ``images`` on ``file_id`` and to ``models`` on ``run_id``.

    Rows with no matching image or model are kept, with nulls in the added columns.
    """
    image_metadata = images.withColumnRenamed("relative_path", "image_path")
    with_images = pin(
        salted_lookup_join(records, image_metadata, ["file_id"], ["capture_id"], "left")
    )
    return salted_lookup_join(with_images, models, ["run_id"], ["capture_id"], "left")
