"""Decode and transform the images in the ``content`` column of a files DataFrame.

All image processing is map-only: bytes are decoded in the task that read them, and pixels are never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from importlib.util import find_spec

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pixelvet.functions.randomness import DEFAULT_SEED, random_bits, bits_to_uniform
from pixelvet.imaging.arrays import to_column
from pixelvet.imaging.codec import (
    FORMAT_SIGNATURES,
    Raster,
    UnreadableImageError,
    open_raster,
    to_rgb,
)
from pixelvet.imaging.transforms import (
    augment,
    apply_color_jitter,
    normalize,
    resize,
    stack_by_shape,
    apply_affine_transform,
)

# Random augmentation ranges; shifts are fractions of the width and height. The ranges are narrow
# and exclude flips because laterality and orientation are meaningful in medical images.
AUGMENTATION_RANGES = {
    "angle_degrees": (-7.0, 7.0),
    "shift_x": (-0.03, 0.03),
    "shift_y": (-0.03, 0.03),
    "scale": (0.97, 1.03),
    "brightness": (0.92, 1.08),
    "contrast": (0.92, 1.08),
}

# Session config key that enables JPEG, TIFF and WebP decoding. Requires Pillow on every executor.
EXTRA_FORMATS_KEY = "spark.pixelvet.extraFormats"

# Target number of decoded pixel values a task processes at a time, regardless of compression ratio.
_VALUES_PER_CHUNK = 8_000_000

ImageKernel = Callable[[list[np.ndarray], pa.RecordBatch], Iterable[Sequence[Sequence]]]


def _extra_formats_enabled(files: DataFrame) -> bool:
    enabled = files.sparkSession.conf.get(EXTRA_FORMATS_KEY, "false").lower() == "true"
    if enabled and find_spec("PIL") is None:
        raise ImportError(f"{EXTRA_FORMATS_KEY} needs the Pillow package.")
    return enabled


def _iter_decoded_chunks(
    batches: Iterator[pa.RecordBatch], values_per_image: int, extra_formats: bool
) -> Iterator[tuple[pa.RecordBatch, list[Raster], pa.Array]]:
    """Yield chunks of rows without ``content``, along with the decoded rasters and per-row errors."""
    for batch in batches:
        rows = batch.drop_columns("content")
        rasters, errors, num_values = [], [], 0
        for end, content in enumerate(batch["content"].to_pylist(), start=1):
            try:
                rasters.append(open_raster(content, extra_formats))
                errors.append(None)
                num_values += rasters[-1].samples.size + values_per_image
            except UnreadableImageError as error:
                errors.append(str(error))
            except MemoryError as error:
                raise MemoryError(
                    f"The picture of {rows[end - 1 : end].to_pylist()[0]} exceeds the memory."
                ) from error
            if num_values >= _VALUES_PER_CHUNK or end == len(batch):
                yield rows[end - len(errors) : end], rasters, pa.array(
                    errors, pa.string()
                )
                rasters, errors, num_values = [], [], 0


def _replace_content_field(files: DataFrame, new_fields: StructType) -> StructType:
    return StructType(
        [*(field for field in files.schema if field.name != "content"), *new_fields]
    )


def with_image_error(files: DataFrame) -> DataFrame:
    """Replace ``content`` with ``image_error``: the decode error message, or null if the file is readable."""
    extra_formats = _extra_formats_enabled(files)

    def get_decode_error(content: bytes | None) -> str | None:
        try:
            open_raster(content, extra_formats, check_only=True)
        except UnreadableImageError as error:
            return str(error)
        return None

    def validate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            errors = pa.array(
                map(get_decode_error, batch["content"].to_pylist()), pa.string()
            )
            yield batch.append_column("image_error", errors).drop_columns("content")

    return files.mapInArrow(
        validate_batches,
        _replace_content_field(files, StructType.fromDDL("image_error STRING")),
    )


def map_images(
    files: DataFrame, fields_ddl: str, kernel: ImageKernel, values_per_image: int = 0
) -> DataFrame:
    """Replace ``content`` with ``image_error`` and the ``fields_ddl`` columns computed by ``kernel``.

    The kernel receives 8-bit RGB images and their rows. Each yield supplies one column per field and
    produces one output row per image. An unreadable file produces a single row with null fields.
    ``values_per_image`` is the number of output values per image when that is independent of the input size.
    """
    new_fields = StructType.fromDDL(f"image_error STRING, {fields_ddl}")
    schema = _replace_content_field(files, new_fields)
    names = schema.names
    types = to_arrow_schema(new_fields).types[1:]
    extra_formats = _extra_formats_enabled(files)

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows, rasters, errors in _iter_decoded_chunks(
            batches, values_per_image, extra_formats
        ):
            rows = rows.append_column("image_error", errors)
            valid, invalid = rows.filter(errors.is_null()), rows.filter(
                errors.is_valid()
            )
            if len(valid):
                for columns in kernel(to_rgb(rasters), valid):
                    yield pa.record_batch(
                        [*valid.columns, *map(to_column, columns, types)], names
                    )
            if len(invalid):
                yield pa.record_batch(
                    [
                        *invalid.columns,
                        *(pa.nulls(len(invalid), dtype) for dtype in types),
                    ],
                    names,
                )

    return files.mapInArrow(transform_batches, schema)


def readable(rows: DataFrame) -> DataFrame:
    """Return the rows whose image decoded successfully."""
    return rows.where("image_error IS NULL").drop("image_error")


def unreadable(rows: DataFrame, *identity: str) -> DataFrame:
    """Return the ``identity`` columns and failure ``reason`` for rows whose image failed to decode."""
    return rows.where("image_error IS NOT NULL").selectExpr(
        *identity, "image_error AS reason"
    )


def decode(files: DataFrame) -> DataFrame:
    """Add ``source_format``, ``height``, ``width`` and ``pixels`` (RGB bytes in HWC order)."""

    def kernel(images, _):
        yield *_get_image_dimensions(images), [image.tobytes() for image in images]

    magic_bytes = F.substring("content", 1, 2)
    formats = (
        F.when(magic_bytes == F.lit(signature), name)
        for signature, name in FORMAT_SIGNATURES.items()
    )
    files_with_format = files.withColumn("source_format", F.coalesce(*formats))
    return map_images(files_with_format, "height INT, width INT, pixels BINARY", kernel)


def with_eval_tensors(files: DataFrame, size: int) -> DataFrame:
    """Add the resized and normalized model input ``tensor`` in CHW order."""

    def kernel(images, _):
        yield [normalize(resize(images, size))]

    return map_images(files, "tensor ARRAY<DOUBLE>", kernel, 3 * size * size)


def sample_augmentation_params(seed: int = DEFAULT_SEED) -> dict[str, Column]:
    """Sample independent uniform parameters determined only by the seed, ``file_id`` and ``epoch``."""

    def draw_bits(param_name: str) -> Column:
        return random_bits(seed, param_name, "file_id", "epoch")

    params = {
        name: bits_to_uniform(draw_bits(name), *bounds)
        for name, bounds in AUGMENTATION_RANGES.items()
    }
    return params | {"contrast_first": draw_bits("contrast_first") < 0}


def with_training_tensors(files_with_params: DataFrame, size: int) -> DataFrame:
    """Add the resized, augmented and normalized ``tensor`` to files with augmentation parameter columns."""

    def kernel(images, rows):
        yield [normalize(augment(resize(images, size), rows))]

    return map_images(
        files_with_params, "tensor ARRAY<DOUBLE>", kernel, 3 * size * size
    )


def jittered(files: DataFrame, variants: Sequence[Mapping[str, float]]) -> DataFrame:
    """Return one row per file and ``brightness``/``contrast`` variant, with CHW ``pixels`` in [0, 1]."""

    def jitter_stack(stack: np.ndarray, params: Mapping[str, float]) -> np.ndarray:
        return apply_color_jitter(stack / 255, **params).transpose(0, 3, 1, 2)

    return _apply_variants(files, variants, jitter_stack, "ARRAY<DOUBLE>")


def apply_affine_warp(
    files: DataFrame, variants: Sequence[Mapping[str, float]]
) -> DataFrame:
    """Return one row per file and angle/shift/scale variant, with ``pixels`` as RGB bytes in HWC order."""

    def warp_stack(stack: np.ndarray, params: Mapping[str, float]) -> list[bytes]:
        return [image.tobytes() for image in apply_affine_transform(stack, **params)]

    return _apply_variants(files, variants, warp_stack, "BINARY")


def _get_image_dimensions(images: Sequence[np.ndarray]) -> tuple[list[int], list[int]]:
    return [image.shape[0] for image in images], [image.shape[1] for image in images]


def _apply_variants(
    files: DataFrame, variants: Sequence[Mapping], transform: Callable, pixel_type: str
) -> DataFrame:
    """Apply ``transform`` once per variant at the original resolution, stacking images of the same shape."""

    def kernel(images, _):
        stacks = list(stack_by_shape(images))
        for variant_id, params in enumerate(variants, start=1):
            pixels = {}
            for indexes, stack in stacks:
                pixels.update(zip(indexes, transform(stack, params)))
            yield [variant_id] * len(images), *_get_image_dimensions(images), [
                pixels[index] for index in range(len(images))
            ]

    return map_images(
        files, f"variant INT, height INT, width INT, pixels {pixel_type}", kernel
    )


def compute_channel_statistics(files: DataFrame) -> DataFrame:
    """Compute each RGB channel's mean and population standard deviation over all pixels of readable files.

    Results are scaled to [0, 1]. Sums and sums of squares are kept exact to avoid catastrophic cancellation.
    """

    def kernel(images, _):
        planes = [
            image.reshape(-1, 3).T.astype(np.int64, order="C") for image in images
        ]
        sums = np.array(
            [(plane.sum(axis=1), (plane * plane).sum(axis=1)) for plane in planes]
        )
        yield [plane.shape[1] for plane in planes], sums[:, 0], sums[:, 1]

    def sum_per_channel(column: str) -> Column:
        return F.array(
            *(
                F.sum(F.get(column, channel).cast("decimal(38,0)"))
                for channel in range(3)
            )
        ).alias(column)

    fields_ddl = "num_pixels BIGINT, sums ARRAY<BIGINT>, squares ARRAY<BIGINT>"
    totals = readable(map_images(files, fields_ddl, kernel)).agg(
        F.count("*").alias("num_images"),
        F.coalesce(F.sum("num_pixels"), F.lit(0)).alias("num_pixels"),
        sum_per_channel("sums"),
        sum_per_channel("squares"),
    )
    channels = totals.select("*", F.posexplode("sums").alias("channel", "total"))
    # Centre on the floor of the mean so the squared deviations stay small and exact.
    centred = channels.withColumn("base", F.expr("total DIV num_pixels")).withColumn(
        "excess", F.expr("total - base * num_pixels")
    )
    variance_sql = "double(squares[channel] - base * (total + excess)) / num_pixels - pow(double(excess) / num_pixels, 2)"
    return centred.selectExpr(
        "channel",
        "num_images",
        "num_pixels",
        "double(total) / num_pixels / 255 AS mean_value",
        f"sqrt({variance_sql}) / 255 AS std_value",
    )
