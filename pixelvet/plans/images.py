"""Plans for decoding, preprocessing and augmenting images."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pixelvet.functions import paths
from pixelvet.jobs.preprocess import prepare_eval_tensors, prepare_training_tensors
from pixelvet.operators import images
from pixelvet.operators.balance import explode_epochs
from pixelvet.operators.layout import samples
from pixelvet.runtime import make_scratch_path, spread
from pixelvet.sources.tables import read_table, table_path

# Parameters near both ends of the augmentation ranges, used to inspect the maximum effect on an image.
JITTER_EXTREMES = (
    {"brightness": 1.08, "contrast": 0.92},
    {"brightness": 0.92, "contrast": 1.08},
)
WARP_EXTREMES = (
    {"angle_degrees": 7.0, "shift_x": 0.03, "shift_y": -0.03, "scale": 1.024},
    {"angle_degrees": -7.0, "shift_x": -0.03, "shift_y": 0.03, "scale": 0.976},
)


def _read_train_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return samples(read_table(spark, data_dir, "split_files"), ["train"]).select(
        "file_id", "content"
    )


def decode_images_rgb(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each readable image in the raw collection to RGB pixels."""
    files_df = (
        read_table(spark, data_dir, "raw_files")
        .filter(paths.has_extension())
        .select("relative_path", "content")
    )
    return images.readable(images.decode(spread(files_df)))


def preprocess_eval_tensors(
    spark: SparkSession, data_dir: str, size: int = 16, output: str | None = None
) -> DataFrame:
    """Return a resized, standardised tensor for each readable sample."""
    output = output or make_scratch_path(spark, "tensors")
    return prepare_eval_tensors(
        spark, table_path(data_dir, "split_files"), output, size
    )


def channel_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the training set's per-channel mean and standard deviation to check the normalisation constants."""
    return images.compute_channel_statistics(spread(_read_train_files(spark, data_dir)))


def augmentation_plan(spark: SparkSession, data_dir: str, epochs: int = 3) -> DataFrame:
    """Generate reproducible augmentation parameters for each training image and epoch."""
    file_epochs_df = explode_epochs(
        _read_train_files(spark, data_dir).select("file_id"), epochs
    )
    return file_epochs_df.withColumns(images.sample_augmentation_params())


def color_jitter_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply both extremes of brightness and contrast jitter to each readable training image."""
    return images.readable(
        images.jittered(spread(_read_train_files(spark, data_dir)), JITTER_EXTREMES)
    )


def affine_warp_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply both extremes of rotation, translation and scaling to each readable training image."""
    return images.readable(
        images.apply_affine_warp(
            spread(_read_train_files(spark, data_dir)), WARP_EXTREMES
        )
    )


def augmented_training_tensors(
    spark: SparkSession, data_dir: str, size: int = 24, output: str | None = None
) -> DataFrame:
    """Return the first epoch's augmented tensor and augmentation parameters for each readable training image."""
    output = output or make_scratch_path(spark, "tensors")
    return prepare_training_tensors(
        spark, table_path(data_dir, "split_files"), output, size
    )
