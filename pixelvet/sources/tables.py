"""Schemas and readers for a project's standard Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pixelvet.runtime import collect_bounded

# The class list sets the width of models and exported tables, so it is collected to the driver up to this limit.
MAX_CLASSES = 100_000

# Dimensions of the logit and feature vectors in the standard tables.
NUM_CLASSES = 7
NUM_FEATURES = 32

SCHEMAS = {
    "class_labels": "class_index BIGINT, class_name STRING",
    "checkpoints": (
        "checkpoint_id BIGINT, img_size INT, classes ARRAY<STRING>, config_json STRING, epoch INT, "
        "weights ARRAY<ARRAY<FLOAT>>, bias ARRAY<FLOAT>"
    ),
    "raw_files": "relative_path STRING, content BINARY, modified_at TIMESTAMP_NTZ",
    "split_files": "file_id BIGINT, relative_path STRING, content BINARY, modified_at TIMESTAMP_NTZ",
    "inbox_files": (
        "delivery_id BIGINT, checkpoint_id BIGINT, relative_path STRING, content BINARY, "
        "sent_at TIMESTAMP_NTZ"
    ),
    "image_features": "image_id BIGINT, split STRING, class_index INT, features ARRAY<FLOAT>",
    "run_configs": "run_id BIGINT, file_name STRING, config_text STRING, submitted_at TIMESTAMP_NTZ",
    "epoch_log": "run_id BIGINT, line_no BIGINT, line_text STRING, logged_at TIMESTAMP_NTZ",
    "model_outputs": (
        "run_id BIGINT, epoch INT, split STRING, sample_index BIGINT, file_id BIGINT, true_index INT, "
        "logits ARRAY<FLOAT>, logged_at TIMESTAMP_NTZ"
    ),
    "layer_captures": (
        "capture_id BIGINT, run_id BIGINT, file_id BIGINT, img_size INT, target_class INT, "
        "logits ARRAY<FLOAT>, layer STRUCT<name: STRING, channels: INT, height: INT, width: INT>, "
        "activations ARRAY<FLOAT>, gradients ARRAY<FLOAT>, input_gradients ARRAY<FLOAT>"
    ),
    "stored_predictions": (
        "evaluation_id BIGINT, sample_index BIGINT, true_index INT, predicted_index INT, probabilities ARRAY<FLOAT>"
    ),
    "result_sheets": "sheet_id BIGINT, team STRING, csv_text STRING, received_at TIMESTAMP_NTZ",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table ``name``, which may be a single Parquet file or a directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a standard table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_classes(spark: SparkSession, data_dir: str) -> list[str]:
    """Return the project's default class names, ordered by class index."""
    labels = collect_bounded(
        read_table(spark, data_dir, "class_labels"), MAX_CLASSES, "classes"
    )
    return [label.class_name for label in sorted(labels)]
