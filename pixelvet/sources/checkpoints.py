"""Model checkpoint I/O for a run's ``.npz`` files and tables of released linear models."""

from __future__ import annotations

import io
import json
import zipfile
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Any

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelvet.functions.scores import probability_column
from pixelvet.functions.text import from_json_strict
from pixelvet.imaging.arrays import to_matrix
from pixelvet.learning.linear import BIAS, WEIGHT, Parameters
from pixelvet.runtime import collect_bounded
from pixelvet.sources.collections import is_table
from pixelvet.sources.storage import Location
from pixelvet.sources.tables import SCHEMAS

MAX_MODELS = 10_000
# Size limit for a batch of weights sent to the executors. Remaining models require additional passes.
MAX_LOAD_BYTES = 256 << 20
# A model cannot be split across passes, so models above this size are rejected.
MAX_MODEL_BYTES = 1 << 30


@dataclass(frozen=True)
class ModelMetadata:
    """Metadata for a saved model, excluding its weights."""

    checkpoint_id: int
    img_size: int
    classes: Sequence[str | None]
    num_outputs: int
    num_bytes: int
    metadata: Mapping[str, Any]

    @property
    def fits(self) -> bool:
        """Whether the number of class names matches the number of model outputs."""
        return len(self.classes) == self.num_outputs


@dataclass(frozen=True)
class ModelSet:
    """A set of saved models with lazily loaded weights."""

    cards: Sequence[ModelMetadata]
    fetch: Callable[[list[int]], Mapping[int, Parameters]]

    def only(self, predicate: Callable[[ModelMetadata], bool]) -> ModelSet:
        return replace(self, cards=[model for model in self.cards if predicate(model)])

    def loads(self) -> Iterator[list[tuple[ModelMetadata, Parameters]]]:
        """Load the models in batches, always yielding at least one batch.

        Only a single-model batch may exceed ``MAX_LOAD_BYTES``.
        """
        batches, batch_bytes = [[]], 0
        for model in self.cards:
            if model.num_bytes > MAX_MODEL_BYTES:
                raise ValueError(
                    f"Checkpoint {model.checkpoint_id} is too large to be sent to every executor."
                )
            if batches[-1] and batch_bytes + model.num_bytes > MAX_LOAD_BYTES:
                batches.append([])
                batch_bytes = 0
            batches[-1].append(model)
            batch_bytes += model.num_bytes
        for batch in batches:
            weights = self.fetch([model.checkpoint_id for model in batch])
            yield [(model, weights[model.checkpoint_id]) for model in batch]


def serialize_checkpoint(parameters: Parameters, metadata: Mapping[str, Any]) -> bytes:
    """Serialise parameters and JSON metadata to ``.npz`` bytes that can be loaded without executing code."""
    buffer = io.BytesIO()
    np.savez(buffer, metadata=json.dumps(metadata), **parameters)
    return buffer.getvalue()


def load_checkpoint(
    spark: SparkSession, path: str
) -> tuple[Parameters, dict[str, Any]]:
    """Load the parameters and any metadata from an ``.npz`` checkpoint."""
    content = Location(spark, path).read_bytes()
    if not zipfile.is_zipfile(io.BytesIO(content)):
        raise ValueError(f"{path} is no .npz checkpoint.")
    arrays = dict(np.load(io.BytesIO(content)))
    metadata = json.loads(str(arrays.pop("metadata", "{}")))
    return {
        name: values.astype(np.float64) for name, values in arrays.items()
    }, metadata


def load_trained_checkpoint(
    spark: SparkSession, path: str
) -> tuple[Parameters, dict[str, Any]]:
    """Load a checkpoint, raising ``ValueError`` if its metadata has no training settings."""
    parameters, metadata = load_checkpoint(spark, path)
    if "settings" not in metadata:
        raise ValueError(
            f"{path} holds bare weights, which can only start a training run."
        )
    return parameters, metadata


def load_matching_weights(
    spark: SparkSession, fresh: Parameters, path: str
) -> Parameters:
    """Load a checkpoint's parameters and validate that their names and shapes match ``fresh``."""
    parameters, _ = load_checkpoint(spark, path)
    if parameters.keys() != fresh.keys() or any(
        parameters[name].shape != fresh[name].shape for name in fresh
    ):
        raise ValueError(f"The checkpoint {path} holds a model of another shape.")
    return parameters


def with_class_lists(
    checkpoints: DataFrame, default_classes: Sequence[str]
) -> DataFrame:
    """Resolve ``classes`` from the checkpoint, falling back to its config and then to ``default_classes``.

    The ``source`` column records which one was used.
    """
    config_classes = from_json_strict(
        "config_json", "data STRUCT<classes: ARRAY<STRING>>"
    )["data"]["classes"]
    has_classes = F.array_size("classes") > 0
    has_config_classes = F.array_size(config_classes) > 0
    default = F.lit(list(default_classes)).cast("array<string>")
    return checkpoints.withColumns(
        {
            "source": F.when(has_classes, "checkpoint")
            .when(has_config_classes, "config")
            .otherwise("default"),
            "classes": F.when(has_classes, F.col("classes"))
            .when(has_config_classes, config_classes)
            .otherwise(default),
        }
    )


def build_class_report(
    checkpoints: DataFrame, default_classes: Sequence[str]
) -> DataFrame:
    """Return one row per checkpoint and class, with its export column name.

    Flags column name collisions and class counts that do not match the weight matrix.
    """
    resolved_df = with_class_lists(checkpoints, default_classes)
    export_names_df = resolved_df.withColumn(
        "exported", F.transform("classes", probability_column)
    )
    return export_names_df.selectExpr(
        "*", "posexplode(classes) AS (class_index, class_name)"
    ).selectExpr(
        "checkpoint_id",
        "class_index",
        "class_name",
        "source",
        "exported[class_index] AS probability_column",
        "size(filter(exported, other -> other = exported[class_index])) > 1 AS column_clash",
        "size(classes) = size(weights) AS fits_weights",
    )


def load_released_models(
    checkpoints: DataFrame, default_classes: Sequence[str] = ()
) -> ModelSet:
    """Build a ``ModelSet`` from the linear models in a ``checkpoints`` table."""
    resolved_df = with_class_lists(checkpoints, default_classes).withColumn(
        "num_outputs", F.size("bias")
    )
    metadata_df = resolved_df.drop("weights", "bias").orderBy("checkpoint_id")
    model_metadata = [
        ModelMetadata(
            row.checkpoint_id,
            row.img_size,
            row.classes,
            row.num_outputs,
            num_bytes=8 * row.num_outputs * (3 * row.img_size**2 + 1),
            metadata={
                "epoch": row.epoch,
                "config_json": row.config_json,
                "class_source": row.source,
            },
        )
        for row in collect_bounded(metadata_df, MAX_MODELS, "checkpoints")
    ]

    def fetch_weights(ids: list[int]) -> dict[int, Parameters]:
        weights_df = checkpoints.filter(F.col("checkpoint_id").isin(ids)).select(
            "checkpoint_id", "weights", "bias"
        )
        return {
            checkpoint_id.as_py(): {
                WEIGHT: to_matrix(weights.values),
                BIAS: bias.values.to_numpy().astype(np.float64),
            }
            for checkpoint_id, weights, bias in zip(*weights_df.toArrow().columns)
        }

    return ModelSet(model_metadata, fetch_weights)


def open_models(
    spark: SparkSession, path: str, default_classes: Sequence[str] = ()
) -> ModelSet:
    """Load models from the table or checkpoint file at ``path``. A single file is assigned ``checkpoint_id`` 0."""
    if is_table(path):
        return load_released_models(
            spark.read.schema(SCHEMAS["checkpoints"]).parquet(str(path)),
            default_classes,
        )
    parameters, metadata = load_trained_checkpoint(spark, path)
    img_size = metadata["settings"]["img_size"]
    num_outputs = len(parameters[BIAS])
    num_bytes = sum(values.nbytes for values in parameters.values())
    model_metadata = ModelMetadata(
        0,
        img_size,
        metadata.get("classes") or default_classes,
        num_outputs,
        num_bytes,
        metadata,
    )
    return ModelSet([model_metadata], lambda ids: {0: parameters})
