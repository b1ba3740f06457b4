"""Parse flat or nested run configs from YAML or JSON."""

from __future__ import annotations

import dataclasses
import json
import math
from collections.abc import Iterator, Mapping
from decimal import Decimal
from typing import Any

import pyarrow as pa
import yaml
from pyspark.sql import DataFrame, SparkSession

from pixelvet.functions import paths
from pixelvet.runtime import parse_arrow_schema, create_literal_df, spread
from pixelvet.sources.collections import is_table
from pixelvet.sources.storage import Location
from pixelvet.sources.tables import SCHEMAS

_INTEGER_BITS = {"INT": 32, "BIGINT": 64}


class ConfigError(ValueError):
    """Raised when a config cannot be loaded; ``status`` is ``unsupported_format`` or ``unreadable``."""

    def __init__(self, status: str, reason: str):
        super().__init__(reason)
        self.status = status


def _setting_field(sql_type: str, default: Any, *fallbacks: str) -> Any:
    return dataclasses.field(
        default=default, metadata={"type": sql_type, "fallbacks": fallbacks}
    )


@dataclasses.dataclass(frozen=True)
class RunSettings:
    """Run settings, each declared with a SQL type, a default and optional fallback keys."""

    experiment_name: str = _setting_field("STRING", "classification_experiment")
    seed: int = _setting_field("BIGINT", 42, "experiment.seed")
    model_name: str = _setting_field("STRING", "efficientnet_b7", "model.name")
    img_size: int = _setting_field("INT", 224, "data.image_size", "image_size")
    batch_size: int = _setting_field("INT", 8, "training.batch_size")
    epochs: int = _setting_field("INT", 30, "training.epochs")
    learning_rate: float = _setting_field("DOUBLE", 0.0001, "training.learning_rate")
    weight_decay: float = _setting_field("DOUBLE", 0.0001, "training.weight_decay")
    optimizer: str = _setting_field("STRING", "adamw", "training.optimizer")
    scheduler: str = _setting_field("STRING", "cosine", "training.scheduler")
    dropout: float = _setting_field("DOUBLE", 0.2, "model.dropout")
    use_pretrained: bool = _setting_field("BOOLEAN", True, "model.pretrained")
    num_workers: int = _setting_field("INT", 4, "data.num_workers")
    use_amp: bool = _setting_field("BOOLEAN", True, "training.mixed_precision")
    use_class_weights: bool = _setting_field(
        "BOOLEAN", True, "training.use_class_weights"
    )
    use_weighted_sampler: bool = _setting_field(
        "BOOLEAN", False, "training.use_weighted_sampler"
    )
    early_stopping_patience: int = _setting_field(
        "INT", 8, "training.early_stopping_patience"
    )
    monitor_metric: str = _setting_field(
        "STRING", "f1_macro", "training.monitor_metric"
    )
    scheduler_factor: float = _setting_field("DOUBLE", 0.5, "training.scheduler_factor")
    scheduler_patience: int = _setting_field("INT", 3, "training.scheduler_patience")
    min_learning_rate: float = _setting_field(
        "DOUBLE", 0.000001, "training.min_learning_rate"
    )
    momentum: float = _setting_field("DOUBLE", 0.9)


# One tuple per setting: (name, SQL type, default, key paths in lookup order).
_SETTING_SPECS = [
    (
        field.name,
        field.metadata["type"],
        field.default,
        (field.name, *field.metadata["fallbacks"]),
    )
    for field in dataclasses.fields(RunSettings)
]


def parse_document(extension: str, text: str | None) -> Mapping:
    """Parse config text into a mapping. Empty YAML yields an empty mapping."""
    if extension not in (".json", ".yaml", ".yml"):
        raise ConfigError(
            "unsupported_format", "the file is not named .json, .yaml or .yml"
        )
    if text is None:
        raise ConfigError("unreadable", "the text is missing")
    try:
        if extension == ".json":
            document = json.loads(text)
        elif (
            document := yaml.load(text, getattr(yaml, "CSafeLoader", yaml.SafeLoader))
        ) is None:
            document = {}
    except Exception as error:
        # Catch broadly: PyYAML raises its own errors and also propagates those from its value constructors.
        raise ConfigError(
            "unreadable", "the text is malformed: " + " ".join(str(error).split())
        ) from error
    if not isinstance(document, dict):
        raise ConfigError("unreadable", "the text holds no mapping")
    return document


def _cast_value(value: Any, sql_type: str) -> Any:
    """Cast ``value`` to ``sql_type``. Numeric strings are accepted; other type mismatches return None."""
    if sql_type == "STRING":
        return (
            value.encode(errors="replace").decode() if isinstance(value, str) else None
        )
    if sql_type == "BOOLEAN" or isinstance(value, bool):
        return value if sql_type == "BOOLEAN" and isinstance(value, bool) else None
    try:
        if not math.isfinite(as_float := float(value)):
            return None
        if sql_type == "DOUBLE":
            return as_float
        as_int = int(as_decimal := Decimal(value))
        return (
            as_int
            if as_int == as_decimal and as_int.bit_length() < _INTEGER_BITS[sql_type]
            else None
        )
    except (TypeError, ValueError, ArithmeticError):
        return None


def resolve_settings(document: Mapping) -> dict[str, Any]:
    """Resolve each setting from its top-level key (even if null), then its fallback keys, then its default."""
    resolved = {}
    for name, sql_type, default, key_paths in _SETTING_SPECS:
        resolved[name] = default
        for key_path in key_paths:
            section_name, _, key = key_path.rpartition(".")
            section = document.get(section_name) if section_name else document
            if isinstance(section, dict) and key in section:
                resolved[name] = _cast_value(section[key], sql_type)
                break
    return resolved


def load_settings(spark: SparkSession, path: str) -> RunSettings:
    """Load run settings from a single config file."""
    text = Location(spark, path).read_text()
    return RunSettings(
        **resolve_settings(
            parse_document("." + str(path).rpartition(".")[2].lower(), text)
        )
    )


def read_configs(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table of run configs, or a single config file as one row with ``run_id`` 0."""
    if is_table(path):
        return spark.read.schema(SCHEMAS["run_configs"]).parquet(str(path))
    return create_literal_df(
        spark,
        [(0, str(path), Location(spark, path).read_text(), None)],
        SCHEMAS["run_configs"],
    )


def parse_configs(configs: DataFrame) -> DataFrame:
    """Parse each config into ``run_id`` and setting columns. Invalid configs get a ``problem`` and a ``reason``."""
    setting_fields = (f"{name} {sql_type}" for name, sql_type, *_ in _SETTING_SPECS)
    schema_ddl = ", ".join(
        ["run_id BIGINT", *setting_fields, "problem STRING", "reason STRING"]
    )
    arrow_schema = parse_arrow_schema(schema_ddl)

    def parse_row(
        run_id: int, extension: str, config_text: str | None
    ) -> dict[str, Any]:
        try:
            return {
                "run_id": run_id,
                **resolve_settings(parse_document(extension, config_text)),
            }
        except ConfigError as error:
            return {"run_id": run_id, "problem": error.status, "reason": str(error)}

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                [parse_row(**row) for row in batch.to_pylist()], arrow_schema
            )

    config_texts = configs.select(
        "run_id", paths.extension("file_name").alias("extension"), "config_text"
    )
    return spread(config_texts).mapInArrow(parse_batches, schema_ddl)


def select_valid_settings(parsed: DataFrame) -> DataFrame:
    """Return the settings of successfully parsed configs."""
    return parsed.filter("problem IS NULL").drop("problem", "reason")
