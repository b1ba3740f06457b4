"""Derive a run's architecture, name and config validation status from its settings alone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pixelvet.operators.joins import salted_lookup_join
from pixelvet.operators.metrics import METRICS
from pixelvet.runtime import pin

# Supported architectures, mapped to their accepted aliases.
ARCHITECTURES = {
    "resnet18": (),
    "resnet50": (),
    "densenet121": (),
    "mobilenet_v3_large": ("mobilenetv3", "mobilenet_v3"),
    "efficientnet_b7": ("efficientnetb7",),
    "efficientnet_v2_s": ("efficientnetv2", "efficientnetv2_s"),
    "efficientnet_v2_m": ("efficientnetv2_m",),
    "efficientnet_v2_transformer": (
        "efficientnetv2_transformer",
        "effnetv2_transformer",
        "cnn_transformer",
        "efficientnet_vit",
        "efficientnetv2_vit",
    ),
}
ARCHITECTURE_BY_ALIAS = {
    alias: name for name, aliases in ARCHITECTURES.items() for alias in (name, *aliases)
}

# Accepted optimizer and scheduler names, in lower case.
OPTIMIZERS = ("adamw", "sgd")
PLATEAU_SCHEDULERS = ("reduce_on_plateau", "plateau")
COSINE_SCHEDULERS = ("cosine", "cosine_annealing")
CONSTANT_SCHEDULERS = ("none", "disabled", "false")

# A run cannot start if any of these settings is null.
REQUIRED_NUMERIC_SETTINGS = (
    "seed",
    "img_size",
    "batch_size",
    "num_workers",
    "dropout",
    "learning_rate",
    "weight_decay",
    "epochs",
    "early_stopping_patience",
)


def canonical_architecture() -> Column:
    """Resolve ``model_name`` to its canonical ``architecture``, or null if it is unknown."""
    normalized_name = F.regexp_replace(
        F.translate(F.lower("model_name"), "-", "_"), r"(?U)^\s+|\s+\z", ""
    )
    alias_map = F.expr(
        "map("
        + ", ".join(
            f"'{alias}', '{name}'" for alias, name in ARCHITECTURE_BY_ALIAS.items()
        )
        + ")"
    )
    return F.try_element_at(alias_map, normalized_name).alias("architecture")


def run_name() -> Column:
    """Build the standard ``run_name`` from experiment, model, input size and seed; null if any is missing."""
    experiment, model = (
        F.translate(F.lower(name), " ", "_")
        for name in ("experiment_name", "model_name")
    )
    size_and_seed = F.expr("concat('_', string(img_size), 'px_seed', string(seed))")
    return F.concat(experiment, F.lit("_"), model, size_and_seed).alias("run_name")


def build_run_names(settings: DataFrame) -> DataFrame:
    """Return each run's name and architecture, and the number of runs that share that name."""
    run_names = pin(settings.select("run_id", run_name(), canonical_architecture()))
    name_counts = run_names.groupBy("run_name").agg(
        F.count("*").alias("runs_with_name")
    )
    joined = salted_lookup_join(
        run_names, name_counts, ["run_name"], ["run_id"], "left"
    )
    return joined.select("run_id", "run_name", "runs_with_name", "architecture")


def validate_configs(parsed_configs: DataFrame) -> DataFrame:
    """Return each run's ``status``: the first validation error that would prevent it from starting, or ``ok``."""
    schedulers = (*PLATEAU_SCHEDULERS, *COSINE_SCHEDULERS, *CONSTANT_SCHEDULERS)
    status = (
        F.when(F.isnotnull("problem"), F.col("problem"))
        .when(
            F.expr(
                " OR ".join(f"{name} IS NULL" for name in REQUIRED_NUMERIC_SETTINGS)
            ),
            "missing_number",
        )
        .when(canonical_architecture().isNull(), "unsupported_model")
        .when(
            F.isnull("optimizer") | ~F.lower("optimizer").isin(*OPTIMIZERS),
            "unsupported_optimizer",
        )
        .when(~F.lower("scheduler").isin(*schedulers), "unsupported_scheduler")
        .when(
            F.isnull("monitor_metric") | ~F.col("monitor_metric").isin(*METRICS),
            "unknown_metric",
        )
        .otherwise("ok")
    )
    return parsed_configs.select("run_id", status.alias("status"))
