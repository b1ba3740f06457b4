"""Evaluate saved models under multiple run configs in one job."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelvet.jobs.evaluate import build_metric_records, score_splits
from pixelvet.operators import layout, metrics
from pixelvet.operators.balance import compute_inverse_frequency_weights
from pixelvet.operators.joins import broadcast_if_small
from pixelvet.operators.losses import compute_weighted_losses
from pixelvet.runtime import create_literal_df, pin, run_concurrently
from pixelvet.sources import configs
from pixelvet.sources.checkpoints import open_models
from pixelvet.sources.collections import FileCollection
from pixelvet.sources.releases import publish
from pixelvet.sources.reports import write_json, write_quarantine

_EVALUATION_KEYS = ["checkpoint_id", "split"]


def evaluate_under_configs(
    spark: SparkSession,
    source: str,
    checkpoint: str,
    config: str,
    output: str,
    splits: Sequence[str] = ("val", "test"),
) -> DataFrame:
    """Evaluate saved models using each run's input size, batch size and class weighting.

    Each config is joined to every model with the same input size and one output per class. Returns one row
    of ``settings`` and metrics per pair and split, and publishes them as JSON records. Images are scored
    once per model and losses computed once per batch size, however many runs share them. Unreadable images
    are quarantined, and configs that produce no rows are listed in ``skipped_configs`` with a reason.
    """
    collection = FileCollection(spark, source)
    dataset = layout.require_layout(collection.entries)
    classes = dataset.classes
    parsed_df = pin(configs.parse_configs(configs.read_configs(spark, config)))
    runs_df = (
        configs.select_valid_settings(parsed_df)
        .filter("batch_size > 0")
        .fillna(False, "use_class_weights")
    )
    saved_models = open_models(spark, checkpoint).only(
        lambda card: card.num_outputs == len(classes)
    )
    input_sizes = [(card.checkpoint_id, card.img_size) for card in saved_models.cards]
    pairs_df = runs_df.join(
        broadcast_if_small(
            create_literal_df(spark, input_sizes, "checkpoint_id BIGINT, img_size INT")
        ),
        "img_size",
    )

    weighted_by_checkpoint = dict(
        pairs_df.groupBy("checkpoint_id").agg(F.bool_or("use_class_weights")).collect()
    )
    models = saved_models.only(
        lambda card: card.checkpoint_id in weighted_by_checkpoint
    )
    weights = (
        compute_inverse_frequency_weights(classes, dataset.counts["train"])
        if any(weighted_by_checkpoint.values())
        else [1.0] * len(classes)
    )
    scored_df, rejected_df = score_splits(collection.files, dataset, models, splits)
    batch_sizes_df = broadcast_if_small(
        pairs_df.select("checkpoint_id", "batch_size").distinct()
    )
    losses_df = compute_weighted_losses(
        scored_df.join(batch_sizes_df, "checkpoint_id"),
        [*_EVALUATION_KEYS, "batch_size"],
        weights,
        "batch_size",
    )
    metrics_df = losses_df.join(
        metrics.compute_all_metrics(
            scored_df, _EVALUATION_KEYS, len(classes), "sample_index"
        ),
        _EVALUATION_KEYS,
    )

    loss = F.expr("if(use_class_weights, batch_weighted_loss, loss)")
    settings = F.struct(*runs_df.drop("run_id").columns).alias("settings")
    pair_metrics_df = pairs_df.join(
        broadcast_if_small(metrics_df), ["checkpoint_id", "batch_size"]
    ).withColumn("loss", loss)
    results_df = pin(
        pair_metrics_df.select("run_id", *_EVALUATION_KEYS, settings, *metrics.METRICS)
    )
    with publish(spark, output) as release:
        run_concurrently(
            spark,
            [
                lambda: write_json(
                    build_metric_records(results_df, models, dataset),
                    f"{release}/metrics_json",
                ),
                lambda: write_json(
                    _get_skipped_runs(
                        parsed_df, results_df, [size for _, size in input_sizes]
                    ),
                    f"{release}/skipped_configs",
                ),
                lambda: write_quarantine(rejected_df, release),
            ],
        )
    return results_df


def _get_skipped_runs(
    parsed_df: DataFrame, results_df: DataFrame, input_sizes: Sequence[int]
) -> DataFrame:
    has_model = F.coalesce(F.col("img_size").isin(set(input_sizes)), F.lit(False))
    reason = (
        F.when(F.isnotnull("problem"), F.col("reason"))
        .when(
            F.expr("ifnull(batch_size, 0) < 1"),
            "the batch size is not a positive number",
        )
        .when(~has_model, "no checkpoint has this input size and one output per class")
        .otherwise("no image could be read")
    )
    return parsed_df.join(results_df, "run_id", "anti").select(
        "run_id", reason.alias("reason")
    )
