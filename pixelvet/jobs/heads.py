"""Train and compare classifier heads on a table of frozen network features."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pixelvet.functions.randomness import DEFAULT_SEED
from pixelvet.imaging.arrays import to_matrix
from pixelvet.learning import heads, linear, training
from pixelvet.learning.shards import CachedShards
from pixelvet.operators import balance, metrics
from pixelvet.operators.comparison import union_results
from pixelvet.runtime import create_literal_df, pin, run_concurrently
from pixelvet.sources.checkpoints import load_matching_weights
from pixelvet.sources.configs import RunSettings
from pixelvet.sources.releases import publish
from pixelvet.sources.reports import write_quarantine
from pixelvet.sources.run_folder import RunFolder

WEIGHT_DECAY_GRID = (0.0001, 0.01, 1.0)

_MODEL_KEYS = ["model"]


@dataclass(frozen=True)
class FeatureSet:
    """Deduplicated feature rows with valid vectors, and the training row count per class."""

    vectors: DataFrame
    num_features: int
    train_counts: list[int]

    @classmethod
    def of(
        cls, features_df: DataFrame, num_classes: int, num_features: int
    ) -> FeatureSet:
        vectors_df = pin(heads.get_valid_vectors(features_df, num_features))
        train_df = heads.filter_labelled(vectors_df, num_classes, ["train"])
        return cls(
            vectors_df, num_features, heads.count_rows_by_class(train_df, num_classes)
        )

    @property
    def num_classes(self) -> int:
        return len(self.train_counts)

    def part(self, *splits: str) -> DataFrame:
        """Return the labelled rows of the given splits."""
        return heads.filter_labelled(self.vectors, self.num_classes, splits)

    def class_weights(self) -> list[float]:
        """Return inverse-frequency class weights. Fails if a class has no training rows."""
        return balance.compute_inverse_frequency_weights(
            range(self.num_classes), self.train_counts
        )


def _to_inputs(rows: pa.RecordBatch) -> np.ndarray:
    return to_matrix(rows["features"])


def _score_with_models(
    models: dict[str | int, heads.ClassifierHead], rows: DataFrame
) -> DataFrame:
    """Score ``rows`` with every model and union the results, tagged by ``model``, in the metrics input schema."""
    scored_dfs = [
        head.score(rows).withColumn("model", F.lit(name))
        for name, head in models.items()
    ]
    return union_results(scored_dfs).withColumnRenamed("class_index", "true_index")


def train_softmax_head(
    features_df: DataFrame, num_classes: int, num_features: int, output: str
) -> DataFrame:
    """Fit and publish a linear head, then score every valid vector, labelled or not, with the reloaded model.

    Rows with invalid vectors are quarantined.
    """
    spark = features_df.sparkSession
    data = FeatureSet.of(features_df, num_classes, num_features)
    rejected_df = features_df.withColumn(
        "reason", heads.invalid_vector_reason(num_features)
    ).filter("reason IS NOT NULL")
    settings = {
        "num_features": num_features,
        "weight_decay": heads.DEFAULT_WEIGHT_DECAY,
        "use_class_weights": False,
    }
    with publish(spark, output) as release:
        write_quarantine(rejected_df.dropDuplicates(["image_id"]), release)
        heads.fit_softmax(data.part("train"), data.train_counts).save(
            spark, release, settings
        )
    return heads.load_softmax_head(spark, release).score(data.vectors)


def train_weighted_head(data: FeatureSet) -> DataFrame:
    """Fit a linear head with balanced class weights, and score the val and test splits."""
    weight = heads.lookup_by_class(data.class_weights())
    head = heads.fit_softmax(data.part("train"), data.train_counts, weight=weight)
    return head.score(data.part("val", "test")).withColumn("class_weight", weight)


def train_resampled_head(data: FeatureSet, seed: int = DEFAULT_SEED) -> DataFrame:
    """Fit a linear head on a class-balanced resample of the train split, and score the val and test splits.

    A row sampled multiple times is included once, weighted by its sample count.
    """
    balance.require_every_class(range(data.num_classes), data.train_counts)
    sampled_df = pin(
        balance.sample_balanced_with_replacement(
            data.part("train"), "image_id", "class_index", seed
        )
    )
    class_counts = heads.count_rows_by_class(sampled_df, data.num_classes)
    weighted_df = pin(
        data.part("train").join(sampled_df.groupBy("image_id").count(), "image_id")
    )
    head = heads.fit_softmax(weighted_df, class_counts, weight=F.col("count"))
    return head.score(data.part("val", "test")).withColumn(
        "class_draws", heads.lookup_by_class(class_counts).cast("bigint")
    )


def compare_model_families(
    data: FeatureSet,
    families: Sequence[str] = heads.MODEL_FAMILIES,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fit several model families on the train split and rank them by test macro F1, including confusion counts."""
    train_df = data.part("train")
    fit_tasks = [
        partial(
            heads.fit_family,
            family,
            train_df,
            data.train_counts,
            data.num_features,
            seed,
        )
        for family in families
    ]
    models = dict(zip(families, run_concurrently(train_df.sparkSession, fit_tasks)))
    scored_df = pin(_score_with_models(models, data.part("test")))
    matrices_df = metrics.build_confusion_matrix(
        metrics.compute_confusion_cells(scored_df, _MODEL_KEYS),
        _MODEL_KEYS,
        data.num_classes,
    )
    confusion_df = matrices_df.groupBy(*_MODEL_KEYS).agg(
        F.expr(
            "sort_array(collect_list(struct(true_index, predicted_index, n))).n AS confusion"
        )
    )
    metrics_df = metrics.compute_all_metrics(
        scored_df, _MODEL_KEYS, data.num_classes, "image_id"
    ).join(confusion_df, _MODEL_KEYS)
    # The unpartitioned window is safe because there is only one row per family.
    rank = (
        F.row_number()
        .over(Window.orderBy(F.desc("f1_macro"), "model"))
        .alias("model_rank")
    )
    return metrics_df.select(
        "model", *metrics.COMPARISON_METRICS, "num_samples", "confusion", rank
    ).drop("loss")


def _compute_macro_f1(
    models: dict[int, heads.ClassifierHead], rows: DataFrame, num_classes: int
) -> dict[int, float]:
    cells_df = metrics.compute_confusion_cells(
        _score_with_models(models, rows), _MODEL_KEYS
    )
    return dict(
        metrics.compute_confusion_metrics(cells_df, _MODEL_KEYS, num_classes)
        .select("model", "f1_macro")
        .collect()
    )


def select_by_validation(
    data: FeatureSet, output: str, weight_decays: Sequence[float] = WEIGHT_DECAY_GRID
) -> DataFrame:
    """Grid-search weight decay, first without and then with class weights, and select by validation macro F1.

    Only the best model is published, reloaded and evaluated on the test split. Ties go to the earliest candidate.
    """
    spark = data.vectors.sparkSession
    train_df = data.part("train")
    grid = dict(
        enumerate(
            (
                (decay, is_weighted)
                for is_weighted in (False, True)
                for decay in weight_decays
            ),
            start=1,
        )
    )
    class_weight = heads.lookup_by_class(
        [sum(data.train_counts) / max(count, 1) for count in data.train_counts]
    )
    fit_tasks = [
        partial(
            heads.fit_softmax,
            train_df,
            data.train_counts,
            decay,
            class_weight if is_weighted else None,
        )
        for decay, is_weighted in grid.values()
    ]
    models = dict(zip(grid, run_concurrently(spark, fit_tasks)))
    val_scores = _compute_macro_f1(models, data.part("val"), data.num_classes)
    if not val_scores:
        raise ValueError("There is no usable val row to choose by.")
    best_id = max(grid, key=val_scores.get)
    settings = {
        "weight_decay": grid[best_id][0],
        "use_class_weights": grid[best_id][1],
        "val_f1_macro": val_scores[best_id],
    }
    with publish(spark, output) as release:
        models[best_id].save(spark, release, settings)
    test_scores = _compute_macro_f1(
        {best_id: heads.load_softmax_head(spark, release)},
        data.part("test"),
        data.num_classes,
    )
    return create_literal_df(
        spark,
        [
            (
                candidate_id,
                *grid[candidate_id],
                val_scores[candidate_id],
                candidate_id == best_id,
                test_scores.get(candidate_id),
            )
            for candidate_id in grid
        ],
        "candidate INT, weight_decay DOUBLE, use_class_weights BOOLEAN, val_f1_macro DOUBLE, is_best BOOLEAN, "
        "test_f1_macro DOUBLE",
    )


def train_full_batch_head(
    data: FeatureSet, settings: RunSettings
) -> list[training.MetricsDict]:
    """Train a linear head with one update per epoch and return the metrics for each epoch."""
    with CachedShards(data.part("train", "val")) as shards:
        return list(
            training.train_full_batch(
                shards,
                _to_inputs,
                linear.init_zero_parameters(data.num_features, data.num_classes),
                settings,
            )
        )


def train_mini_batch_head(
    data: FeatureSet,
    settings: RunSettings,
    output: str,
    resume: str | None = None,
    steps_per_epoch: int = training.DEFAULT_STEPS_PER_EPOCH,
) -> RunFolder:
    """Train a linear head in mini-batches, writing the log, history and checkpoints to ``output``.

    With ``resume``, a new attempt warm-starts from that checkpoint's weights; epochs restart at 1 and
    the best score is reset. Fails if the checkpoint is missing or its shape does not match.
    """
    spark = data.vectors.sparkSession
    parameters = linear.init_zero_parameters(data.num_features, data.num_classes)
    if resume:
        parameters = load_matching_weights(spark, parameters, resume)
    is_weighted = settings.use_class_weights or settings.use_weighted_sampler
    weights = data.class_weights() if is_weighted else [1.0] * data.num_classes
    run_folder = RunFolder(spark, output)
    classes = [str(index) for index in range(data.num_classes)]
    with CachedShards(data.part("train", "val")) as shards:
        shards_by_split = {"train": shards, "val": shards}
        training_data = training.TrainingData(
            shards_by_split,
            "image_id",
            [F.col("image_id")],
            classes,
            weights,
            _to_inputs,
        )
        training.fit(training_data, parameters, settings, run_folder, steps_per_epoch)
    return run_folder
