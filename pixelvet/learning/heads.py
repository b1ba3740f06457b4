"""Classifier heads fitted on frozen feature vectors with Spark ML."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import (
    LogisticRegression,
    LogisticRegressionModel,
    MultilayerPerceptronClassifier,
    NaiveBayes,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelvet.functions.numbers import all_finite, is_finite_vector
from pixelvet.functions.randomness import DEFAULT_SEED
from pixelvet.functions.scores import argmax
from pixelvet.operators.balance import require_every_class
from pixelvet.operators.outputs import with_predictions
from pixelvet.sources.storage import Location

DEFAULT_WEIGHT_DECAY = 0.0001
MODEL_FAMILIES = ("linear_softmax", "random_forest", "naive_bayes", "neural_network")
# Dot products with the centroids are multiplied by this to give logits.
CENTROID_LOGIT_SCALE = 10


def invalid_vector_reason(num_features: int) -> Column:
    """Return the reason a row's ``features`` vector is invalid, or null if it is valid."""
    return (
        F.when(F.isnull("features"), "the vector is missing")
        .when(
            F.array_size("features") != num_features,
            f"the vector does not have {num_features} values",
        )
        .when(~all_finite("features"), "the vector has a value that is not finite")
    )


def get_valid_vectors(features_df: DataFrame, num_features: int) -> DataFrame:
    """Return rows with a finite vector of length ``num_features``, deduplicated by ``image_id``."""
    return features_df.filter(
        is_finite_vector("features", num_features)
    ).dropDuplicates(["image_id"])


def filter_labelled(
    features_df: DataFrame, num_classes: int, splits: Sequence[str]
) -> DataFrame:
    """Return rows in the given splits that have a valid ``class_index``."""
    return features_df.filter(
        F.col("split").isin(*splits) & F.col("class_index").between(0, num_classes - 1)
    )


def count_rows_by_class(df: DataFrame, num_classes: int) -> list[int]:
    """Return the number of labelled rows per class, ordered by class index."""
    counts = dict(df.groupBy("class_index").count().collect())
    return [counts.get(index, 0) for index in range(num_classes)]


def lookup_by_class(values: Sequence) -> Column:
    """Return the element of ``values`` at the row's ``class_index``."""
    return F.get(F.lit(list(values)), "class_index")


@dataclass(frozen=True)
class ClassifierHead:
    """A fitted classifier. Classes with no training rows are excluded from the model and get probability 0."""

    model: Model
    train_counts: Sequence[int]

    def score(self, features_df: DataFrame) -> DataFrame:
        """Replace ``features`` with ``predicted_index`` and the ``probabilities`` of all classes."""
        predictions_df = self.model.transform(
            features_df.withColumn("features", array_to_vector("features"))
        )
        dense_df = predictions_df.withColumn("known", vector_to_array("probability"))
        prob_exprs = (
            f"known[{label}]" if label is not None else "0D"
            for label in _build_label_mapping(self.train_counts)
        )
        scored_df = dense_df.selectExpr(
            "*", f"array({', '.join(prob_exprs)}) AS probabilities"
        )
        passthrough_cols = (name for name in features_df.columns if name != "features")
        return scored_df.select(
            *passthrough_cols,
            argmax("probabilities").alias("predicted_index"),
            "probabilities",
        )

    def save(
        self, spark: SparkSession, folder: str, settings: Mapping[str, Any]
    ) -> None:
        """Save the model along with a JSON metadata file containing its class counts and ``settings``."""
        self.model.write().session(spark).save(f"{folder}/model")
        metadata = {
            "num_classes": len(self.train_counts),
            "train_counts": list(self.train_counts),
            **settings,
        }
        Location(spark, f"{folder}/head.json").write_json(metadata)


def load_softmax_head(spark: SparkSession, folder: str) -> ClassifierHead:
    """Load a linear head saved by ``ClassifierHead.save``."""
    model = LogisticRegressionModel.read().session(spark).load(f"{folder}/model")
    return ClassifierHead(
        model, Location(spark, f"{folder}/head.json").read_json()["train_counts"]
    )


def _build_label_mapping(counts: Sequence[int]) -> list[int | None]:
    """Map class indices to contiguous model labels, using ``None`` for classes with no rows."""
    labels = iter(range(len(counts)))
    return [next(labels) if count else None for count in counts]


def _fit(
    estimator: Estimator,
    train: DataFrame,
    counts: Sequence[int],
    weight: Column | None = None,
) -> ClassifierHead:
    if not any(counts):
        raise ValueError("There is no usable train row.")
    prepared_df = train.select(
        array_to_vector("features").alias("features"),
        lookup_by_class(_build_label_mapping(counts)).alias("label"),
        (F.lit(1.0) if weight is None else weight).alias("weight"),
    )
    return ClassifierHead(estimator.fit(prepared_df), counts)


def fit_softmax(
    train: DataFrame,
    counts: Sequence[int],
    weight_decay: float = DEFAULT_WEIGHT_DECAY,
    weight: Column | None = None,
) -> ClassifierHead:
    """Fit a softmax head minimising (weighted) mean cross-entropy plus an L2 penalty scaled by ``weight_decay`` / 2.

    ``counts`` holds the training row count per class. Biases are not regularised and features are not standardised.
    """
    estimator = LogisticRegression(
        family="multinomial",
        regParam=weight_decay,
        standardization=False,
        weightCol="weight",
        maxIter=300,
    )
    return _fit(estimator, train, counts, weight)


def fit_family(
    family: str,
    train: DataFrame,
    counts: Sequence[int],
    num_features: int,
    seed: int = DEFAULT_SEED,
) -> ClassifierHead:
    """Fit one of ``MODEL_FAMILIES`` with hyperparameters suited to dense neural network features."""
    if family == "linear_softmax":
        return fit_softmax(train, counts)
    if family == "random_forest":
        estimator = RandomForestClassifier(
            numTrees=20, maxDepth=8, maxBins=16, minInstancesPerNode=2, seed=seed
        )
    elif family == "naive_bayes":
        estimator = NaiveBayes(modelType="gaussian")
    elif family == "neural_network":
        layers = [num_features, 16, sum(map(bool, counts))]
        estimator = MultilayerPerceptronClassifier(layers=layers, maxIter=30, seed=seed)
    else:
        raise ValueError(
            f"Unknown model family {family!r}. Choose from {', '.join(MODEL_FAMILIES)}."
        )
    return _fit(estimator, train, counts)


def score_by_centroid(
    train: DataFrame, features_df: DataFrame, num_classes: int
) -> DataFrame:
    """Score each vector in ``features_df`` by its dot product with each class centroid (mean training vector)."""
    means_df = (
        train.selectExpr("class_index", "posexplode(features)")
        .groupBy("class_index", "pos")
        .avg("col")
    )
    centroids = [[] for _ in range(num_classes)]
    for class_index, _, mean in sorted(means_df.collect()):
        centroids[class_index].append(f"{mean!r}D")
    require_every_class(range(num_classes), [len(centroid) for centroid in centroids])
    centroids_sql = ", ".join(f"array({', '.join(centroid)})" for centroid in centroids)
    dot_sql = "aggregate(zip_with(features, centroid, (x, mean) -> x * mean), 0D, (total, term) -> total + term)"
    logits_sql = f"transform(array({centroids_sql}), centroid -> {CENTROID_LOGIT_SCALE} * {dot_sql}) AS logits"
    scored_df = with_predictions(features_df.selectExpr("*", logits_sql), num_classes)
    return scored_df.drop("features", "logits", "confidence")
