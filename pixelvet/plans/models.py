"""Plans for model training, evaluation and inference."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelvet.jobs import heads as head_jobs
from pixelvet.jobs.evaluate import evaluate_checkpoint
from pixelvet.jobs.evaluate_runs import evaluate_under_configs
from pixelvet.jobs.infer import infer
from pixelvet.jobs.train import TrainingResult, train_classifier, train_then_evaluate
from pixelvet.learning import heads
from pixelvet.runtime import parse_arrow_schema, create_literal_df, make_scratch_path
from pixelvet.sources.configs import RunSettings
from pixelvet.sources.reports import read_json
from pixelvet.sources.tables import (
    NUM_CLASSES,
    NUM_FEATURES,
    read_classes,
    read_table,
    table_path,
)

# A linear model on low-resolution images, used as the baseline for deep networks.
PIXEL_BASELINE = RunSettings(
    model_name="linear", optimizer="sgd", img_size=16, learning_rate=0.03, dropout=0.0
)
FULL_BATCH_HEAD = RunSettings(
    model_name="linear", optimizer="sgd", learning_rate=0.5, use_class_weights=False
)
MINI_BATCH_HEAD = replace(
    FULL_BATCH_HEAD, epochs=5, learning_rate=0.2, scheduler="none", dropout=0.0
)
# A linear model needs only a few gradient updates.
STEPS_PER_EPOCH = 2


def _read_features(spark: SparkSession, data_dir: str) -> head_jobs.FeatureSet:
    return head_jobs.FeatureSet.of(
        read_table(spark, data_dir, "image_features"), NUM_CLASSES, NUM_FEATURES
    )


def _records_to_df(
    spark: SparkSession, records: Iterable[Mapping], fields: str
) -> DataFrame:
    column_names = parse_arrow_schema(fields).names
    return create_literal_df(
        spark,
        (tuple(record[name] for name in column_names) for record in records),
        fields,
    )


def _history_to_df(spark: SparkSession, result: TrainingResult) -> DataFrame:
    schema = "epoch INT, train_loss DOUBLE, val_loss DOUBLE, val_accuracy DOUBLE, val_f1_macro DOUBLE, improved BOOLEAN"
    is_best = F.col("epoch") == result.best_epoch
    test_f1 = F.when(
        is_best, F.lit((result.test_metrics or {}).get("f1_macro")).cast("double")
    )
    return _records_to_df(spark, result.history, schema).withColumns(
        {"is_best": is_best, "test_f1_macro": test_f1}
    )


def train_classifier_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train the pixel baseline on the prepared dataset and return its history, with the best epoch's test macro F1."""
    source = table_path(data_dir, "split_files")
    output = output or make_scratch_path(spark, "run")
    result = train_classifier(
        spark, PIXEL_BASELINE, source, output, steps_per_epoch=STEPS_PER_EPOCH
    )
    return _history_to_df(spark, result)


def train_then_evaluate_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train the pixel baseline, evaluate its best checkpoint, and return the test predictions."""
    source = table_path(data_dir, "split_files")
    output = output or make_scratch_path(spark, "run")
    evaluation = train_then_evaluate(
        spark, PIXEL_BASELINE, source, output, steps_per_epoch=STEPS_PER_EPOCH
    )
    return evaluation.scored.selectExpr(
        "file_id",
        "true_index",
        "class_name AS true_label",
        "predicted_index",
        "is_correct",
        "confidence",
        "probabilities",
    )


def evaluate_checkpoint_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Evaluate all compatible released models on the test split, write the reports, and return the metrics."""
    source = table_path(data_dir, "split_files")
    checkpoints_path = table_path(data_dir, "checkpoints")
    return evaluate_checkpoint(
        spark,
        source,
        checkpoints_path,
        output or make_scratch_path(spark, "evaluation"),
    ).metrics


def evaluate_under_config_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Evaluate released models on the validation and test splits with each run's batch size and class weighting."""
    table_paths = (
        table_path(data_dir, name)
        for name in ("split_files", "checkpoints", "run_configs")
    )
    metrics_df = evaluate_under_configs(
        spark, *table_paths, output or make_scratch_path(spark, "evaluations")
    )
    settings_columns = (
        f"settings.{name}"
        for name in ("experiment_name", "batch_size", "use_class_weights")
    )
    return metrics_df.select(
        "run_id",
        "checkpoint_id",
        "split",
        *settings_columns,
        "num_samples",
        "loss",
        "accuracy",
        "f1_macro",
    )


def infer_folder_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score each inbox delivery with its requested released model and export the predictions."""
    return infer(
        spark,
        table_path(data_dir, "checkpoints"),
        output or make_scratch_path(spark, "inference"),
        folder=table_path(data_dir, "inbox_files"),
        default_classes=read_classes(spark, data_dir),
    )


def softmax_head_train(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train, save and reload a linear head, then score all valid feature vectors."""
    features_df = read_table(spark, data_dir, "image_features")
    return head_jobs.train_softmax_head(
        features_df,
        NUM_CLASSES,
        NUM_FEATURES,
        output or make_scratch_path(spark, "head"),
    )


def class_weighted_head_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a linear head with inverse-frequency class weights and score the validation and test splits."""
    return head_jobs.train_weighted_head(_read_features(spark, data_dir))


def resampled_head_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a linear head on a class-balanced resample and score the validation and test splits."""
    return head_jobs.train_resampled_head(_read_features(spark, data_dir))


def centroid_scorer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the validation and test splits by similarity to the training split's class centroids.

    This baseline requires no model training.
    """
    features_df = read_table(spark, data_dir, "image_features")
    train_df, holdout_df = (
        heads.get_valid_vectors(
            heads.filter_labelled(features_df, NUM_CLASSES, splits), NUM_FEATURES
        )
        for splits in (["train"], ["val", "test"])
    )
    return heads.score_by_centroid(train_df, holdout_df, NUM_CLASSES)


def model_family_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train four model families on the same features and rank them by test metrics."""
    return head_jobs.compare_model_families(_read_features(spark, data_dir))


def validation_grid_selection(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Grid-search six linear head configurations and return validation scores; only the best is saved and tested."""
    return head_jobs.select_by_validation(
        _read_features(spark, data_dir), output or make_scratch_path(spark, "head")
    )


def head_epoch_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a linear head and return its per-epoch history.

    Uses full-batch gradient descent with momentum, cosine annealing and early stopping.
    """
    schema = "epoch INT, rate_used DOUBLE, train_loss DOUBLE, val_loss DOUBLE, val_f1_macro DOUBLE, improved BOOLEAN"
    return _records_to_df(
        spark,
        head_jobs.train_full_batch_head(
            _read_features(spark, data_dir), FULL_BATCH_HEAD
        ),
        schema,
    )


def train_resume_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a linear head, resume from its last checkpoint, and return the log of both attempts."""
    feature_set = _read_features(spark, data_dir)
    output = output or make_scratch_path(spark, "run")
    initial_run = head_jobs.train_mini_batch_head(
        feature_set, MINI_BATCH_HEAD, output, None, STEPS_PER_EPOCH
    )
    resumed_run = head_jobs.train_mini_batch_head(
        feature_set,
        MINI_BATCH_HEAD,
        output,
        initial_run.last_checkpoint.path,
        STEPS_PER_EPOCH,
    )
    schema = (
        "attempt INT, epoch INT, train_num_samples BIGINT, val_num_samples BIGINT, val_loss_before DOUBLE, "
        "val_loss DOUBLE, val_f1_macro DOUBLE, best_score DOUBLE"
    )
    log_df = read_json(spark, resumed_run.log.path, schema)
    return log_df.withColumnsRenamed(
        {"train_num_samples": "train_rows", "val_num_samples": "val_rows"}
    )
