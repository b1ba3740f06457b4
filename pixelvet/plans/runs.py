"""Plans for analysing training run configs and logs."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from pixelvet.jobs import reports
from pixelvet.operators import history, runs, schedules
from pixelvet.runtime import make_scratch_path
from pixelvet.sources import checkpoints, configs
from pixelvet.sources.tables import read_classes, read_table


def _settings(spark: SparkSession, data_dir: str) -> DataFrame:
    return configs.select_valid_settings(
        configs.parse_configs(read_table(spark, data_dir, "run_configs"))
    )


def _read_epoch_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "epoch_log")


def resolve_run_configs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Resolve each config's effective settings, quarantining configs that fail to load."""
    run_configs_df = read_table(spark, data_dir, "run_configs")
    return reports.resolve_configs(
        run_configs_df, output or make_scratch_path(spark, "configs")
    ).drop("momentum")


def config_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first validation error for each submitted config, or ``ok`` if there is none."""
    return runs.validate_configs(
        configs.parse_configs(read_table(spark, data_dir, "run_configs"))
    )


def run_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's canonical name, its architecture and the number of runs sharing that name."""
    return runs.build_run_names(_settings(spark, data_dir))


def checkpoint_class_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each released model's classes and export columns, flagging name collisions and class count mismatches."""
    return checkpoints.build_class_report(
        read_table(spark, data_dir, "checkpoints"), read_classes(spark, data_dir)
    )


def training_log_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse logs into typed records by attempt, quarantine other lines, and write each run's last attempt as CSV."""
    return reports.ingest_logs(
        _read_epoch_log(spark, data_dir), output or make_scratch_path(spark, "history")
    )


def early_stop_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate the default early stopping rule on validation macro F1 for each logged run."""
    replay = partial(history.replay_early_stopping, score="val_f1_macro")
    return history.analyse_last_attempts(
        _read_epoch_log(spark, data_dir), ["val_f1_macro"], replay
    ).selectExpr(
        "run_id",
        "epoch",
        "val_f1_macro AS score",
        "improved",
        "best_score",
        "epochs_without_improvement",
        "status",
    )


def training_summary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Summarise each run using its own settings and write the summaries as JSON."""
    run_configs_df = read_table(spark, data_dir, "run_configs")
    return reports.summarize_runs(
        _read_epoch_log(spark, data_dir),
        run_configs_df,
        output or make_scratch_path(spark, "summaries"),
    )


def learning_curve_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute epoch-over-epoch changes in validation loss and macro F1, and the train-validation gap."""
    return history.compute_learning_curves(_read_epoch_log(spark, data_dir))


def cosine_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the learning rate at each planned epoch for runs that use cosine annealing."""
    return schedules.compute_cosine_schedule(_settings(spark, data_dir))


def plateau_schedule_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the learning rate at each logged epoch for runs that use a reduce-on-plateau scheduler."""
    return schedules.compute_plateau_schedule(
        _read_epoch_log(spark, data_dir), _settings(spark, data_dir)
    )


def best_run_per_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the best run by validation macro F1 for each architecture and input size."""
    return history.select_best_runs(
        _read_epoch_log(spark, data_dir), _settings(spark, data_dir)
    )
