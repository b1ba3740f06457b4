"""Queries for evaluating classifiers from their stored per-image outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pixelvet.jobs import reports
from pixelvet.operators import (
    auc,
    balance,
    comparison,
    errors,
    losses,
    metrics,
    outputs,
)
from pixelvet.operators.groups import GroupTransform
from pixelvet.operators.outputs import PASS, SAMPLE
from pixelvet.runtime import pin, make_scratch_path
from pixelvet.sources.sheets import parse_reported_results
from pixelvet.sources.tables import NUM_CLASSES, read_classes, read_table


def _read_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_outputs")


def _apply_per_pass(
    spark: SparkSession, data_dir: str, work: GroupTransform
) -> DataFrame:
    return outputs.apply_per_pass(_read_outputs(spark, data_dir), NUM_CLASSES, work)


def _load_confusion_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.compute_pass_confusion_cells(
        _read_outputs(spark, data_dir), NUM_CLASSES
    )


def output_validation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count duplicates, invalid labels and invalid logits per pass, and quarantine the rejected rows."""
    return reports.validate_outputs(
        _read_outputs(spark, data_dir),
        NUM_CLASSES,
        output or make_scratch_path(spark, "validation"),
    )


def prediction_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each scored image's class names, correctness, confidence and probabilities, and write them as CSV."""
    classes = read_classes(spark, data_dir)
    return reports.export_predictions(
        _read_outputs(spark, data_dir),
        classes,
        output or make_scratch_path(spark, "predictions"),
    )


def top_k_predictions(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Return the top ``k`` classes for every scored image, labelled or not, as flat columns."""
    predictions = outputs.with_predictions(
        outputs.deduplicate_outputs(_read_outputs(spark, data_dir), NUM_CLASSES),
        NUM_CLASSES,
    )
    return outputs.flatten_top_predictions(
        predictions, SAMPLE, read_classes(spark, data_dir), k
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count samples by true and predicted class for each pass."""
    matrix = metrics.build_confusion_matrix(
        _load_confusion_cells(spark, data_dir), PASS, NUM_CLASSES
    )
    labelled_matrix = outputs.with_labels(matrix, read_classes(spark, data_dir))
    return labelled_matrix.select(
        *PASS, "true_index", "predicted_index", "true_label", "predicted_label", "n"
    )


def confusion_matrix_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a row-normalized confusion matrix in wide format for each pass."""
    return metrics.build_wide_confusion_matrix(
        _load_confusion_cells(spark, data_dir),
        PASS,
        read_classes(spark, data_dir),
        normalize=True,
    )


def per_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall, specificity, F1 and support per class and pass."""
    return metrics.per_class_report(
        _load_confusion_cells(spark, data_dir), PASS, read_classes(spark, data_dir)
    )


def global_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute loss, accuracy, macro and weighted averages, and exact AUC for each pass."""
    return metrics.compute_pass_metrics(_read_outputs(spark, data_dir), NUM_CLASSES)


def metrics_with_stray_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute metrics for each pass, including rows with labels outside the model's classes."""
    cells = pin(
        metrics.compute_pass_confusion_cells(
            _read_outputs(spark, data_dir), NUM_CLASSES, stray_labels=True
        )
    )
    return metrics.compute_metrics_with_unknown_labels(cells, PASS, NUM_CLASSES)


def metrics_without_logits(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute metrics for each exported set of labels and probabilities, quarantining rows with missing labels."""
    predictions = read_table(spark, data_dir, "stored_predictions")
    return reports.evaluate_stored_predictions(
        predictions, output or make_scratch_path(spark, "judged")
    )


def auc_one_vs_rest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact one-vs-rest AUC per class and pass."""
    return _apply_per_pass(spark, data_dir, auc.class_auc)


def auc_approximate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the macro AUC of each pass from histograms, with a guaranteed error bound."""
    return _apply_per_pass(spark, data_dir, auc.estimated_macro_auc)


def class_weighted_batch_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pass's unweighted loss, class-weighted loss and the batch-wise weighted loss reported in training."""
    class_weights = balance.class_weights(
        read_table(spark, data_dir, "split_files"), read_classes(spark, data_dir)
    )
    weights = [row.weight for row in sorted(class_weights.collect())]
    return _apply_per_pass(
        spark,
        data_dir,
        lambda predictions, _: losses.compute_weighted_losses(
            predictions, PASS, weights
        ),
    )


def running_batch_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running loss and accuracy after each batch of every pass."""
    return _apply_per_pass(spark, data_dir, losses.running_metrics)


def evaluation_report_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export per-pass metrics as JSON and CSV, and return the rows read back from the CSV."""
    return reports.export_metrics(
        _read_outputs(spark, data_dir),
        NUM_CLASSES,
        output or make_scratch_path(spark, "metrics"),
    )


def confident_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the misclassifications within each pass by descending confidence."""
    ranked_errors = outputs.with_labels(
        _apply_per_pass(spark, data_dir, errors.ranked_errors),
        read_classes(spark, data_dir),
    )
    return ranked_errors.select(
        *SAMPLE, "file_id", "true_label", "predicted_label", "confidence", "error_rank"
    )


def most_confused_pairs(
    spark: SparkSession, data_dir: str, limit: int = 5
) -> DataFrame:
    """Return the most frequently confused class pairs for each pass."""
    pairs = metrics.find_most_confused_pairs(
        _load_confusion_cells(spark, data_dir), PASS, limit
    )
    labelled_pairs = outputs.with_labels(pairs, read_classes(spark, data_dir))
    return labelled_pairs.select(
        *PASS, "pair_rank", "true_label", "predicted_label", "n", "share_of_true"
    )


def misclassified_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the image files misclassified in validation or test passes, across all runs."""
    files = read_table(spark, data_dir, "split_files")
    return errors.find_misclassified_files(
        _read_outputs(spark, data_dir), files, read_classes(spark, data_dir)
    )


def leakage_effect_on_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much duplicates of training images inflate accuracy in each validation and test pass."""
    return errors.compute_leakage_effect(
        _read_outputs(spark, data_dir),
        read_table(spark, data_dir, "split_files"),
        NUM_CLASSES,
    )


def per_class_run_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare all runs by class, using each run's latest test pass."""
    return comparison.compare_by_class(
        _read_outputs(spark, data_dir), read_classes(spark, data_dir)
    )


def epoch_history_from_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild each run's epoch history from its outputs, with train and validation metrics side by side."""
    return comparison.build_epoch_history(_read_outputs(spark, data_dir), NUM_CLASSES)


def experiment_comparison_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rank all runs by the test metrics of their best validation epoch, and write the ranking as CSV."""
    run_configs = read_table(spark, data_dir, "run_configs")
    output = output or make_scratch_path(spark, "comparison")
    return reports.compare_experiments(
        _read_outputs(spark, data_dir), run_configs, NUM_CLASSES, output
    )


def reported_results_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge other teams' result sheets into a single comparison table."""
    return parse_reported_results(read_table(spark, data_dir, "result_sheets"))
