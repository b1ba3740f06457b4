"""Error analysis: high-confidence errors, frequently misclassified files and accuracy inflated by data leakage."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pixelvet.functions.numbers import round_for_ranking
from pixelvet.functions.scores import argmax, class_name
from pixelvet.operators.groups import Groups
from pixelvet.operators.joins import salted_lookup_join
from pixelvet.operators.leakage import flag_train_leakage
from pixelvet.operators.outputs import PASS, SAMPLE, count_samples, filter_valid_outputs

HELD_OUT_SPLITS = ("val", "test")


def ranked_errors(scored: DataFrame, passes: Groups) -> DataFrame:
    """Return all misclassifications, with a 1-based ``error_rank`` per pass by descending confidence."""
    misclassified = scored.filter("NOT is_correct").select(
        *SAMPLE,
        "file_id",
        "true_index",
        "predicted_index",
        "confidence",
        round_for_ranking("confidence").alias("level"),
    )
    ranked = passes.with_position(
        misclassified, [F.desc("level"), "sample_index"], "place"
    )
    return ranked.withColumn("error_rank", F.col("place") + 1).drop("level", "place")


def _get_held_out_predictions(outputs: DataFrame, num_classes: int) -> DataFrame:
    """Return the valid val and test rows, including duplicates, with predictions in place of the logits."""
    held_out = filter_valid_outputs(
        outputs.filter(F.col("split").isin(*HELD_OUT_SPLITS)), num_classes
    )
    predictions = held_out.withColumn("predicted_index", argmax("logits"))
    return predictions.selectExpr(
        *SAMPLE,
        "file_id",
        "predicted_index",
        "predicted_index = true_index AS is_correct",
    )


def find_misclassified_files(
    outputs: DataFrame, files: DataFrame, classes: Sequence[str]
) -> DataFrame:
    """Return files misclassified in val or test, with error and run counts and the most frequent wrong label."""
    predictions = (
        _get_held_out_predictions(outputs, len(classes))
        .filter("file_id IS NOT NULL")
        .distinct()
    )
    error_conditions = {
        f"as_{index}": f"NOT is_correct AND predicted_index = {index}"
        for index in range(len(classes))
    }
    counts_by_run = predictions.groupBy("file_id", "run_id").agg(
        F.expr("count(*) AS scored"),
        F.expr("count_if(NOT is_correct) AS wrong"),
        *(
            F.expr(f"count_if({condition}) AS {name}")
            for name, condition in error_conditions.items()
        ),
    )
    counts_by_file = counts_by_run.groupBy("file_id").agg(
        F.expr("sum(scored) AS times_scored"),
        F.expr("sum(wrong) AS times_wrong"),
        F.expr("count_if(wrong > 0) AS runs_wrong"),
        argmax(F.array(*map(F.sum, error_conditions))).alias("usual_index"),
    )
    misclassified = counts_by_file.filter("times_wrong > 0").join(
        files.select("file_id", "relative_path"), "file_id", "left"
    )
    return misclassified.select(
        "file_id",
        "relative_path",
        "times_scored",
        "times_wrong",
        "runs_wrong",
        F.expr("times_wrong / times_scored AS error_rate"),
        class_name("usual_index", classes).alias("usual_wrong_label"),
    )


def compute_leakage_effect(
    outputs: DataFrame, files: DataFrame, num_classes: int
) -> DataFrame:
    """Compare accuracy on exact duplicates of training images and on clean images, per val and test pass."""
    flagged = salted_lookup_join(
        _get_held_out_predictions(outputs, num_classes),
        flag_train_leakage(files),
        ["file_id"],
        SAMPLE,
        "left",
    )
    sample_counts = count_samples(flagged, "is_leaked", "is_correct")

    def count_where(condition: str) -> Column:
        return F.expr(f"sum(if({condition}, n, 0))")

    return sample_counts.groupBy(*PASS).agg(
        count_where("is_leaked").alias("leaked_rows"),
        count_where("NOT is_leaked").alias("clean_rows"),
        count_where("is_leaked IS NULL").alias("unmatched_rows"),
        (count_where("is_correct") / F.sum("n")).alias("accuracy"),
        F.try_divide(
            count_where("is_correct AND is_leaked"), count_where("is_leaked")
        ).alias("leaked_accuracy"),
        F.try_divide(
            count_where("is_correct AND NOT is_leaked"), count_where("NOT is_leaked")
        ).alias("clean_accuracy"),
    )
