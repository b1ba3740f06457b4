"""Compare runs and epochs using metrics recomputed from their per-image outputs."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixelvet.functions.numbers import round_for_ranking
from pixelvet.operators import metrics
from pixelvet.operators.groups import Groups, apply_by_group_size
from pixelvet.operators.joins import salted_lookup_join
from pixelvet.operators.ordering import with_position, with_running
from pixelvet.runtime import pin

_HISTORY_METRICS = ("loss", "accuracy", "f1_macro", "auc_macro_ovr", "num_samples")
_F1_BLOCKS = 4_096


def union_results(tables: Sequence[DataFrame]) -> DataFrame:
    """Union result tables with differing schemas by name, putting the standard comparison columns first."""
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables
    )
    leading_cols = [
        name
        for name in ("model", "input_size", *metrics.COMPARISON_METRICS)
        if name in combined.columns
    ]
    return combined.select(
        *leading_cols, *(name for name in combined.columns if name not in leading_cols)
    )


def rank_runs(outputs: DataFrame, settings: DataFrame, num_classes: int) -> DataFrame:
    """Select each run's best epoch by validation macro F1 and rank the runs by that epoch's test macro F1.

    Only epochs with both passes are eligible; ties go to the earliest. Test scores do not affect the selection.
    """
    val, test = (outputs.filter(F.col("split") == split) for split in ("val", "test"))
    epoch_keys = ["run_id", "epoch"]
    val_metrics = metrics.compute_confusion_metrics(
        metrics.compute_pass_confusion_cells(val, num_classes), epoch_keys, num_classes
    )
    test_metrics = metrics.compute_pass_metrics(test, num_classes)
    candidates = test_metrics.join(
        val_metrics.selectExpr(*epoch_keys, "f1_macro AS val_f1_macro"), epoch_keys
    )
    report_cols = [*metrics.COMPARISON_METRICS, "epoch", "val_f1_macro"]
    ranking_key = F.struct(
        round_for_ranking("val_f1_macro"), -F.col("epoch").cast("bigint")
    )
    best_epochs = candidates.groupBy("run_id").agg(
        F.max_by(F.struct(*report_cols), ranking_key).alias("best")
    )
    models = settings.selectExpr(
        "run_id", "model_name AS model", "img_size AS input_size"
    )
    runs = pin(
        best_epochs.join(models, "run_id", "left").select(*models.columns, "best.*")
    )
    ranked = with_position(
        runs.withColumn("level", round_for_ranking("f1_macro")),
        [],
        [F.desc("level"), "run_id"],
        "place",
    )
    return ranked.selectExpr(*runs.columns, "place + 1 AS run_rank")


def compare_by_class(outputs: DataFrame, classes: Sequence[str]) -> DataFrame:
    """Return per-class F1 for each run's latest test pass, with its rank and the best and mean F1 across runs."""
    cells = metrics.compute_pass_confusion_cells(
        outputs.filter("split = 'test'"), len(classes)
    )
    reports = metrics.per_class_report(cells, ["run_id", "epoch"], classes)
    latest_expr = F.max(F.struct("epoch", "support", "f1_score")).alias("last")
    run_class_keys = ["run_id", "class_index", "class_name"]
    latest = pin(
        reports.groupBy(*run_class_keys)
        .agg(latest_expr)
        .select(*run_class_keys, "last.*")
    )

    # Group tied runs so they share a rank, then rank each class's distinct scores in blocks by score range.
    score_keys = ["class_index", "f1_score"]
    score_stats = with_running(
        latest.groupBy(*score_keys).agg(F.count("*").alias("runs")),
        ["class_index"],
        [F.desc("f1_score")],
        F.floor(F.col("f1_score") * -_F1_BLOCKS),
        sum_before={"runs_ahead": F.col("runs")},
        max_before={"best_ahead": F.col("f1_score")},
        sum_overall={"all_runs": F.col("runs"), "f1_total": F.expr("runs * f1_score")},
    )
    return salted_lookup_join(latest, score_stats, score_keys, ["run_id"]).selectExpr(
        *latest.columns,
        "ifnull(best_ahead, f1_score) AS best_f1",
        "f1_total / all_runs AS mean_f1",
        "runs_ahead + 1 AS class_rank",
    )


def _with_improvement(epochs: DataFrame, runs: Groups) -> DataFrame:
    score = round_for_ranking("val_f1_macro")
    with_prior_best = runs.with_running(epochs, max_before={"best_before": score})
    improved = F.coalesce(score > F.col("best_before"), score.isNotNull())
    return with_prior_best.select(*epochs.columns, improved.alias("improved"))


def build_epoch_history(outputs: DataFrame, num_classes: int) -> DataFrame:
    """Pivot train and validation metrics to one row per run and epoch, flagging validation F1 improvements."""
    splits = ("train", "val")
    pass_metrics = metrics.compute_pass_metrics(
        outputs.filter(F.col("split").isin(*splits)), num_classes
    )
    pivot_exprs = (
        F.max(F.when(F.col("split") == split, F.col(name))).alias(f"{split}_{name}")
        for split in splits
        for name in _HISTORY_METRICS
    )
    return apply_by_group_size(
        pin(pass_metrics.groupBy("run_id", "epoch").agg(*pivot_exprs)),
        ["run_id"],
        "epoch",
        _with_improvement,
    )
