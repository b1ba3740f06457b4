"""Reconstruct learning rates, which are not logged, from run settings and scores."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pixelvet.operators.history import (
    VALIDATION_METRICS,
    History,
    analyse_last_attempts,
    with_epochs_without_improvement,
)
from pixelvet.operators.ordering import BLOCK_ROWS
from pixelvet.operators.runs import COSINE_SCHEDULERS, PLATEAU_SCHEDULERS

# A plateau ends only when the score exceeds the best score multiplied by this factor.
PLATEAU_THRESHOLD_FACTOR = 1.0001
# Learning rate reductions of this size or smaller are skipped.
MIN_LR_REDUCTION = 1e-8


def compute_cosine_schedule(settings: DataFrame) -> DataFrame:
    """Compute the learning rate during and after each planned epoch for runs that use cosine annealing."""

    def lr_expr(step: str) -> str:
        return f"min_learning_rate + (learning_rate - min_learning_rate) * (1 + cos(pi() * {step} / epochs)) / 2"

    cosine_runs = settings.filter(
        F.lower("scheduler").isin(*COSINE_SCHEDULERS) & (F.col("epochs") > 0)
    )
    valid_runs = cosine_runs.dropna(subset=["learning_rate", "min_learning_rate"])
    blocks = valid_runs.selectExpr(
        "*", f"explode(sequence(1, epochs, {BLOCK_ROWS})) AS first_epoch"
    )
    epoch_expr = f"explode(sequence(first_epoch, first_epoch + least(epochs - first_epoch, {BLOCK_ROWS - 1}))) AS epoch"
    return (
        blocks.repartition("run_id", "first_epoch")
        .selectExpr("*", epoch_expr)
        .selectExpr(
            "run_id",
            "epoch",
            f"{lr_expr('(epoch - 1)')} AS rate_used",
            f"{lr_expr('epoch')} AS rate_after",
        )
    )


def _with_improvement_flag(history: History) -> DataFrame:
    """Add the row number ``place`` and the flag ``improved``.

    A score improves if it exceeds the last improving score times the threshold factor. This is a
    recurrence, but little of it needs sequential evaluation. A score that exceeds the running maximum
    times the factor always improves, and so starts an independent segment. Once scores are positive,
    one that is not a new maximum never improves. Only the remaining candidates are folded sequentially,
    within each segment.
    """
    runs = history.runs
    columns = history.records.columns
    with_max = runs.with_running(
        history.records,
        max_before={"high": F.col("score")},
        sum_before={"place": F.lit(1)},
    )
    flagged = with_max.selectExpr(
        *columns,
        "place",
        f"score IS NOT NULL AND (high IS NULL OR score > high * {PLATEAU_THRESHOLD_FACTOR}D) AS is_sure",
        "score IS NOT NULL AND (high IS NULL OR score > high OR high < 0) AS contends",
    )
    segment_start = F.expr("if(is_sure, struct(line_no, score), NULL)")
    candidates = runs.with_running(
        flagged.filter("contends"), max_before={"start": segment_start}
    ).filter("NOT is_sure")
    sorted_scores = F.expr("sort_array(collect_list(struct(line_no, score))) AS rest")
    segments = candidates.groupBy("run_id", "start").agg(sorted_scores)
    merge_expr = f"(bests, next) -> if(next.score > bests[0].score * {PLATEAU_THRESHOLD_FACTOR}D, array_prepend(bests, next), bests)"
    improvements = segments.selectExpr(
        "run_id",
        f"explode(aggregate(rest, array(start), {merge_expr}).line_no) AS line_no",
    )
    joined = flagged.join(
        improvements.withColumn("has_won", F.lit(True)), ["run_id", "line_no"], "left"
    )
    return joined.selectExpr(
        *columns, "place", "is_sure OR has_won IS NOT NULL AS improved"
    )


def _lr_after_reductions(num_reductions: str) -> Column:
    """Return the learning rate after the given number of scheduled reductions.

    Reductions are applied one at a time, as in training, and capped at the number that can have an effect.
    """
    max_reductions = f"""CASE
        WHEN learning_rate > 0 AND scheduler_factor > 0 AND scheduler_factor < 1
            THEN greatest(ceil(log(scheduler_factor, {MIN_LR_REDUCTION} / learning_rate)), 0)
        WHEN learning_rate < 0 AND scheduler_factor > 1 THEN {num_reductions}
        ELSE 1 END"""
    merge_expr = f"(rate, factor) -> if(rate - rate * factor > {MIN_LR_REDUCTION}, rate * factor, rate)"
    factors = f"array_repeat(scheduler_factor, int(least({num_reductions}, {max_reductions})))"
    return F.expr(f"aggregate({factors}, learning_rate, {merge_expr})")


def _with_lr_reductions(history: History) -> DataFrame:
    """Add the ``bad_epochs`` counter, the reduction flag ``due``, and the prior reduction count ``due_before``."""
    bad_epochs = (
        "int(epochs_without_improvement % (greatest(scheduler_patience, 0) + 1L))"
    )
    reduction_due = (
        f"int(scheduler_patience < 0 OR (NOT improved AND {bad_epochs} = 0))"
    )
    streaks = with_epochs_without_improvement(
        _with_improvement_flag(history), history.runs
    )
    counters = streaks.selectExpr(
        "*", f"{bad_epochs} AS bad_epochs", f"{reduction_due} AS due"
    )
    return history.runs.with_running(counters, sum_before={"due_before": F.col("due")})


def compute_plateau_schedule(log_lines: DataFrame, settings: DataFrame) -> DataFrame:
    """Compute the learning rate before and after each record for runs that use reduce-on-plateau.

    A reduction is triggered whenever ``bad_epochs`` exceeds the patience, which resets the counter.
    """
    required_cols = ["learning_rate", "scheduler_factor", "scheduler_patience"]
    plateau_runs = settings.filter(
        F.lower("scheduler").isin(*PLATEAU_SCHEDULERS)
    ).dropna(subset=required_cols)
    configs = plateau_runs.select("run_id", "monitor_metric", *required_cols)
    counters = analyse_last_attempts(
        log_lines,
        VALIDATION_METRICS,
        lambda history: _with_lr_reductions(history.monitored(configs)),
    )
    lr_cols = {
        "rate_used": _lr_after_reductions("due_before"),
        "rate_after": _lr_after_reductions("(due_before + due)"),
    }
    reduced_expr = "rate_after < rate_used AS reduced"
    return counters.withColumns(lr_cols).selectExpr(
        "run_id", "epoch", *lr_cols, reduced_expr, "bad_epochs"
    )
