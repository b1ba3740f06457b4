"""Reconstruct training histories from run logs and replay early stopping on them.

A restarted run counts its epochs from 1 again, so a record whose epoch is not greater than the previous
one starts a new attempt. Analyses use each run's last attempt.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pixelvet.operators.groups import Groups, apply_by_group_size
from pixelvet.operators.metrics import METRICS
from pixelvet.operators.runs import canonical_architecture
from pixelvet.runtime import spread
from pixelvet.sources.logs import LINE_KEYS, parse_lines

DEFAULT_PATIENCE = 8
# Initial best score of a run, before any epoch has improved on it.
NO_SCORE = -1.0
VALIDATION_METRICS = tuple(f"val_{metric}" for metric in METRICS)


@dataclass(frozen=True)
class History:
    """Deduplicated log records for a set of runs, with the group strategy for runs of their size."""

    records: DataFrame
    runs: Groups

    @classmethod
    def of(cls, parsed_lines: DataFrame, strategy: Groups) -> History:
        """Build a history from parsed lines, adding ``attempt``, the run's total ``attempts`` and ``record_no``."""
        records = strategy.distinct(
            parsed_lines.filter("epoch IS NOT NULL").drop("line_text", "logged_at")
        )
        flagged = strategy.with_previous(records, "epoch").selectExpr(
            *records.columns, "int((epoch > previous.epoch) IS NOT TRUE) AS starts"
        )
        start_flag = F.col("starts")
        running_sums = {"earlier_starts": start_flag, "record_no": F.lit(1)}
        with_counts = strategy.with_running(
            flagged, sum_before=running_sums, sum_overall={"attempts": start_flag}
        )
        attempt_exprs = (
            "int(earlier_starts + starts) AS attempt",
            "int(attempts) AS attempts",
        )
        return cls(
            with_counts.selectExpr(*records.columns, "record_no", *attempt_exprs),
            strategy,
        )

    def last_attempts(self) -> History:
        """Filter to the records of each run's last attempt."""
        return replace(self, records=self.records.filter("attempt = attempts"))

    def monitored(self, settings: DataFrame) -> History:
        """Inner join ``settings`` and replace the validation metrics with ``score``, each run's monitored metric."""
        cases = " ".join(
            f"WHEN '{metric}' THEN double(val_{metric})" for metric in METRICS
        )
        scored = self.runs.attach(self.records, settings).selectExpr(
            "*", f"CASE monitor_metric {cases} END AS score"
        )
        return replace(self, records=scored.drop(*VALIDATION_METRICS))


Analysis = Callable[[History], DataFrame]


def analyse_parsed(parsed_lines: DataFrame, analysis: Analysis) -> DataFrame:
    """Build the history from parsed log lines and apply ``analysis``, which must process each run independently."""
    return apply_by_group_size(
        parsed_lines,
        ["run_id"],
        "line_no",
        lambda rows, strategy: analysis(History.of(rows, strategy)),
    )


def analyse_last_attempts(
    lines: DataFrame, figures: Sequence[str], analysis: Analysis
) -> DataFrame:
    """Like ``analyse_parsed`` for raw log lines, keeping only the metrics in ``figures`` and each run's last attempt."""

    def parse_and_analyse(rows: DataFrame, strategy: Groups) -> DataFrame:
        return analysis(
            History.of(parse_lines(spread(rows), figures), strategy).last_attempts()
        )

    return apply_by_group_size(
        lines.select(*LINE_KEYS, "line_text"), ["run_id"], "line_no", parse_and_analyse
    )


def with_epochs_without_improvement(records: DataFrame, strategy: Groups) -> DataFrame:
    """Add ``epochs_without_improvement``; requires a 0-based ``place`` column and an ``improved`` flag."""
    with_last_improved = strategy.with_running(
        records,
        max_before={"_last_improved": F.when(F.col("improved"), F.col("place"))},
    )
    streak_expr = "int(if(improved, 0, place - ifnull(_last_improved, -1))) AS epochs_without_improvement"
    return with_last_improved.selectExpr(*records.columns, streak_expr)


def replay_early_stopping(
    history: History, score: str, patience: Column | int = DEFAULT_PATIENCE
) -> DataFrame:
    """Add ``improved``, ``best_score``, ``epochs_without_improvement`` and ``status`` to every record.

    A score is an improvement only if it is strictly greater than all earlier ones. The status is ``stop``
    when ``epochs_without_improvement`` first reaches ``patience``, ``running`` before that, and
    ``after_stop`` afterwards. A null patience disables early stopping.
    """
    strategy = history.runs
    with_prior_best = strategy.with_running(
        history.records,
        max_before={"_best": F.col(score)},
        sum_before={"place": F.lit(1)},
    )
    prior_best = F.greatest("_best", F.lit(NO_SCORE))
    flagged = with_prior_best.withColumns(
        {
            "improved": (F.col(score) > prior_best).eqNullSafe(True),
            "best_score": F.greatest(score, prior_best),
        }
    )
    with_streaks = with_epochs_without_improvement(
        flagged.drop("_best"), strategy
    ).withColumn(
        "_due", (F.col("epochs_without_improvement") >= patience).eqNullSafe(True)
    )
    with_stop_counts = strategy.with_running(
        with_streaks, sum_before={"_stops": F.col("_due").cast("int")}
    )
    status = F.expr(
        "CASE WHEN _stops > 0 THEN 'after_stop' WHEN _due THEN 'stop' ELSE 'running' END"
    )
    return with_stop_counts.withColumn("status", status).drop("_due", "_stops")


def run_summaries(lines: DataFrame, settings: DataFrame) -> DataFrame:
    """Summarize each run's epochs, best epoch, early stop and duration, using its own monitored metric and patience."""
    run_cols = ["run_id", "model_name", "monitor_metric", "epochs_requested"]
    run_settings = settings.withColumnRenamed("epochs", "epochs_requested").select(
        *run_cols, "early_stopping_patience"
    )

    def replay(history: History) -> DataFrame:
        return replay_early_stopping(
            history.monitored(run_settings), "score", F.col("early_stopping_patience")
        )

    replayed = analyse_last_attempts(
        lines, ["epoch_time_seconds", *VALIDATION_METRICS], replay
    )
    completed = replayed.filter("status != 'after_stop'")
    return completed.groupBy(*run_cols).agg(
        F.expr("int(count(*)) AS epochs_completed"),
        F.expr("bool_or(status = 'stop') AS stopped_early"),
        F.expr("ifnull(max(epoch) FILTER (WHERE improved), 0) AS best_epoch"),
        F.expr("max(best_score) AS best_validation_score"),
        F.expr("round(sum(ifnull(epoch_time_seconds, 0)), 2) AS total_seconds"),
    )


def compute_learning_curves(lines: DataFrame) -> DataFrame:
    """Compute each record's change in validation loss and macro F1, and its train-validation F1 gap."""

    def add_lagged_metrics(history: History) -> DataFrame:
        return history.runs.with_previous(history.records, "val_loss", "val_f1_macro")

    return analyse_last_attempts(
        lines, ["train_f1_macro", "val_loss", "val_f1_macro"], add_lagged_metrics
    ).selectExpr(
        "run_id",
        "epoch",
        "val_loss",
        "val_f1_macro",
        "val_loss - previous.val_loss AS val_loss_change",
        "val_f1_macro - previous.val_f1_macro AS val_f1_change",
        "train_f1_macro - val_f1_macro AS f1_gap",
    )


def select_best_runs(lines: DataFrame, settings: DataFrame) -> DataFrame:
    """Return the best run and the mean of the runs' best validation macro F1, per architecture and input size."""
    scored = analyse_last_attempts(
        lines, ["val_f1_macro"], lambda history: history.records.dropna()
    )
    best_epochs = scored.groupBy("run_id").agg(
        F.expr("max(val_f1_macro) AS score"),
        F.expr("min_by(epoch, struct(-val_f1_macro, epoch)) AS epoch"),
    )
    runs = best_epochs.join(
        settings.select("run_id", canonical_architecture(), "img_size").dropna(),
        "run_id",
    )
    return runs.groupBy("architecture", "img_size").agg(
        F.expr("count(*) AS num_runs"),
        F.expr("avg(score) AS mean_score"),
        F.expr("min_by(run_id, struct(-score, run_id)) AS best_run_id"),
        F.expr("max(score) AS best_score"),
        F.expr("min_by(epoch, struct(-score, run_id)) AS best_epoch"),
    )


def compute_run_progress(
    history: History, patience: int = DEFAULT_PATIENCE
) -> DataFrame:
    """Return each run's last epoch, its best epoch by validation macro F1, and whether it should stop."""
    ranking_key = F.when(
        F.col("val_f1_macro") > NO_SCORE, F.struct("val_f1_macro", -F.col("record_no"))
    )
    by_run = history.last_attempts().records.groupBy("run_id", "attempts")
    run_stats = by_run.agg(
        F.count("*").alias("records"),
        F.max("record_no").alias("last_record"),
        F.max("epoch").alias("last_epoch"),
        F.max_by(F.struct("epoch", "val_f1_macro", "record_no"), ranking_key).alias(
            "best"
        ),
    )
    progress = run_stats.selectExpr(
        "run_id",
        "attempts",
        "last_epoch",
        "ifnull(best.epoch, 0) AS best_epoch",
        f"ifnull(best.val_f1_macro, {NO_SCORE}D) AS best_score",
        "int(ifnull(last_record - best.record_no, records)) AS epochs_without_improvement",
    )
    return progress.withColumn(
        "should_stop", F.col("epochs_without_improvement") >= patience
    )
