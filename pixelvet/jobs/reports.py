"""Build reports from the stored outputs, logs and configs of multiple runs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixelvet.operators import comparison, history, metrics
from pixelvet.operators.outputs import (
    PASS,
    SAMPLE,
    build_prediction_table,
    rejection_reason,
    score_outputs,
    validation_counts,
    with_probability_columns,
)
from pixelvet.runtime import pin, spread
from pixelvet.sources import configs, logs
from pixelvet.sources.releases import publish
from pixelvet.sources.reports import (
    read_csv,
    read_json,
    write_csv,
    write_json,
    write_quarantine,
)


def validate_outputs(outputs_df: DataFrame, num_classes: int, output: str) -> DataFrame:
    """Quarantine invalid model outputs with a rejection reason, and return the validation counts per pass."""
    rejected_df = outputs_df.withColumn("reason", rejection_reason(num_classes)).filter(
        "reason IS NOT NULL"
    )
    with publish(outputs_df.sparkSession, output) as release:
        write_quarantine(rejected_df.dropDuplicates(list(SAMPLE)), release)
    return validation_counts(outputs_df, num_classes)


def export_predictions(
    outputs_df: DataFrame, classes: Sequence[str], output: str
) -> DataFrame:
    """Publish ``predictions`` as CSV with one probability column per class, and return the table."""
    scored_df = score_outputs(
        outputs_df.select(*SAMPLE, "true_index", "logits"), len(classes), reused=True
    )
    predictions_df = build_prediction_table(scored_df, SAMPLE, classes)
    with publish(outputs_df.sparkSession, output) as release:
        write_csv(
            with_probability_columns(predictions_df, classes), f"{release}/predictions"
        )
    return predictions_df


def export_metrics(outputs_df: DataFrame, num_classes: int, output: str) -> DataFrame:
    """Publish every pass's metrics as nested JSON and as a metric/value CSV partitioned by split.

    Both are read back and must match before they replace the previous export. Returns the CSV rows.
    """
    spark = outputs_df.sparkSession
    metrics_df = pin(metrics.compute_pass_metrics(outputs_df, num_classes))
    records_df = metrics_df.select(*PASS, F.struct(*metrics.METRICS).alias("metrics"))
    unpivoted_df = metrics.unpivot_metrics(metrics_df, PASS)
    with publish(spark, output) as release:
        write_json(records_df, f"{release}/metrics_json")
        write_csv(unpivoted_df, f"{release}/metrics_csv", partition_by=["split"])
        # Empty partition values are read back as null. The split is never null, so restore the empty string.
        csv_df = (
            read_csv(spark, f"{release}/metrics_csv", unpivoted_df.schema)
            .select(*unpivoted_df.columns)
            .fillna("", "split")
        )
        json_df = read_json(spark, f"{release}/metrics_json", records_df.schema).select(
            *PASS, "metrics.*"
        )
        combined_df = csv_df.union(metrics.unpivot_metrics(json_df, PASS))
        if (
            not combined_df.groupBy(*unpivoted_df.columns)
            .count()
            .filter("count != 2")
            .isEmpty()
        ):
            raise RuntimeError(
                "The exported JSON and CSV do not hold the same figures."
            )
    return csv_df


def evaluate_stored_predictions(predictions: DataFrame, output: str) -> DataFrame:
    """Quarantine exported predictions missing a label or predicted class, and return each evaluation's metrics.

    Only multiclass AUC is computed, so AUC is null for binary classification and wherever it is undefined.
    """
    reason = F.when(F.isnull("true_index"), "missing_label").when(
        F.isnull("predicted_index"), "missing_prediction"
    )
    with publish(predictions.sparkSession, output) as release:
        write_quarantine(
            predictions.withColumn("reason", reason)
            .filter("reason IS NOT NULL")
            .distinct(),
            release,
        )
    valid_df = predictions.dropna(subset=["true_index", "predicted_index"])
    return metrics.compute_prediction_metrics(
        valid_df, ["evaluation_id"], "sample_index", binary_auc=False
    )


def compare_experiments(
    outputs_df: DataFrame, run_configs: DataFrame, num_classes: int, output: str
) -> DataFrame:
    """Publish the ``comparison`` of all runs as CSV, best run first, and return it."""
    ranked_df = comparison.rank_runs(
        outputs_df,
        configs.select_valid_settings(configs.parse_configs(run_configs)),
        num_classes,
    )
    with publish(outputs_df.sparkSession, output) as release:
        write_csv(ranked_df.orderBy("run_rank"), f"{release}/comparison")
    return ranked_df


def resolve_configs(run_configs: DataFrame, output: str) -> DataFrame:
    """Quarantine configs that fail to load, and return the effective settings of the valid ones."""
    parsed_df = pin(configs.parse_configs(run_configs))
    with publish(run_configs.sparkSession, output) as release:
        write_quarantine(
            parsed_df.filter("problem IS NOT NULL").select(
                "run_id", "problem", "reason"
            ),
            release,
        )
    return configs.select_valid_settings(parsed_df)


def ingest_logs(lines: DataFrame, output: str) -> DataFrame:
    """Quarantine malformed lines, publish each run's last attempt as ``history``, and return all parsed records."""
    parsed_df = logs.parse_lines(spread(lines.select(*logs.LINE_KEYS, "line_text")))
    parsed_df = pin(
        parsed_df.withColumn("line_text", F.when(F.isnull("epoch"), F.col("line_text")))
    )
    records_df = history.analyse_parsed(
        parsed_df, lambda analysis: analysis.records
    ).selectExpr(
        *logs.LINE_KEYS,
        "attempt",
        "attempt = attempts AS is_last_attempt",
        "epoch",
        *logs.METRIC_COLUMNS,
    )
    with publish(lines.sparkSession, output) as release:
        write_quarantine(logs.rejected_lines(parsed_df).distinct(), release)
        last_attempts_df = records_df.filter("is_last_attempt").select(
            "run_id", "epoch", *logs.METRIC_COLUMNS
        )
        write_csv(
            last_attempts_df.sortWithinPartitions("run_id", "epoch"),
            f"{release}/history",
        )
    return records_df


def summarize_runs(lines: DataFrame, run_configs: DataFrame, output: str) -> DataFrame:
    """Publish one JSON record per run under ``summaries``, and return the records."""
    summaries_df = pin(
        history.run_summaries(
            lines, configs.select_valid_settings(configs.parse_configs(run_configs))
        )
    )
    with publish(lines.sparkSession, output) as release:
        write_json(summaries_df, f"{release}/summaries")
    return summaries_df
