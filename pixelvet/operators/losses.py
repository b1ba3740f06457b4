"""Loss metrics that depend on how samples are batched."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pixelvet.operators.groups import Groups
from pixelvet.operators.layout import DEFAULT_BATCH_SIZE, batch_index


def _true_class_weight(class_weights: Sequence[float]) -> Column:
    return F.get(F.lit([float(weight) for weight in class_weights]), "true_index")


def compute_weighted_losses(
    scored: DataFrame,
    group_keys: Sequence[str],
    class_weights: Sequence[float],
    batch_size: int | str = DEFAULT_BATCH_SIZE,
) -> DataFrame:
    """Compute the unweighted mean loss, the class-weighted mean, and the class-weighted loss reported in training.

    Training normalizes the weights within each batch, then averages the batches weighted by row count, so
    ``batch_weighted_loss`` depends on batch composition. ``batch_size`` may be a column name.
    """
    weighted = scored.withColumn("weight", _true_class_weight(class_weights))
    batch_totals = weighted.groupBy(
        *group_keys, batch_index("sample_index", batch_size)
    ).agg(
        F.expr("count(*) AS n"),
        F.expr("sum(loss) AS loss"),
        F.expr("sum(weight) AS weight"),
        F.expr("sum(weight * loss) AS weighted"),
    )
    return batch_totals.groupBy(*group_keys).agg(
        F.expr("count(*) AS num_batches"),
        F.expr("sum(loss) / sum(n) AS mean_loss"),
        F.expr("sum(weighted) / sum(weight) AS weighted_loss"),
        F.expr("sum(weighted / weight * n) / sum(n) AS batch_weighted_loss"),
    )


def with_loss_factor(
    samples: DataFrame,
    group_keys: Sequence[str],
    class_weights: Sequence[float],
    batch_size: int,
) -> DataFrame:
    """Add the ``loss_factor`` under which the samples' mean loss is their ``batch_weighted_loss``, for any model."""
    weight = _true_class_weight(class_weights)
    batch_window = Window.partitionBy(*group_keys, "batch_index")
    batched = samples.select("*", batch_index("sample_index", batch_size))
    return batched.withColumn("loss_factor", weight / F.avg(weight).over(batch_window))


def running_metrics(
    scored: DataFrame, groups: Groups, batch_size: int = DEFAULT_BATCH_SIZE
) -> DataFrame:
    """Compute each group's cumulative mean loss and accuracy after each non-empty batch."""
    batch_totals = scored.groupBy(
        *groups.keys, batch_index("sample_index", batch_size)
    ).agg(
        F.expr("count(*) AS n"),
        F.expr("sum(loss) AS loss"),
        F.expr("count_if(is_correct) AS hits"),
    )
    prefix_sum_cols = {f"earlier_{name}": F.col(name) for name in ("n", "loss", "hits")}
    running_totals = replace(groups, identity="batch_index").with_running(
        batch_totals, sum_before=prefix_sum_cols
    )
    return running_totals.selectExpr(
        *groups.keys,
        "batch_index",
        "n AS batch_size",
        "earlier_n + n AS samples_seen",
        "(earlier_loss + loss) / (earlier_n + n) AS running_loss",
        "(earlier_hits + hits) / (earlier_n + n) AS running_accuracy",
    )
