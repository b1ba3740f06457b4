"""Classification metrics for any number of groups at once.

``keys`` name the non-null columns that make a group, such as a pass or a checkpoint. Scored rows are
reduced to confusion cells where they lie, and every rate follows from those. A rate with a zero
denominator is 0.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pixelvet.functions.numbers import finite_or_null, is_finite_vector, safe_divide
from pixelvet.functions.scores import argmax, class_name
from pixelvet.operators.auc import compute_macro_auc
from pixelvet.operators.groups import Groups, apply_by_group_size
from pixelvet.operators.outputs import count_samples, has_valid_label, apply_per_pass
from pixelvet.runtime import pin

# The metrics of a pass, in the order in which reports list them.
METRICS = (
    "loss",
    "accuracy",
    "balanced_accuracy",
    "precision_macro",
    "recall_macro",
    "f1_macro",
    "precision_weighted",
    "recall_weighted",
    "f1_weighted",
    "auc_macro_ovr",
    "sensitivity_macro",
    "specificity_macro",
    "num_classes",
    "num_samples",
)
# The metrics by which experiments are compared.
COMPARISON_METRICS = (
    "accuracy",
    "f1_macro",
    "auc_macro_ovr",
    "sensitivity_macro",
    "specificity_macro",
    "loss",
)

_SUM_TOLERANCE = 1e-5
_RATE_EXPRS = (
    "hits / greatest(predicted, 1) AS precision",
    "hits / greatest(support, 1) AS recall",
    "(num_samples - support - predicted + hits) / greatest(num_samples - support, 1) AS specificity",
    "2 * hits / greatest(support + predicted, 1) AS f1_score",
)


def compute_confusion_cells(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The rows ``n``, and their summed loss if they have one, for each truth and prediction that occur."""
    loss = F.col("loss") if "loss" in scored.columns else F.lit(None).cast("double")
    return scored.groupBy(*keys, "true_index", "predicted_index").agg(
        F.count("*").alias("n"), F.sum(loss).alias("loss_sum")
    )


def compute_pass_confusion_cells(
    outputs: DataFrame, num_classes: int, stray_labels: bool = False
) -> DataFrame:
    """The ``confusion_cells`` of every pass, without losses, straight from raw outputs.

    With ``stray_labels`` the rows whose label names no class are counted too.
    """
    is_labelled = (
        F.isnotnull("true_index") if stray_labels else has_valid_label(num_classes)
    )
    rows = outputs.filter(is_labelled & is_finite_vector("logits", num_classes))
    cells = count_samples(
        rows.withColumn("predicted_index", argmax("logits")),
        "true_index",
        "predicted_index",
    )
    return cells.drop("copies").withColumn("loss_sum", F.lit(None).cast("double"))


def _explode_class_indexes(num_classes: int, name: str) -> Column:
    return F.expr(f"explode(sequence(0, {num_classes - 1})) AS {name}")


def _build_confusion_rows(
    cells: DataFrame, keys: Sequence[str], num_classes: int
) -> DataFrame:
    """One row per group and true class, absent ones too, with ``counts`` by predicted class."""
    rows = (
        cells.repartition(*keys)
        .groupBy(*keys, "true_index")
        .agg(
            F.expr(
                "map_from_entries(collect_list(struct(predicted_index, n))) AS counts"
            )
        )
    )
    matrices = rows.groupBy(*keys).agg(
        F.expr("map_from_entries(collect_list(struct(true_index, counts))) AS matrix")
    )
    dense = matrices.select("*", _explode_class_indexes(num_classes, "true_index"))
    return dense.selectExpr(*keys, "true_index", "matrix[true_index] AS counts")


def build_confusion_matrix(
    cells: DataFrame, keys: Sequence[str], num_classes: int
) -> DataFrame:
    """The full matrix of each group in long form, with ``n`` = 0 for pairs that never occur."""
    pairs = _build_confusion_rows(cells, keys, num_classes).select(
        "*", _explode_class_indexes(num_classes, "predicted_index")
    )
    return pairs.selectExpr(
        *keys,
        "true_index",
        "predicted_index",
        "ifnull(counts[predicted_index], 0) AS n",
    )


def build_wide_confusion_matrix(
    cells: DataFrame,
    keys: Sequence[str],
    classes: Sequence[str],
    normalize: bool = False,
    by_name: bool = False,
) -> DataFrame:
    """One row per true class with a ``pred_`` column per predicted class, named by index or ``by_name``.

    With ``normalize`` the counts become shares of the row, all 0 for a class without rows.
    """
    counts = [f"ifnull(counts[{index}], 0)" for index in range(len(classes))]
    rows = _build_confusion_rows(cells, keys, len(classes)).select(
        "*",
        F.concat(F.lit("true_"), class_name("true_index", classes)).alias("row_label"),
        F.expr(
            "ifnull(aggregate(map_values(counts), 0L, (total, n) -> total + n), 0) AS support"
        ),
    )
    columns = (
        F.expr(f"{count} / greatest(support, 1)" if normalize else count).alias(
            f"pred_{name if by_name else index}"
        )
        for index, (name, count) in enumerate(zip(classes, counts))
    )
    return rows.select(*keys, "true_index", "row_label", "support", *columns)


def _aggregate_by_label(cells: DataFrame, keys: Sequence[str]) -> DataFrame:
    """For each label that occurs as truth or prediction: its true rows, predictions, hits and loss."""
    as_truth = "true_index, n, 0L, if(true_index = predicted_index, n, 0), loss_sum"
    as_prediction = "predicted_index, 0L, n, 0L, NULL"
    figures = ("support", "predicted", "hits", "loss_sum")
    sides = cells.selectExpr(
        *keys,
        f"stack(2, {as_truth}, {as_prediction}) AS (class_index, {', '.join(figures)})",
    )
    return sides.groupBy(*keys, "class_index").agg(
        *(F.expr(f"sum({name}) AS {name}") for name in figures)
    )


def compute_class_rates(
    cells: DataFrame, keys: Sequence[str], num_classes: int
) -> DataFrame:
    """Precision, recall, specificity and F1 of each class against the rest, absent classes included."""
    groups = (
        _aggregate_by_label(cells.repartition(*keys), keys)
        .groupBy(*keys)
        .agg(
            F.expr("sum(support) AS num_samples"),
            F.expr("sum(loss_sum) / sum(support) AS loss"),
            F.expr(
                "map_from_entries(collect_list(struct(class_index, struct(support, predicted, hits)))) AS tallies"
            ),
        )
    )
    dense = groups.select(
        "*", _explode_class_indexes(num_classes, "class_index")
    ).selectExpr(
        *keys,
        "class_index",
        "num_samples",
        "loss",
        *(
            f"ifnull(tallies[class_index].{name}, 0) AS {name}"
            for name in ("support", "predicted", "hits")
        ),
    )
    return dense.selectExpr("*", *_RATE_EXPRS)


def per_class_report(
    cells: DataFrame, keys: Sequence[str], classes: Sequence[str]
) -> DataFrame:
    """``class_rates`` as a report with class names; sensitivity is recall under its clinical name."""
    return compute_class_rates(cells, keys, len(classes)).select(
        *keys,
        "class_index",
        class_name("class_index", classes).alias("class_name"),
        "precision",
        "recall",
        F.col("recall").alias("sensitivity"),
        "specificity",
        "f1_score",
        "support",
    )


def compute_confusion_metrics(
    cells: DataFrame, keys: Sequence[str], num_classes: int | str
) -> DataFrame:
    """All of ``METRICS`` but the AUC; ``num_classes`` is a number, or one of the keys that holds it.

    Macro averages run over all classes, while balanced accuracy counts only those present in the truth.
    A class that never occurs has a specificity of 1 and other rates of 0, and needs no row.
    """
    metrics = (
        "sum(loss_sum) / sum(support) AS loss",
        "sum(hits) / sum(support) AS accuracy",
        "avg(recall) FILTER (WHERE support > 0) AS balanced_accuracy",
        f"sum(precision) / {num_classes} AS precision_macro",
        f"sum(recall) / {num_classes} AS recall_macro",
        f"sum(f1_score) / {num_classes} AS f1_macro",
        "sum(precision * support) / sum(support) AS precision_weighted",
        "sum(hits) / sum(support) AS recall_weighted",
        "sum(f1_score * support) / sum(support) AS f1_weighted",
        f"sum(recall) / {num_classes} AS sensitivity_macro",
        f"(sum(specificity) + ({num_classes} - count(*))) / {num_classes} AS specificity_macro",
        f"try_cast({num_classes} AS INT) AS num_classes",
        "sum(support) AS num_samples",
    )
    # In the order of their classes the rates add up to the same last bit in every run.
    group = Window.partitionBy(*keys).orderBy("class_index")
    size = F.sum("support").over(
        group.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    tallies = _aggregate_by_label(cells.repartition(*keys), keys).withColumn(
        "num_samples", size
    )
    return (
        tallies.selectExpr("*", *_RATE_EXPRS).groupBy(*keys).agg(*map(F.expr, metrics))
    )


def group_metrics(scored: DataFrame, groups: Groups, num_classes: int) -> DataFrame:
    """All of ``METRICS`` for groups of one size class."""
    keys = list(groups.keys)
    counted = compute_confusion_metrics(
        compute_confusion_cells(scored, keys), keys, num_classes
    )
    # Both sides hold the same groups. An inner join would push a null filter into only one of them,
    # and they could then no longer share the scan and the shuffle behind ``scored``.
    return counted.join(compute_macro_auc(scored, groups), keys, "full").select(
        *keys, *METRICS
    )


def compute_all_metrics(
    scored: DataFrame, keys: Sequence[str], num_classes: int, identity: str
) -> DataFrame:
    """All of ``METRICS`` per group; ``identity`` is a column that tells a group's rows apart."""

    def measure(rows: DataFrame, groups: Groups) -> DataFrame:
        return group_metrics(groups.gather(rows), groups, num_classes)

    return apply_by_group_size(scored, keys, identity, measure, width=num_classes)


def compute_pass_metrics(outputs: DataFrame, num_classes: int) -> DataFrame:
    """All of ``METRICS`` for every pass, straight from raw outputs."""
    return apply_per_pass(
        outputs, num_classes, partial(group_metrics, num_classes=num_classes)
    )


def compute_prediction_metrics(
    predictions: DataFrame,
    keys: Sequence[str],
    identity: str,
    num_classes: int | None = None,
    binary_auc: bool = True,
) -> DataFrame:
    """``METRICS`` but the loss, from non-null ``true_index`` and ``predicted_index`` and any ``probabilities``.

    Rows of a group with one ``identity`` are copies. Each group is judged alone, by default over as many
    classes as its highest label or its equally long probability lists call for. Its AUC is null unless
    every class occurs and every row has one probability per class, summing to 1. Without ``binary_auc``
    it is also null for two classes.
    """
    total = "aggregate(probabilities, 0D, (total, share) -> total + share)"
    described = predictions.selectExpr(
        *keys,
        identity,
        "true_index",
        "predicted_index",
        "ifnull(array_size(probabilities), 0) AS width",
        f"(abs({total} - 1) <= {_SUM_TOLERANCE}) IS TRUE AS is_distribution",
    )
    cells = compute_confusion_cells(
        described.distinct(), [*keys, "width", "is_distribution"]
    )
    group = f"OVER (PARTITION BY {', '.join(keys)})"
    profiled = cells.selectExpr(
        "*",
        f"if(min(width) {group} = max(width) {group}, width, 0) AS common_width",
        f"max(greatest(true_index, predicted_index)) {group} + 1L AS labels_needed",
        f"min(is_distribution) {group} AS are_distributions",
    )
    sized = pin(
        profiled.selectExpr(
            "*", f"{num_classes or 'greatest(common_width, labels_needed)'} AS classes"
        )
    )
    rankable = sized.filter(
        f"are_distributions AND common_width = classes AND classes >= {2 if binary_auc else 3}"
    )

    def rank(rows: DataFrame, groups: Groups) -> DataFrame:
        return compute_macro_auc(
            groups.distinct(groups.attach(rows, rankable.select(*keys).distinct())),
            groups,
        )

    scored = predictions.select(
        *keys, identity, "true_index", F.col("probabilities").cast("array<double>")
    )
    ranked = apply_by_group_size(
        scored,
        keys,
        identity,
        rank,
        width=rankable.agg(F.max("classes")).first()[0] or 1,
    )
    counted = compute_confusion_metrics(sized, [*keys, "classes"], "classes")
    return counted.join(ranked, list(keys), "left").select(*keys, *METRICS).drop("loss")


def validate_and_evaluate_predictions(
    predictions: DataFrame,
    keys: Sequence[str],
    identity: str,
    num_classes: int | None = None,
) -> DataFrame:
    """``prediction_metrics`` for an unchecked table, which may lack ``probabilities``; without keys it is one group.

    Fails on an empty table, on null keys, and on labels that are null or name no class.
    """
    if "probabilities" not in predictions.columns:
        predictions = predictions.withColumn(
            "probabilities", F.lit(None).cast("array<double>")
        )
    found = predictions.selectExpr(
        "count(*) AS num_rows",
        f"count({', '.join([*keys, 'true_index', 'predicted_index'])}) AS num_complete",
        "min(least(true_index, predicted_index)) AS lowest",
        "max(greatest(true_index, predicted_index)) AS highest",
    ).first()
    if not found.num_rows or found.num_complete < found.num_rows:
        raise ValueError(
            "There must be at least one row, and every row needs its keys, a true and a predicted label."
        )
    if found.lowest < 0 or (num_classes and found.highest >= num_classes):
        raise ValueError(
            "Some labels name no class; stray_label_metrics allows for that."
        )
    if keys:
        return compute_prediction_metrics(predictions, keys, identity, num_classes)
    # False in every row. A literal would be folded away, and the joins on it would lose their key.
    whole = predictions.withColumn("_whole", F.col("true_index") < 0)
    return compute_prediction_metrics(whole, ["_whole"], identity, num_classes).drop(
        "_whole"
    )


def unpivot_metrics(metrics: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Every column but the keys as a ``metric`` and ``value`` row; an undefined value keeps its row as null."""
    names = [name for name in metrics.columns if name not in keys]
    numbers = metrics.selectExpr(
        *keys, *(f"double({name}) AS {name}" for name in names)
    )
    return numbers.unpivot(list(keys), names, "metric", "value").withColumn(
        "value", finite_or_null(F.col("value"))
    )


def compute_metrics_with_unknown_labels(
    cells: DataFrame, keys: Sequence[str], num_classes: int
) -> DataFrame:
    """Metrics for rows whose true label may lie outside the model's classes.

    Such rows count as wrong in accuracy, balanced accuracy and precision, but have no place in the
    confusion matrix and so leave specificity alone. There may be any number of distinct stray labels.
    """
    is_known = F.col("true_index").between(0, num_classes - 1)
    overall = (
        _aggregate_by_label(cells, keys)
        .groupBy(*keys)
        .agg(
            F.expr("sum(support) AS num_samples"),
            F.expr(
                f"sum(if(class_index BETWEEN 0 AND {num_classes - 1}, 0, support)) AS out_of_range"
            ),
            F.expr("sum(hits) / sum(support) AS accuracy"),
            F.expr("avg(try_divide(hits, support)) AS balanced_accuracy"),
            (F.sum(safe_divide("hits", "predicted")) / num_classes).alias(
                "precision_macro"
            ),
            F.expr(
                f"greatest(max(class_index) + 1L, {num_classes}) AS inferred_num_classes"
            ),
        )
    )
    known = compute_confusion_metrics(cells.filter(is_known), keys, num_classes).select(
        *keys, "specificity_macro"
    )
    joined = overall.join(known, list(keys), "full").fillna(0.0, "specificity_macro")
    return joined.select(
        *overall.columns[:-1], "specificity_macro", "inferred_num_classes"
    )


def find_most_confused_pairs(
    cells: DataFrame, keys: Sequence[str], limit: int
) -> DataFrame:
    """Each group's ``limit`` most frequent mistakes, with their share of the true class's rows."""
    support = F.sum("n").over(Window.partitionBy(*keys, "true_index"))
    shares = cells.repartition(*keys).withColumn("share_of_true", F.col("n") / support)
    order = Window.partitionBy(*keys).orderBy(
        F.desc("n"), "true_index", "predicted_index"
    )
    mistakes = shares.filter("true_index != predicted_index").withColumn(
        "pair_rank", F.row_number().over(order)
    )
    return mistakes.filter(F.col("pair_rank") <= limit)
