"""One-vs-rest area under the ROC curve, for groups of any size.

The AUC is the fraction of (positive, negative) pairs in which the positive has the higher probability for
the class, with ties counting as half. It is null for a class with no positives or no negatives.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pixelvet.imaging.arrays import to_vectors
from pixelvet.operators.groups import Groups
from pixelvet.operators.ordering import with_running
from pixelvet.runtime import parse_arrow_schema, pin

# Maximum estimation error for groups of at least LARGE_GROUP_THRESHOLD rows and for smaller groups, respectively.
TOLERANCE_MANY, TOLERANCE_FEW = 0.005, 0.05
LARGE_GROUP_THRESHOLD = 1_000

_BINS_PER_LOG_ODDS = 64
_CURVES_TYPE = (
    "ARRAY<STRUCT<class_index: INT, positives: BIGINT, negatives: BIGINT, auc: DOUBLE>>"
)
# A null AUC for any class propagates to the sum, and so to the mean.
_MEAN_AUC_EXPR = (
    "aggregate(curves, 0D, (total, curve) -> total + curve.auc) / size(curves)"
)


def class_auc(scored: DataFrame, groups: Groups) -> DataFrame:
    """Compute the exact ``auc`` per group and class, with the counts of ``positives`` and ``negatives``."""
    return _compute_exact_curves(scored, groups).selectExpr(
        *groups.keys, "inline_outer(curves)"
    )


def compute_macro_auc(scored: DataFrame, groups: Groups) -> DataFrame:
    """Compute the mean of ``class_auc`` per group as ``auc_macro_ovr``; null if any class is absent."""
    return _compute_exact_curves(scored, groups).selectExpr(
        *groups.keys, f"{_MEAN_AUC_EXPR} AS auc_macro_ovr"
    )


def estimated_macro_auc(scored: DataFrame, groups: Groups) -> DataFrame:
    """Return ``num_samples`` and an ``auc_estimate`` within tolerance per group, without a global sort.

    Each group is aggregated into histograms. Pairs in the same bin count as half, which also bounds the error.
    In the rare case that scores fall into so few bins that the bound exceeds the tolerance, the exact AUC is used.
    """
    keys = list(groups.keys)
    estimates = pin(_estimate_auc_from_histograms(scored, groups))
    tolerance = F.when(
        F.col("num_samples") >= LARGE_GROUP_THRESHOLD, TOLERANCE_MANY
    ).otherwise(TOLERANCE_FEW)
    fallback_groups = estimates.filter(
        F.isnotnull("auc_estimate") & (F.col("doubt") > tolerance)
    ).select(*keys)
    if not fallback_groups.isEmpty():
        estimates = estimates.join(
            compute_macro_auc(groups.attach(scored, fallback_groups), groups),
            keys,
            "left",
        )
        estimates = estimates.withColumn(
            "auc_estimate", F.coalesce("auc_macro_ovr", "auc_estimate")
        )
    return estimates.select(*keys, "num_samples", "auc_estimate")


def _compute_exact_curves(scored: DataFrame, groups: Groups) -> DataFrame:
    """Return one row per group, with its per-class results in ``curves``."""
    return (
        _rank_across_partitions(scored, groups)
        if groups.are_large
        else _rank_within_partition(scored, groups.keys)
    )


def _iter_class_aucs(
    labels: np.ndarray, scores: np.ndarray
) -> Iterator[tuple[int, int, int, float | None]]:
    for class_index, class_scores in enumerate(scores.reshape(len(labels), -1).T):
        is_positive = labels == class_index
        positives = class_scores[is_positive]
        negatives = np.sort(class_scores[~is_positive])
        twice_u_statistic = (
            negatives.searchsorted(positives, "left")
            + negatives.searchsorted(positives, "right")
        ).sum()
        num_pairs = len(positives) * len(negatives)
        yield class_index, len(positives), len(negatives), (
            twice_u_statistic / (2 * num_pairs) if num_pairs else None
        )


def _rank_within_partition(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute exact AUCs for groups known to be small, ranking each within a single task."""
    curves_type = parse_arrow_schema(f"curves {_CURVES_TYPE}").field("curves").type

    @F.arrow_udf(_CURVES_TYPE)
    def auc_udf(labels: pa.Array, scores: pa.Array) -> pa.Array:
        return pa.array(
            [
                list(curves)
                for curves in map(
                    _iter_class_aucs, to_vectors(labels), to_vectors(scores)
                )
            ],
            curves_type,
        )

    grouped = scored.groupBy(*keys).agg(
        F.expr("collect_list(struct(true_index, probabilities)) AS samples")
    )
    return grouped.select(
        *keys,
        auc_udf("samples.true_index", F.flatten("samples.probabilities")).alias(
            "curves"
        ),
    )


def _rank_across_partitions(scored: DataFrame, groups: Groups) -> DataFrame:
    """Compute exact AUCs for groups of any size with one range-partitioned sort of all their scores.

    Each positive is emitted twice, just before and just after the negatives with the same score, so the
    negatives preceding its two entries sum to twice its contribution to the Mann-Whitney U statistic.
    Ties therefore need no grouping, and hashing the row identity lets the sort split even a run of equal
    scores across partitions. Each partition is aggregated locally, and only the partial sums are combined.
    """
    keys = groups.keys
    class_keys = [*groups.keys, "class_index"]
    exploded = scored.selectExpr(
        *keys,
        f"hash({groups.identity}) AS tie",
        "true_index",
        "posexplode(concat(array(probabilities[true_index]), probabilities)) AS (slot, score)",
    )
    entries = exploded.selectExpr(
        *keys,
        "if(slot = 0, true_index, slot - 1) AS class_index",
        "score",
        "CASE slot WHEN 0 THEN -1 WHEN true_index + 1 THEN 1 ELSE 0 END AS side",
        "tie",
    )
    sort_keys = [*class_keys, "score", "side"]
    sorted_entries = entries.repartitionByRange(*sort_keys, "tie").sortWithinPartitions(
        *sort_keys
    )
    indexed = sorted_entries.selectExpr(
        *class_keys,
        "side != 0 AS is_member",
        "spark_partition_id() AS stretch",
        "monotonically_increasing_id() - shiftleft(bigint(spark_partition_id()), 33) AS place",
    )
    partition_stats = indexed.groupBy(*class_keys, "stretch").agg(
        F.expr("count_if(is_member) AS members"),
        F.expr("count_if(NOT is_member) AS others"),
        F.expr(
            "sum(if(is_member, place, 0)) - count_if(is_member) * min(place) AS entries_ahead"
        ),
    )
    with_wins = partition_stats.selectExpr(
        "*", "entries_ahead - members * (members - 1) / 2 AS wins"
    )
    class_stats = _accumulate_across_ranges(with_wins.repartition(*keys), keys)
    curve_struct = "struct(int(class_index) AS class_index, members DIV 2 AS positives, others AS negatives, auc)"
    return class_stats.groupBy(*keys).agg(
        F.expr(f"sort_array(collect_list({curve_struct})) AS curves")
    )


def _accumulate_across_ranges(
    range_stats: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Combine the statistics of each score range into an AUC per class.

    Adds the pairs formed with negatives (``others``) in all lower ranges to each range's own ``wins``.
    """
    class_keys = [*keys, "class_index"]
    cumulative = with_running(
        range_stats,
        class_keys,
        ["stretch"],
        None,
        sum_before={"others_below": F.col("others")},
    )
    return cumulative.groupBy(*class_keys).agg(
        F.expr("sum(members) AS members"),
        F.expr("sum(others) AS others"),
        F.expr(
            "try_divide(sum(wins + double(members) * others_below), double(sum(members)) * sum(others)) AS auc"
        ),
        *extra_aggs,
    )


def _estimate_auc_from_histograms(scored: DataFrame, groups: Groups) -> DataFrame:
    """Return ``num_samples``, the ``auc_estimate`` and its error bound (``doubt``) per group."""
    keys = groups.keys
    log_odds = (
        "CASE score WHEN 0 THEN -1000 WHEN 1 THEN 1000 ELSE ln(score / (1 - score)) END"
    )
    # An inner explode would make Spark add a filter for empty arrays that recomputes the whole softmax.
    entries = scored.selectExpr(
        *keys, "true_index", "posexplode_outer(probabilities) AS (class_index, score)"
    )
    bins = entries.groupBy(
        *keys,
        "class_index",
        F.expr(f"floor({log_odds} * {_BINS_PER_LOG_ODDS}) AS stretch"),
    ).agg(
        F.expr("count_if(class_index = true_index) AS members"),
        F.expr("count_if(class_index != true_index) AS others"),
        F.expr("min(score) < max(score) AS is_mixed"),
    )
    error_bound = F.expr(
        "try_divide(sum(if(is_mixed, wins, 0)), double(sum(members)) * sum(others)) AS doubt"
    )
    # Even a large group has a bounded number of bins. A small group's bins are already co-located.
    colocated_bins = replace(groups, are_large=False).gather(bins)
    curves = _accumulate_across_ranges(
        colocated_bins.selectExpr("*", "members / 2 * others AS wins"),
        keys,
        error_bound,
    )
    return curves.groupBy(*keys).agg(
        F.expr("sum(members) AS num_samples"),
        F.expr("if(count(auc) = count(*), avg(auc), NULL) AS auc_estimate"),
        F.expr("avg(doubt) AS doubt"),
    )
