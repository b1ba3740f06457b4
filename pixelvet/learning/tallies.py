"""Metrics computed from fixed-size aggregates, so that monitoring training steps requires no shuffle."""

from __future__ import annotations

import numpy as np

from pixelvet.learning.linear import log_softmax
from pixelvet.learning.shards import Sums
from pixelvet.operators.metrics import METRICS

# Bin edges of the AUC histogram, as log-probabilities. In log-odds, the bins are narrowest around p = 0.5 and
# widen towards the tails, extending past the point where a double rounds the probability to 0 or 1.
_BIN_EDGES = -np.logaddexp(0, -4 * np.sinh(np.linspace(-6, 3, 1023)))


def compute_metric_sums(
    logits: np.ndarray,
    labels: np.ndarray,
    class_weights: np.ndarray,
    copies: np.ndarray | int = 1,
) -> Sums:
    """Compute the confusion matrix, weighted loss and score histograms, all additive across batches and shards."""
    classes = np.arange(len(class_weights))
    log_probs = log_softmax(logits)
    sample_weights = class_weights[labels] * copies
    confusion = np.zeros((len(classes), len(classes)), np.int64)
    np.add.at(confusion, (labels, logits.argmax(axis=1)), copies)
    histograms = np.zeros((2, len(classes), len(_BIN_EDGES) + 1), np.int64)
    is_positive = (labels[:, None] == classes).astype(int)
    np.add.at(
        histograms,
        (is_positive, classes, np.searchsorted(_BIN_EDGES, log_probs)),
        np.reshape(copies, (-1, 1)),
    )
    loss = -sample_weights @ log_probs[np.arange(len(labels)), labels]
    return {
        "confusion": confusion,
        "bins": histograms,
        "loss": loss,
        "weight": sample_weights.sum(),
    }


def metric_sums_bytes(num_classes: int) -> int:
    """Return the approximate size in bytes of one ``compute_metric_sums`` result."""
    return 8 * num_classes * (num_classes + 2 * (len(_BIN_EDGES) + 1))


def metrics_from_sums(sums: Sums) -> dict[str, float | int | None]:
    """Compute all ``METRICS`` from merged sums. AUC treats pairs in the same bin as ties; other metrics are exact."""
    negatives, positives = sums["bins"].astype(float)
    concordant_pairs = (positives * (negatives.cumsum(axis=1) - negatives / 2)).sum(
        axis=1
    )
    total_pairs = positives.sum(axis=1) * negatives.sum(axis=1)
    return metrics_from_confusion(
        sums["confusion"],
        sums["loss"] / sums["weight"],
        (concordant_pairs / total_pairs).mean() if total_pairs.all() else None,
    )


def metrics_from_confusion(
    confusion: np.ndarray, loss: float, auc: float | None
) -> dict[str, float | int | None]:
    """Compute all ``METRICS`` from a confusion matrix, plus ``loss`` and ``auc``, which cannot be derived from it."""
    true_positives = confusion.diagonal()
    support = confusion.sum(axis=1)
    predicted = confusion.sum(axis=0)
    total = confusion.sum()
    class_metrics = {
        "precision": true_positives / predicted.clip(1),
        "recall": true_positives / support.clip(1),
        "f1": 2 * true_positives / (support + predicted).clip(1),
    }
    metrics = {
        "loss": np.float64(loss),
        "accuracy": true_positives.sum() / total,
        "balanced_accuracy": class_metrics["recall"][support > 0].mean(),
        **{f"{name}_macro": values.mean() for name, values in class_metrics.items()},
        **{
            f"{name}_weighted": values @ support / total
            for name, values in class_metrics.items()
        },
        "auc_macro_ovr": np.float64(auc),
        "sensitivity_macro": class_metrics["recall"].mean(),
        "specificity_macro": (
            (total - support - predicted + true_positives) / (total - support).clip(1)
        ).mean(),
        "num_classes": np.int64(len(confusion)),
        "num_samples": total,
    }
    return {
        name: metrics[name].item() if np.isfinite(metrics[name]) else None
        for name in METRICS
    }
