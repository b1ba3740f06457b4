"""Row-by-row reference implementations of the path rules and classification metrics."""

import math
from pathlib import PurePosixPath
from statistics import fmean

import numpy as np

from tests.support.compare import read_table_rows

SPLITS = ("train", "val", "test")
SPLIT_FOLDERS = (*SPLITS, "validation")


def get_file_name(row):
    return PurePosixPath(row["relative_path"]).name


def get_extension(row):
    stem, dot, extension = get_file_name(row).rpartition(".")
    return (dot + extension).lower() if stem and extension else None


def is_image(row):
    return get_extension(row) in (
        ".jpg",
        ".jpeg",
        ".png",
        ".bmp",
        ".tif",
        ".tiff",
        ".webp",
    )


def split_and_class(row):
    parts = row["relative_path"].split("/")
    for part, next_part in zip(parts, [*parts[1:], None]):
        if part.lower() in SPLIT_FOLDERS:
            return {
                "split": part.lower().replace("validation", "val"),
                "class_name": next_part,
            }
    return {"split": None, "class_name": [None, *parts][-2]}


def class_images(data_dir):
    rows = []
    for row in read_table_rows(data_dir, "raw_files"):
        top_folder, separator, _ = row["relative_path"].partition("/")
        if (
            separator
            and is_image(row)
            and top_folder[0] != "."
            and top_folder.lower() not in SPLIT_FOLDERS
        ):
            rows.append(row | {"class_name": top_folder})
    return rows


def samples(data_dir, *splits):
    rows = []
    for row in read_table_rows(data_dir, "split_files"):
        parts = row["relative_path"].split("/")
        if len(parts) > 2 and parts[0] in (splits or SPLITS) and is_image(row):
            rows.append(row | {"split": parts[0], "class_name": parts[1]})
    return rows


def unique_names(rows):
    """Map each path to a file name that is unique within one folder, adding a numeric suffix on collision."""
    names_by_path, used_names = {}, set()
    for row in sorted(rows, key=lambda row: (get_file_name(row), row["relative_path"])):
        name, suffix = get_file_name(row), 0
        stem, _, extension = name.rpartition(".")
        while name in used_names:
            suffix += 1
            name = f"{stem}_{suffix}.{extension}"
        names_by_path[row["relative_path"]] = name
        used_names.add(name)
    return names_by_path


def is_finite_list(values, length=None):
    all_finite = bool(values) and all(
        value is not None and math.isfinite(value) for value in values
    )
    return all_finite and length in (None, len(values))


def softmax(logits):
    exp_logits = np.exp(logits - np.max(logits, axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def metrics(labels, probabilities):
    """Compute all classification metrics except loss, using every positive-negative pair for the AUC."""
    labels, probabilities = np.array(labels), np.array(probabilities)
    predictions = probabilities.argmax(axis=1)
    classes = range(probabilities.shape[1])

    def mean_or_zero(values):
        return float(values.mean()) if values.size else 0.0

    support = [int((labels == k).sum()) for k in classes]
    precision = [mean_or_zero(labels[predictions == k] == k) for k in classes]
    recall = [mean_or_zero(predictions[labels == k] == k) for k in classes]
    f1 = [2 * p * r / (p + r) if p + r else 0.0 for p, r in zip(precision, recall)]
    pairwise_diffs = (
        probabilities[labels == k, k][:, None] - probabilities[labels != k, k]
        for k in classes
    )
    per_class_metrics = {"precision": precision, "recall": recall, "f1": f1}
    return {
        "accuracy": mean_or_zero(labels == predictions),
        "balanced_accuracy": fmean(r for r, n in zip(recall, support) if n),
        **{
            f"{name}_macro": fmean(values) for name, values in per_class_metrics.items()
        },
        **{
            f"{name}_weighted": fmean(values, support)
            for name, values in per_class_metrics.items()
        },
        "auc_macro_ovr": (
            fmean(mean_or_zero(np.sign(diffs) / 2 + 0.5) for diffs in pairwise_diffs)
            if all(support)
            else None
        ),
        "sensitivity_macro": fmean(recall),
        "specificity_macro": fmean(
            mean_or_zero(predictions[labels != k] != k) for k in classes
        ),
        "num_classes": len(classes),
        "num_samples": len(labels),
    }
