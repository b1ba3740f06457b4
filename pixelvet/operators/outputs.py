"""Validate, deduplicate and score a model's raw per-image outputs."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pixelvet.functions import scores
from pixelvet.functions.numbers import all_finite, is_finite_vector
from pixelvet.operators.groups import Groups, GroupTransform, apply_by_group_size
from pixelvet.runtime import pin

# A pass is one epoch of one run over one split; sample_index identifies a sample within it.
PASS = ("run_id", "epoch", "split")
SAMPLE = (*PASS, "sample_index")
REJECTION_REASONS = (
    "missing_label",
    "label_out_of_range",
    "missing_logits",
    "wrong_width",
    "not_finite",
)

_TERMS_PER_SUM = 32


def has_valid_label(num_classes: int) -> Column:
    """Return whether ``true_index`` is a valid class index."""
    return F.col("true_index").between(0, num_classes - 1)


def rejection_reason(num_classes: int) -> Column:
    """Return the first of ``REJECTION_REASONS`` that applies to a row, or null if the row is valid."""
    return F.get(F.lit(list(REJECTION_REASONS)), _rejection_index(num_classes))


def _rejection_index(num_classes: int) -> Column:
    return (
        F.when(F.isnull("true_index"), 0)
        .when(~has_valid_label(num_classes), 1)
        .when(F.isnull("logits"), 2)
        .when(F.array_size("logits") != num_classes, 3)
        .when(~all_finite("logits"), 4)
    )


def filter_valid_outputs(outputs: DataFrame, num_classes: int) -> DataFrame:
    """Keep rows with a valid label and a finite logit for every class, without deduplicating."""
    return outputs.filter(
        has_valid_label(num_classes) & is_finite_vector("logits", num_classes)
    )


def count_samples(outputs: DataFrame, *group_cols: str) -> DataFrame:
    """Count distinct samples (``n``) and rows including duplicates (``copies``) per pass and ``group_cols``.

    Each sample sets one bit in a 64-bit bitmap, which removes duplicates and shuffles adjacent samples
    as a single row. Each key holds just one bitmap, regardless of the size of the pass.
    """
    bitmaps = outputs.groupBy(*PASS, *group_cols, F.shiftright("sample_index", 6)).agg(
        F.expr("bit_or(shiftleft(1L, int(sample_index & 63))) AS seen"),
        F.expr("count(*) AS copies"),
    )
    return bitmaps.groupBy(*PASS, *group_cols).agg(
        F.expr("sum(bit_count(seen)) AS n"), F.expr("sum(copies) AS copies")
    )


def validation_counts(outputs: DataFrame, num_classes: int) -> DataFrame:
    """Count duplicates, distinct rows by rejection reason, and classes among the valid rows for each pass."""
    validated = outputs.withColumn("rejection", _rejection_index(num_classes))
    labelled = validated.withColumn(
        "label", F.when(F.isnull("rejection"), F.col("true_index"))
    )
    sample_counts = count_samples(labelled, "rejection", "label")
    return sample_counts.groupBy(*PASS).agg(
        F.expr("sum(copies) AS rows_received"),
        F.expr("sum(copies - n) AS repeated_rows"),
        *(
            F.expr(f"sum(if(rejection = {index}, n, 0)) AS {name}")
            for index, name in enumerate(REJECTION_REASONS)
        ),
        F.expr("sum(if(rejection IS NULL, n, 0)) AS usable_rows"),
        F.expr("int(count(label)) AS classes_present"),
        F.expr(f"count(label) = {num_classes} AS auc_defined"),
    )


def deduplicate_outputs(outputs: DataFrame, num_classes: int) -> DataFrame:
    """Deduplicate outputs by sample, keeping only rows with a finite logit for every class.

    Logits are shuffled as scalar columns to allow a hash aggregate. An array column would force a
    sort on both sides of the shuffle.
    """
    other_cols = [name for name in outputs.columns if name != "logits"]
    logit_cols = [f"_logit_{index}" for index in range(num_classes)]
    unpacked = outputs.filter(is_finite_vector("logits", num_classes)).selectExpr(
        *other_cols,
        *(f"logits[{index}] AS {name}" for index, name in enumerate(logit_cols)),
    )
    # Duplicates are identical, so max() returns their shared value.
    aggs = (
        F.expr(f"max({name}) AS {name}")
        for name in unpacked.columns
        if name not in SAMPLE
    )
    return (
        unpacked.groupBy(*SAMPLE)
        .agg(*aggs)
        .selectExpr(*other_cols, f"array({', '.join(logit_cols)}) AS logits")
    )


def with_predictions(df: DataFrame, num_classes: int) -> DataFrame:
    """Add ``predicted_index``, ``confidence`` and softmax ``probabilities`` to rows with finite ``logits``.

    If ``true_index`` is present, also add ``is_correct`` and the cross-entropy ``loss``, which stays finite
    even for very large logits. The softmax is unrolled per class to stay within whole-stage codegen.
    """
    exp_cols = [f"_power_{index}" for index in range(num_classes)]
    exp_sum = " + ".join(
        f"({' + '.join(terms)})" for terms in batched(exp_cols, _TERMS_PER_SUM)
    )
    softmax_terms = (
        df.select(
            "*",
            scores.argmax("logits").alias("predicted_index"),
            F.expr("double(array_max(logits)) AS _top"),
        )
        .selectExpr(
            "*",
            *(
                f"exp(logits[{index}] - _top) AS {exp_col}"
                for index, exp_col in enumerate(exp_cols)
            ),
        )
        .selectExpr("*", f"{exp_sum} AS _total")
    )
    exprs = [
        "predicted_index",
        "1 / _total AS confidence",
        f"array({', '.join(f'{exp_col} / _total' for exp_col in exp_cols)}) AS probabilities",
    ]
    if "true_index" in df.columns:
        exprs += [
            "predicted_index = true_index AS is_correct",
            "_top - get(logits, true_index) + ln(_total) AS loss",
        ]
    return softmax_terms.selectExpr(*df.columns, *exprs)


def score_outputs(
    outputs: DataFrame, num_classes: int, reused: bool = False
) -> DataFrame:
    """Return the valid, deduplicated rows with their predictions, probabilities and losses.

    Set ``reused`` when several actions read the result, so the rows are scanned and shuffled only once.
    They are pinned before scoring because logits take far less space than probabilities.
    """
    deduplicated = deduplicate_outputs(
        outputs.filter(has_valid_label(num_classes)), num_classes
    )
    return with_predictions(pin(deduplicated) if reused else deduplicated, num_classes)


def apply_per_pass(
    outputs: DataFrame, num_classes: int, transform: GroupTransform
) -> DataFrame:
    """Run ``score_outputs`` and then ``transform`` on each pass. For small passes, all steps share one shuffle."""

    def score_and_transform(df: DataFrame, strategy: Groups) -> DataFrame:
        return transform(score_outputs(strategy.deal(df), num_classes), strategy)

    return apply_by_group_size(
        outputs, PASS, "sample_index", score_and_transform, width=num_classes
    )


def with_labels(df: DataFrame, classes: Sequence[str]) -> DataFrame:
    """Add ``true_label`` and ``predicted_label`` by mapping the class indexes to names."""
    return df.withColumns(
        {
            f"{prefix}_label": scores.class_name(f"{prefix}_index", classes)
            for prefix in ("true", "predicted")
        }
    )


def build_prediction_table(
    scored: DataFrame, id_cols: Sequence[str], classes: Sequence[str]
) -> DataFrame:
    """Return each sample's true and predicted class (index and name), correctness, confidence and probabilities."""
    return with_labels(scored, classes).select(
        *id_cols,
        "true_index",
        "true_label",
        "predicted_index",
        "predicted_label",
        "is_correct",
        "confidence",
        "probabilities",
    )


def with_probability_columns(df: DataFrame, classes: Sequence[str | None]) -> DataFrame:
    """Replace the ``probabilities`` array with one column per class, since CSV does not support arrays."""
    return df.select("*", *scores.probability_columns(classes)).drop("probabilities")


def flatten_top_predictions(
    scored: DataFrame, id_cols: Sequence[str], classes: Sequence[str], k: int
) -> DataFrame:
    """Return each sample's top ``k`` classes by logit as ``top1_class``, ``top1_probability`` and so on."""
    columns = []
    for rank in range(1, min(k, len(classes)) + 1):
        index = F.get("leading", rank - 1)
        columns.append(scores.class_name(index, classes).alias(f"top{rank}_class"))
        columns.append(F.get("probabilities", index).alias(f"top{rank}_probability"))
    return scored.withColumn("leading", scores.top_k_indices("logits", k)).select(
        *id_cols, *columns
    )


def top_predictions(class_names: Column, k: int) -> Column:
    """Return the top ``k`` classes by ``probabilities``, ranked from 1, breaking ties by lower class index."""
    if k < 1:
        raise ValueError(f"At least one class must be listed, got {k}.")
    return F.transform(
        scores.top_k_indices("probabilities", k),
        lambda class_index, position: F.struct(
            (position + 1).alias("rank"),
            class_index.alias("class_index"),
            F.get(class_names, class_index).alias("class_name"),
            F.get("probabilities", class_index).alias("probability"),
        ),
    )
