"""Split labelled files into train, val and test sets.

An exact split has two stages: the first selects train, and the second divides the remainder into test and val.
Assignment is based on a seeded hash of the path, so it is deterministic regardless of row order.
"""

from __future__ import annotations

import math
import warnings
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pixelvet.functions.randomness import DEFAULT_SEED, random_bits, bits_to_uniform
from pixelvet.operators.joins import broadcast_if_small
from pixelvet.operators.ordering import with_random_position
from pixelvet.runtime import pin

# Minimum number of files per class required to stratify the first and second split stages.
MIN_FILES_FIRST_SPLIT = 3
MIN_FILES_SECOND_SPLIT = 2
_RATIO_TOLERANCE = 1e-6


class UnstratifiedSplitWarning(UserWarning):
    """A split stage could not be stratified because the classes are too few or too small."""


@dataclass(frozen=True)
class Ratios:
    """Train, val and test ratios. Each must be strictly between 0 and 1, and they must sum to 1."""

    train: float = 0.70
    val: float = 0.15
    test: float = 0.15

    def __post_init__(self) -> None:
        ratios = (self.train, self.val, self.test)
        if not all(0 < ratio < 1 for ratio in ratios):
            raise ValueError(
                f"Each ratio must lie strictly between 0 and 1, got {ratios}."
            )
        if abs(sum(ratios) - 1) > _RATIO_TOLERANCE:
            raise ValueError(f"The ratios must sum to 1, got {ratios}.")

    def cuts(self) -> tuple[Fraction, Fraction]:
        """Return the exact train fraction of all files and test fraction of the remainder."""
        train, val, test = (
            Fraction(ratio).limit_denominator(10**9)
            for ratio in (self.train, self.val, self.test)
        )
        return train, test / (val + test)


def _over_all_classes(aggregate: Column) -> Column:
    """Apply an aggregate over a global window. Intended for tables with one row per class."""
    return aggregate.over(Window.partitionBy())


def _can_stratify(count_col: str, min_files: int) -> Column:
    nonzero_count = F.nullif(F.col(count_col), F.lit(0))
    return (_over_all_classes(F.count(nonzero_count)) >= 2) & (
        _over_all_classes(F.min(nonzero_count)) >= min_files
    )


def _allocate_by_largest_remainder(
    class_counts: DataFrame,
    count_col: str,
    fraction: Fraction,
    output_col: str,
    round_up: bool = False,
) -> DataFrame:
    """Allocate ``fraction`` of the total file count across classes using the largest remainder method.

    Counts are multiplied as decimals because their product overflows 64 bits on large collections.
    """
    rounding_offset = fraction.denominator - 1 if round_up else 0
    quota_expr = f"(_total * {fraction.numerator} + {rounding_offset}) DIV {fraction.denominator}"
    numerator_expr = f"CAST(_quota AS DECIMAL(19, 0)) * {count_col}"
    allocations = (
        class_counts.withColumn(
            "_total", _over_all_classes(F.sum(count_col)).cast("decimal(19,0)")
        )
        .withColumn("_quota", F.expr(quota_expr))
        .selectExpr(
            "*",
            f"{numerator_expr} DIV greatest(_total, 1) AS _sure",
            f"{numerator_expr} % greatest(_total, 1) AS _rest",
        )
    )
    remainder_rank = F.row_number().over(Window.orderBy(F.desc("_rest"), "class_name"))
    gets_extra_file = remainder_rank <= F.col("_quota") - _over_all_classes(
        F.sum("_sure")
    )
    return allocations.select(
        *class_counts.columns,
        (F.col("_sure") + gets_extra_file.cast("int")).alias(output_col),
    )


def _compute_quotas(
    files: DataFrame, train_fraction: Fraction, test_fraction: Fraction
) -> DataFrame:
    class_counts = files.groupBy("class_name").agg(F.count("*").alias("n_files"))
    train_quotas = _allocate_by_largest_remainder(
        class_counts, "n_files", train_fraction, "n_train"
    ).withColumn("n_rest", F.expr("n_files - n_train"))
    return _allocate_by_largest_remainder(
        train_quotas, "n_rest", test_fraction, "n_test", round_up=True
    ).select(
        "class_name",
        "n_files",
        "n_train",
        F.expr("n_rest - n_test AS n_val"),
        "n_test",
        _can_stratify("n_files", MIN_FILES_FIRST_SPLIT).alias("can_stratify_first"),
        _can_stratify("n_rest", MIN_FILES_SECOND_SPLIT).alias("can_stratify_second"),
    )


def compute_quotas(files: DataFrame, ratios: Ratios = Ratios()) -> DataFrame:
    """Compute the exact file count per class and split, and whether each stage can be stratified."""
    return _compute_quotas(files, *ratios.cuts())


def _split_for_position(n_train: Column | int, n_test: Column | int) -> Column:
    """Map the shuffled position in ``_place`` to a ``split``, filling train first, then test, then val."""
    position = F.col("_place")
    return (
        F.when(position < n_train, "train")
        .when(position < n_train + n_test, "test")
        .otherwise("val")
        .alias("split")
    )


def _assign_stratified_splits(
    files: DataFrame, quotas: DataFrame, bits: Column
) -> DataFrame:
    """Shuffle the files within each class and assign splits according to ``quotas``."""
    shuffled = with_random_position(
        files, ["class_name"], bits, "relative_path", "_place"
    )
    return shuffled.join(quotas, "class_name").select(
        *files.columns, _split_for_position(F.col("n_train"), F.col("n_test"))
    )


def _assign_unstratified_splits(
    files: DataFrame, split_fractions: tuple[Fraction, Fraction], bits: Column
) -> DataFrame:
    """Shuffle all files together and assign splits according to the fraction for each stage."""
    total, (train_fraction, test_fraction) = files.count(), split_fractions
    n_train = math.floor(total * train_fraction)
    shuffled = with_random_position(files, [], bits, "relative_path", "_place")
    return shuffled.select(
        *files.columns,
        _split_for_position(n_train, math.ceil((total - n_train) * test_fraction)),
    )


def random_split(
    files: DataFrame, ratios: Ratios = Ratios(), seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add a ``split`` column with exact split sizes and no stratification."""
    return _assign_unstratified_splits(
        files, ratios.cuts(), random_bits(seed, "first cut", "relative_path")
    )


def stratified_split(
    files: DataFrame, ratios: Ratios = Ratios(), seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add a ``split`` column with exact split sizes, stratified by ``class_name``.

    A stage whose classes are too few or too small falls back to a random split and emits ``UnstratifiedSplitWarning``.
    """
    split_fractions = ratios.cuts()
    bits = random_bits(seed, "first cut", "relative_path")
    quotas = broadcast_if_small(_compute_quotas(files, *split_fractions))
    flags = quotas.first()
    if flags is None or flags.can_stratify_first:
        assigned_files = _assign_stratified_splits(files, quotas, bits)
        if flags is None or flags.can_stratify_second:
            return assigned_files
    else:
        warnings.warn(
            "The train cut ignores classes.", UnstratifiedSplitWarning, stacklevel=2
        )
        assigned_files = _assign_unstratified_splits(files, split_fractions, bits)

    # One stage may be stratified while the other is not, so reassign the non-train files separately.
    assigned_files = pin(assigned_files)
    holdout_files = assigned_files.filter("split != 'train'").drop("split")
    split_fractions = (Fraction(0), split_fractions[1])
    bits = random_bits(seed, "second cut", "relative_path")
    quotas = broadcast_if_small(_compute_quotas(holdout_files, *split_fractions))
    if quotas.first().can_stratify_second:
        holdout_files = _assign_stratified_splits(holdout_files, quotas, bits)
    else:
        warnings.warn(
            "The cut between val and test ignores classes.",
            UnstratifiedSplitWarning,
            stacklevel=2,
        )
        holdout_files = _assign_unstratified_splits(
            holdout_files, split_fractions, bits
        )
    return assigned_files.filter("split = 'train'").unionByName(holdout_files)


def stable_split(
    files: DataFrame, ratios: Ratios = Ratios(), seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add ``split`` from the path hash alone. Sizes are approximate, but assignments are stable as files are added."""
    random_value = bits_to_uniform(random_bits(seed, "stable split", "relative_path"))
    split = (
        F.when(random_value < ratios.train, "train")
        .when(random_value < ratios.train + ratios.val, "val")
        .otherwise("test")
    )
    return files.withColumn("split", split)
