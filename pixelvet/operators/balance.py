"""Handle class imbalance with loss weights and resampling, and shuffle samples for each epoch."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pixelvet.functions.randomness import DEFAULT_SEED, random_bits
from pixelvet.operators.joins import broadcast_if_small, salted_lookup_join
from pixelvet.operators.layout import (
    DEFAULT_BATCH_SIZE,
    batch_index,
    list_class_folders,
)
from pixelvet.operators.ordering import with_random_position
from pixelvet.runtime import create_literal_df, pin

_DRAWS_PER_TASK = 2_000_000
_MAX_NAMES_IN_ERROR = 100


def require_every_class(classes: Sequence, counts: Sequence[int]) -> None:
    """Raise ``ValueError`` if there are no classes or if any lack training samples, listing the empty ones."""
    if not classes:
        raise ValueError("There is no train sample in any class.")
    if empty_classes := [
        str(name) for name, count in zip(classes, counts) if not count
    ]:
        raise ValueError(
            f"These classes have no train sample: {', '.join(empty_classes)}."
        )


def compute_inverse_frequency_weights(
    classes: Sequence, counts: Sequence[int]
) -> list[float]:
    """Return the weight N / (K * n) for each of K classes with n of N samples; raise if a class is empty."""
    require_every_class(classes, counts)
    total = sum(counts)
    return [total / (len(counts) * count) for count in counts]


def class_weights(files: DataFrame, classes: Sequence[str] | None = None) -> DataFrame:
    """Compute inverse-frequency weights for the class folders in ``train``, or for the given ``classes`` only."""
    folders = list_class_folders(files, ["train"]).drop("split")
    if classes is not None:
        requested = create_literal_df(
            files.sparkSession, enumerate(classes), "class_index INT, class_name STRING"
        )
        folders = (
            requested.join(folders.drop("class_index"), "class_name", "left")
            .fillna(0)
            .select(*folders.columns)
        )
    folders = pin(folders)
    smallest_classes = folders.orderBy("num_samples", "class_index").take(
        _MAX_NAMES_IN_ERROR
    )
    require_every_class(
        [row.class_name for row in smallest_classes],
        [row.num_samples for row in smallest_classes],
    )
    num_classes, total = folders.agg(F.count("*"), F.sum("num_samples")).first()
    return folders.withColumn("weight", total / (num_classes * F.col("num_samples")))


def _class_sizes(samples: DataFrame, label_col: str) -> DataFrame:
    """Return one row per non-empty class, with its size and summary statistics across all classes."""
    global_window = Window.partitionBy()
    sizes = samples.groupBy(label_col).agg(F.count("*").alias("class_size"))
    return broadcast_if_small(
        sizes.withColumns(
            {
                "class_slot": (F.row_number().over(Window.orderBy(label_col)) - 1).cast(
                    "bigint"
                ),
                "num_classes": F.count("*").over(global_window),
                "total": F.sum("class_size").over(global_window),
                "smallest": F.min("class_size").over(global_window),
                "largest": F.max("class_size").over(global_window),
            }
        )
    )


def sample_balanced_with_replacement(
    samples: DataFrame, id_col: str, label_col: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Draw as many rows as the input has, independently and with replacement, with each class equally likely.

    Sampling in proportion to inverse class frequency is equivalent to picking a class and then one of
    its members uniformly, so each draw computes its target and looks it up with an equi-join. Members
    of a tiny class are drawn very often, so the join is salted to handle the skew.
    """
    spark = samples.sparkSession
    sizes = _class_sizes(samples, label_col)
    total, num_classes = sizes.select("total", "num_classes").first() or (0, 1)
    num_partitions = max(
        spark.sparkContext.defaultParallelism, total // _DRAWS_PER_TASK
    )
    draws = spark.range(0, total, 1, num_partitions).select(
        F.col("id").alias("draw_index"),
        F.pmod(random_bits(seed, "drawn class", "id"), num_classes).alias("class_slot"),
    )
    targets = draws.join(sizes, "class_slot").select(
        "draw_index",
        label_col,
        F.pmod(random_bits(seed, "drawn member", "draw_index"), "class_size").alias(
            "member"
        ),
        F.expr("total / (num_classes * class_size) AS sample_weight"),
    )
    random_key = random_bits(seed, "member order", id_col)
    members = with_random_position(
        samples.select(id_col, label_col), [label_col], random_key, id_col, "member"
    )
    sampled = salted_lookup_join(
        targets, members, [label_col, "member"], ["draw_index"]
    )
    return sampled.select("draw_index", id_col, label_col, "sample_weight")


def compute_resample_counts(
    samples: DataFrame, id_col: str, label_col: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Compute the copies per sample to undersample to the smallest class, or oversample to the largest, exactly."""
    random_key = random_bits(seed, "resample", id_col)
    members = with_random_position(
        samples.select(id_col, label_col), [label_col], random_key, id_col, "member"
    )
    return members.join(_class_sizes(samples, label_col), label_col).selectExpr(
        id_col,
        label_col,
        "bigint(member < smallest) AS under_copies",
        "largest DIV class_size + int(member < largest % class_size) AS over_copies",
    )


def explode_epochs(samples: DataFrame, num_epochs: int) -> DataFrame:
    """Repeat each row with an ``epoch`` from 1 to ``num_epochs``."""
    if num_epochs < 1:
        raise ValueError(f"There must be at least one epoch, got {num_epochs}.")
    return samples.withColumn(
        "epoch", F.explode(F.sequence(F.lit(1), F.lit(num_epochs)))
    )


def assign_epoch_batches(
    samples: DataFrame,
    id_col: str,
    num_epochs: int,
    batch_size: int = DEFAULT_BATCH_SIZE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Shuffle the samples independently for each epoch, assigning ``position`` and ``batch_index``."""
    random_key = random_bits(seed, "epoch order", id_col, "epoch")
    shuffled = with_random_position(
        explode_epochs(samples, num_epochs), ["epoch"], random_key, id_col, "position"
    )
    return shuffled.select(
        "epoch", *samples.columns, "position", batch_index("position", batch_size)
    )
