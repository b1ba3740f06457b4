"""Detect data leakage: identical content in more than one split of a prepared dataset."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pixelvet.functions.numbers import safe_divide
from pixelvet.functions.paths import SPLITS
from pixelvet.operators import layout
from pixelvet.operators.audit import content_sha256
from pixelvet.operators.joins import salted_lookup_join
from pixelvet.runtime import pin

# The self-join for each content hash is partitioned into tiles of about this many files per side.
TILE_SIDE = 256


def _hash_samples(files: DataFrame) -> DataFrame:
    return layout.samples(files).select(
        "file_id", "relative_path", "split", "class_name", content_sha256()
    )


def _count_copies_per_split(hashed: DataFrame) -> DataFrame:
    """Return one row per content hash, with a sample count column for each split."""
    return hashed.groupBy("sha256").agg(
        *(F.count_if(F.col("split") == split).alias(split) for split in SPLITS)
    )


def count_split_overlap(files: DataFrame) -> DataFrame:
    """For each pair of splits, count the shared content hashes and the matching samples on each side."""

    def compute_overlap(a: str, b: str) -> Column:
        is_shared = F.least(a, b) > 0
        files_in_a, files_in_b = (
            F.coalesce(F.sum(F.when(is_shared, F.col(split))), F.lit(0))
            for split in (a, b)
        )
        return F.struct(
            F.lit(a).alias("split_a"),
            F.lit(b).alias("split_b"),
            F.count_if(is_shared).alias("shared_contents"),
            files_in_a.alias("files_in_a"),
            files_in_b.alias("files_in_b"),
            safe_divide(files_in_b, F.sum(b)).alias("share_of_b"),
        )

    overlaps = F.array(
        *(compute_overlap(a, b) for a, b in combinations(SPLITS, 2))
    ).alias("overlaps")
    return (
        _count_copies_per_split(_hash_samples(files))
        .agg(overlaps)
        .select(F.inline("overlaps"))
    )


def find_leaked_samples(files: DataFrame) -> DataFrame:
    """Return every sample that has an exact duplicate in another split, with per-split copy counts.

    Identifies the same files as ``find_leaked_pairs`` but never returns more rows than the dataset has.
    """
    hashed = pin(_hash_samples(files))
    is_leaked = F.greatest(*SPLITS) < F.expr(" + ".join(SPLITS))
    leaked = salted_lookup_join(
        hashed,
        _count_copies_per_split(hashed).filter(is_leaked),
        ["sha256"],
        ["relative_path"],
    )
    return leaked.select(
        *hashed.columns, *(F.col(split).alias(f"{split}_copies") for split in SPLITS)
    )


def find_leaked_pairs(files: DataFrame) -> DataFrame:
    """Return every pair of identical samples in different splits; side ``a`` has the alphabetically first split.

    The join produces only result rows: duplicates within a split are never paired. The output still grows
    with the product of the copy counts on both sides, so each hash's pairs are partitioned into tiles and
    distributed across tasks. Prefer ``find_leaked_samples`` when content may be heavily duplicated.
    """
    leaked = find_leaked_samples(files)
    split_pairs = F.array(
        *(
            F.struct(
                F.lit(a).alias("split_a"),
                F.lit(b).alias("split_b"),
                F.ceil(F.col(f"{a}_copies") / TILE_SIDE).alias("tiles_a"),
                F.ceil(F.col(f"{b}_copies") / TILE_SIDE).alias("tiles_b"),
            )
            for a, b in combinations(sorted(SPLITS), 2)
        )
    )
    candidates = (
        pin(leaked)
        .select("*", F.inline(split_pairs))
        .filter("tiles_a > 0 AND tiles_b > 0")
    )
    join_keys = ["sha256", "split_a", "split_b", "tile_a", "tile_b"]
    # Set the partition count explicitly: the join inputs are small, so AQE would coalesce tiles into too few tasks.
    num_partitions = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def build_join_side(side: str, other_side: str) -> DataFrame:
        tiled_rows = candidates.filter(f"split = split_{side}").selectExpr(
            "sha256",
            "split_a",
            "split_b",
            f"pmod(xxhash64(relative_path), tiles_{side}) AS tile_{side}",
            f"explode(sequence(0, tiles_{other_side} - 1)) AS tile_{other_side}",
            f"file_id AS file_id_{side}",
            f"relative_path AS path_{side}",
            f"class_name AS class_{side}",
        )
        return tiled_rows.repartition(num_partitions, *join_keys)

    pairs = build_join_side("a", "b").join(
        build_join_side("b", "a").hint("merge"), join_keys
    )
    return pairs.selectExpr(
        "file_id_a",
        "file_id_b",
        "path_a",
        "path_b",
        "split_a",
        "split_b",
        "sha256",
        "class_a = class_b AS same_class",
    )


def flag_train_leakage(files: DataFrame) -> DataFrame:
    """Return ``is_leaked`` for every ``file_id``: whether a train sample other than itself has identical content."""
    hashed = pin(
        files.select(
            "file_id", content_sha256(), layout.is_sample(["train"]).alias("in_train")
        )
    )
    train_counts = (
        hashed.filter("in_train")
        .groupBy("sha256")
        .agg(F.count("*").alias("train_copies"))
    )
    joined = salted_lookup_join(hashed, train_counts, ["sha256"], ["file_id"], "left")
    return joined.selectExpr(
        "file_id", "ifnull(train_copies, 0) > int(in_train) AS is_leaked"
    )
