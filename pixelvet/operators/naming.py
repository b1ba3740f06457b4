"""Assign unique file names when flattening nested folders into one.

The naming rule is sequential: in order of name and then path, a file keeps its name if it is available
and otherwise gets the first available of ``STEM_1.EXT``, ``STEM_2.EXT`` and so on. This has a closed form.
``STEM_k.EXT`` sorts after ``STEM.EXT`` and cannot be generated from any other name, so files that share
a name always get consecutive suffixes. The first gets no suffix, or 1 if a renamed file took its name.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixelvet.operators.groups import Groups, apply_by_group_size
from pixelvet.operators.joins import salted_lookup_join
from pixelvet.runtime import pin

_STEM_EXPR = r"regexp_extract(file_name, r'(?s)^(.*)\.', 1)"
_EXTENSION_EXPR = "concat('.', substring_index(file_name, '.', -1))"
_NUMERIC_SUFFIXES_EXPR = (
    r"regexp_extract(file_name, r'((?:_[1-9][0-9]*+)++)\.[^.]*\z', 1)"
)


def _find_rename_collisions(
    name_counts: DataFrame, folder_cols: Sequence[str]
) -> DataFrame:
    """Find the original file names that are taken by a renamed file earlier in the order.

    The n files named ``STEM.EXT`` use the suffixes below n, plus n if their own name was taken.
    So ``STEM_k.EXT`` is taken if k < n, available if k > n, and otherwise taken only if ``STEM.EXT``
    is. Stripping one suffix at a time, the first base name with k != n determines the result.
    """
    parsed_names = name_counts.selectExpr(
        *folder_cols,
        "file_name AS own_name",
        f"split({_STEM_EXPR}, '_') AS parts",
        f"{_EXTENSION_EXPR} AS ending",
        f"regexp_count({_NUMERIC_SUFFIXES_EXPR}, '_') AS suffixes",
    )
    exploded = parsed_names.filter("suffixes > 0").selectExpr(
        "*", "explode(sequence(1, suffixes)) AS step"
    )
    base_names = exploded.selectExpr(
        *folder_cols,
        "own_name",
        "step",
        "concat(array_join(slice(parts, 1, size(parts) - step), '_'), ending) AS file_name",
        "double(element_at(parts, -step)) AS k",
    )
    joined = salted_lookup_join(
        base_names, name_counts, [*folder_cols, "file_name"], ["own_name"], "left"
    ).fillna(0, "n")
    flagged = (
        joined.filter("k != n")
        .groupBy(*folder_cols, "own_name")
        .agg(F.expr("min_by(k < n, step) AS gone"))
    )
    return flagged.filter("gone").withColumnRenamed("own_name", "file_name")


def with_destination_name(files: DataFrame, folder_cols: Sequence[str]) -> DataFrame:
    """Add a ``destination_name`` that is unique within each ``folder_cols`` group.

    ``files`` must have a unique ``relative_path`` and a ``file_name`` with an extension.
    """
    name_keys = [*folder_cols, "file_name"]
    collisions = _find_rename_collisions(
        pin(files.groupBy(*name_keys).agg(F.count("*").alias("n"))), folder_cols
    )

    def add_row_numbers(df: DataFrame, strategy: Groups) -> DataFrame:
        return strategy.with_position(
            strategy.attach(df, collisions, "left"), ["relative_path"], "_place"
        )

    numbered = apply_by_group_size(files, name_keys, "relative_path", add_row_numbers)
    suffix = "_place + int(gone IS TRUE)"
    destination = f"if({suffix} = 0, file_name, concat({_STEM_EXPR}, '_', string({suffix}), {_EXTENSION_EXPR}))"
    return numbered.select(
        *files.columns, F.expr(destination).alias("destination_name")
    )
