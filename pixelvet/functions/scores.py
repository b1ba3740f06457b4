"""Column expressions that convert logits to probabilities, predictions, rankings and class names."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from pixelvet.functions.numbers import bind_once

# Probability column names are this prefix plus the class name, with separators replaced by underscores.
PROBABILITY_PREFIX = "prob_"
_SEPARATORS = " /-"


def softmax(logits: Column) -> Column:
    """Compute a numerically stable softmax over an array of finite logits of any length."""
    exp_logits = bind_once(
        F.array_max(logits).cast("double"),
        lambda max_logit: F.transform(logits, lambda x: F.exp(x - max_logit)),
    )

    def normalize(values: Column) -> Column:
        total = F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
        return bind_once(
            total, lambda divisor: F.transform(values, lambda x: x / divisor)
        )

    return bind_once(exp_logits, normalize)


def argmax(values: Column | str) -> Column:
    """Return the zero-based index of the first occurrence of the maximum."""
    return (F.array_position(values, F.array_max(values)) - 1).cast("int")


def top_k_indices(values: Column | str, k: int, ties_to_higher: bool = False) -> Column:
    """Return the indices of up to ``k`` largest elements, in descending order of value."""
    sign = 1 if ties_to_higher else -1
    entries = F.transform(
        values, lambda value, index: F.struct(value, (index * sign).alias("tie"))
    )
    return F.transform(
        F.slice(F.sort_array(entries, asc=False), 1, k),
        lambda entry: entry["tie"] * sign,
    )


def class_name(index: Column | str, classes: Sequence[str]) -> Column:
    """Look up the class name at ``index``, returning null if the index is out of range."""
    return F.get(F.lit(list(classes)).cast("array<string>"), index)


def probability_column(name: Column | str) -> Column:
    """Build the exported probability column name for the class ``name``."""
    return F.concat(
        F.lit(PROBABILITY_PREFIX), F.translate(F.lower(name), _SEPARATORS, "___")
    )


def probability_columns(classes: Sequence[str | None]) -> list[Column]:
    """Expand the ``probabilities`` array into one named column per class.

    The class index is appended if a class is unnamed or its column name would collide with another.
    """
    translation_table = str.maketrans(_SEPARATORS, "___")
    column_names = [
        PROBABILITY_PREFIX + (name or "").lower().translate(translation_table)
        for name in classes
    ]
    name_counts = Counter([PROBABILITY_PREFIX, *column_names])
    return [
        F.get("probabilities", index).alias(
            name if name_counts[name] == 1 else f"{name}-{index}"
        )
        for index, name in enumerate(column_names)
    ]


def flatten_top_predictions(k: int) -> list[Column]:
    """Flatten the first ``k`` entries of ``top_predictions`` into ``top1_class``, ``top1_probability``, etc."""
    return [
        F.expr(f"get(top_predictions, {rank - 1}).{field} AS top{rank}_{suffix}")
        for rank in range(1, k + 1)
        for field, suffix in (("class_name", "class"), ("probability", "probability"))
    ]
