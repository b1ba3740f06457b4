"""Parse the JSON Lines log that a run appends to after every epoch."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pixelvet.functions.numbers import finite_or_null, integer_or_null
from pixelvet.functions.text import from_json_strict
from pixelvet.operators.metrics import METRICS

LINE_KEYS = ("run_id", "line_no")
METRIC_COLUMNS = (
    "epoch_time_seconds",
    *(f"{split}_{metric}" for split in ("train", "val") for metric in METRICS),
)

_COUNT_TYPES = {"num_classes": "int", "num_samples": "bigint"}


def _cast_metric(figure: str) -> Column:
    count_type = _COUNT_TYPES.get(figure.partition("_")[2])
    value = (
        integer_or_null(F.col(figure), count_type)
        if count_type
        else finite_or_null(F.col(figure))
    )
    return value.alias(figure)


def parse_lines(lines: DataFrame, figures: Sequence[str] = METRIC_COLUMNS) -> DataFrame:
    """Add ``epoch`` and the metric columns named in ``figures`` from ``line_text``; other keys are not parsed.

    A valid record is a single complete JSON object with an integer epoch; ``epoch`` is null for all
    other lines. Metrics that are NaN, infinite, missing or non-numeric become null.
    """
    schema_ddl = ", ".join(["epoch INT", *(f"{name} DOUBLE" for name in figures)])
    # The inline generator ensures each line is parsed once, even if a downstream filter uses the result.
    parsed = lines.select(
        "*", F.inline(F.array(from_json_strict("line_text", schema_ddl)))
    )
    return parsed.select(*lines.columns, "epoch", *map(_cast_metric, figures))


def rejection_reason() -> Column:
    """Return a ``reason`` column explaining why a line is not a valid record."""
    return (
        F.when(F.isnull("line_text"), "the line is missing")
        .when(F.trim("line_text") == "", "the line is blank")
        .otherwise("the line is no whole JSON object with an integer epoch")
        .alias("reason")
    )


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the invalid lines with their rejection ``reason``."""
    return parsed.filter("epoch IS NULL").select(
        *LINE_KEYS, "line_text", rejection_reason()
    )
