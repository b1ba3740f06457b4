"""Numeric column expressions that handle nulls, non-finite values and malformed input."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scores that match to this many decimals are ties, so summation order never affects the ranking.
RANKING_DECIMALS = 9

_DECIMAL_NUMBER_PATTERN = r"^\s*[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?\s*\z"


def finite_or_null(value: Column) -> Column:
    """Replace NaN and positive or negative infinity with null."""
    return F.when(F.abs(value) < math.inf, value)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two columns, returning 0 if the denominator is 0 or either operand is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def round_for_ranking(score: Column | str) -> Column:
    """Round ``score`` to remove floating-point summation noise that varies between runs."""
    return F.round(score, RANKING_DECIMALS)


def parse_number(text: Column) -> Column:
    """Parse a decimal string as a double, returning null if it is malformed or not finite."""
    return F.when(
        text.rlike(_DECIMAL_NUMBER_PATTERN), finite_or_null(text.try_cast("double"))
    )


def integer_or_null(number: Column, integer_type: str) -> Column:
    """Cast ``number`` to ``integer_type``, returning null if it is fractional or out of range."""
    return F.when(F.rint(number) == number, number.try_cast(integer_type))


def all_finite(values: Column | str) -> Column:
    """Check that an array is non-empty and has no null, NaN or infinite elements. Never returns null.

    Avoids higher-order functions to stay eligible for codegen. Nulls are detected through
    ``array_contains``, which returns null if it finds no match in an array that contains a null.
    """
    has_nan = F.array_contains(values, F.lit(math.nan).cast("float"))
    is_bounded = (F.array_min(values) > -math.inf) & (F.array_max(values) < math.inf)
    return F.coalesce(is_bounded & ~has_nan, F.lit(False))


def is_finite_vector(values: Column | str, length: Column | int) -> Column:
    """Check that an array has exactly ``length`` elements, all finite. Never returns null."""
    return F.array_size(values).eqNullSafe(length) & all_finite(values)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even if ``func`` uses it per array element."""
    return F.transform(F.array(value), func)[0]
