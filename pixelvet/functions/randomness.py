"""Deterministic random numbers derived from a seed and a row's key columns.

Unlike ``rand()``, they do not depend on partitioning or row order, so a row gets the same value across
task retries, reruns and table appends. Values generated for different purposes are independent.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42


def random_bits(seed: int, purpose: str, *key_cols: Column | str) -> Column:
    """Hash the seed, purpose and key columns into a uniformly distributed signed 64-bit integer."""
    return F.xxhash64(F.lit(f"{seed}/{purpose}"), *key_cols)


def bits_to_uniform(bits: Column, low: float = 0.0, high: float = 1.0) -> Column:
    """Convert random ``bits`` to a uniformly distributed value in ``[low, high)``."""
    return F.shiftrightunsigned(bits, 11) * ((high - low) / 2**53) + low
