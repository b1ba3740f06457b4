"""Atomic, versioned job outputs.

A job writes to a new numbered directory under its output path and commits it with a completion marker.
Readers use the latest complete release, so a rerun replaces the previous result atomically and a
failed run has no visible effect. Releases are never deleted.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from pixelvet.sources.storage import Location

_COMPLETE_MARKER = "_COMPLETE"
# Stores the last allocated release number to avoid directory listings.
_COUNTER_FILE = "_RELEASES"


def _last_release_number(root: Location) -> int:
    return (
        int((root / _COUNTER_FILE).read_text())
        if (root / _COUNTER_FILE).exists()
        else 0
    )


def _release_location(root: Location, number: int) -> Location:
    return root / f"release-{number:06d}"


def ensure_output_absent(spark: SparkSession, output: str) -> None:
    """Raise ``FileExistsError`` if ``output`` is a file or a non-empty directory."""
    if Location(spark, output).names():
        raise FileExistsError(
            f"{output} already exists; ask for overwrite to replace its result."
        )


@contextmanager
def publish(spark: SparkSession, output: str) -> Iterator[str]:
    """Yield the path of a new release under ``output`` and commit it if the block succeeds.

    Concurrent writers to the same output are not supported.
    """
    root = Location(spark, output)
    number = _last_release_number(root) + 1
    (root / _COUNTER_FILE).write_text(str(number))
    release = _release_location(root, number)
    yield release.path
    (release / _COMPLETE_MARKER).write_bytes(b"")


def list_complete_releases(spark: SparkSession, output: str) -> Iterator[Location]:
    """Iterate over the complete releases under ``output``, newest first."""
    root = Location(spark, output)
    candidates = (
        _release_location(root, number)
        for number in range(_last_release_number(root), 0, -1)
    )
    return (release for release in candidates if (release / _COMPLETE_MARKER).exists())


def latest_release(spark: SparkSession, output: str) -> str:
    """Return the path of the latest complete release under ``output``."""
    for release in list_complete_releases(spark, output):
        return release.path
    raise FileNotFoundError(f"{output} holds no complete result.")
