"""Column expressions that extract the file name, extension, split and class from a relative path."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default image file extensions, used unless the caller overrides them.
IMAGE_EXTENSIONS = (".jpg", ".jpeg", ".png", ".bmp", ".tif", ".tiff", ".webp")
# The splits of a prepared dataset, and the folder names recognized as splits in a raw collection.
SPLITS = ("train", "val", "test")
SPLIT_FOLDERS = ("train", "val", "validation", "test")

PATH_COLUMN = "relative_path"

_SPLIT_AND_CLASS_PATTERN = rf"(?i)(?:^|/)({'|'.join(SPLIT_FOLDERS)})(?:/([^/]+)|\z)"
_CLASS_FOLDER_PATTERN = rf"(?i)^(?!\.|(?:{'|'.join(SPLIT_FOLDERS)})/)[^/]+/"


def normalize_extensions(extensions: Iterable[str] | None = None) -> list[str]:
    """Return sorted, lowercase extensions with a leading dot, defaulting to ``IMAGE_EXTENSIONS`` if empty."""
    cleaned = {ext.strip().lower() for ext in extensions or ()} - {""}
    return sorted({"." + ext.removeprefix(".") for ext in cleaned} or IMAGE_EXTENSIONS)


def file_name(path: Column | str = PATH_COLUMN) -> Column:
    """Return the last path segment."""
    return F.substring_index(path, "/", -1)


def top_folder(path: Column | str = PATH_COLUMN) -> Column:
    """Return the first path segment."""
    return F.substring_index(path, "/", 1)


def second_level_folder(path: Column | str = PATH_COLUMN) -> Column:
    """Return the second-level folder name, or null if the file is not nested that deeply."""
    return F.nullif(F.regexp_extract(path, r"^[^/]+/([^/]+)/", 1), F.lit(""))


def parent_path(path: Column | str = PATH_COLUMN) -> Column:
    """Return the path without its file name, or an empty string for files at the root."""
    return F.regexp_extract(path, r"(?s)^(.*)/", 1)


def extension(path: Column | str = PATH_COLUMN) -> Column:
    """Return the lowercase file extension, including the dot.

    The result is empty if the file name has no dot, or if its last dot is the first or last character.
    """
    return F.lower(F.regexp_extract(file_name(path), r"(?s)^.+(\.[^.]+)\z", 1))


def has_extension(
    extensions: Iterable[str] | None = None, path: Column | str = PATH_COLUMN
) -> Column:
    """Check whether the file has one of ``extensions``, which defaults to ``IMAGE_EXTENSIONS``."""
    return extension(path).isin(normalize_extensions(extensions))


def in_class_folder(path: Column | str = PATH_COLUMN) -> Column:
    """Check whether the file is under a top-level folder that is neither hidden nor a split folder."""
    return F.regexp_like(path, F.lit(_CLASS_FOLDER_PATTERN))


def infer_split(path: Column | str = PATH_COLUMN) -> Column:
    """Infer the split from the first matching path segment (any depth, case-insensitive), or return null."""
    folder = F.lower(F.regexp_extract(path, _SPLIT_AND_CLASS_PATTERN, 1))
    return F.nullif(F.replace(folder, F.lit("validation"), F.lit("val")), F.lit(""))


def infer_class(path: Column | str = PATH_COLUMN) -> Column:
    """Infer the class from the segment after the split, even if that segment is the file name.

    Falls back to the parent folder if the path has no split.
    """
    after_split = F.regexp_extract(path, _SPLIT_AND_CLASS_PATTERN, 2)
    has_split = F.regexp_like(path, F.lit(_SPLIT_AND_CLASS_PATTERN))
    return F.nullif(
        F.when(has_split, after_split).otherwise(file_name(parent_path(path))),
        F.lit(""),
    )
