"""Read directory trees into DataFrames and write DataFrames back out as files.

Spark's built-in file sources skip empty files and names that start with a dot or an underscore,
all of which an audit must include. Tasks therefore list and read the tree directly through
``pyarrow.fs``. The root must be a path mounted on every executor, or an S3, GCS or HDFS URI. As in
Spark, a path without a scheme resolves against the session's default file system.
"""

from __future__ import annotations

import os
import posixpath
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import batched
from urllib.parse import unquote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelvet.functions import paths
from pixelvet.imaging.arrays import to_batches
from pixelvet.runtime import parse_arrow_schema, create_literal_df, pin
from pixelvet.sources.storage import Location

_ENTRY_FIELDS = "relative_path STRING, file_size_bytes BIGINT"
_ENTRIES_PER_BATCH = 10_000
_FOLDERS_PER_TASK = 1_000
_FILES_PER_TASK = 2_000
_MAX_TASKS = 100_000


def _resolve_filesystem(spark: SparkSession, root: str) -> tuple[fs.FileSystem, str]:
    """Resolve ``root`` as Spark would and return its PyArrow file system and scheme-less path."""
    uri = Location(spark, root).address()
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + unquote(uri.removeprefix("file:")).lstrip(
            "/"
        )
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _list_children(
    system: fs.FileSystem, folder: str
) -> Iterator[tuple[str, int | None]]:
    """Yield the name and size of each entry in ``folder``. Directories have a trailing slash and a size of None.

    Local listings are streamed, and directory symlinks are skipped because they can form cycles.
    """
    if isinstance(system, fs.LocalFileSystem):
        with os.scandir(folder) as entries:
            for entry in entries:
                if entry.is_file():
                    yield entry.name, entry.stat().st_size
                elif entry.is_dir(follow_symlinks=False):
                    yield f"{entry.name}/", None
    else:
        for entry in system.get_file_info(fs.FileSelector(folder)):
            yield (
                (entry.base_name, entry.size)
                if entry.is_file
                else (f"{entry.base_name}/", None)
            )


def _repartition_entries(
    entries: DataFrame, count: int, rows_per_task: int
) -> DataFrame:
    cores = entries.sparkSession.sparkContext.defaultParallelism
    return entries.repartition(
        max(1, min(cores, count), min(count // rows_per_task, _MAX_TASKS)),
        "relative_path",
    )


def list_tree(spark: SparkSession, root: str) -> DataFrame:
    """Recursively list ``relative_path`` and ``file_size_bytes`` under ``root`` without opening any files.

    Directories have a trailing slash and a null size. Runs one Spark job per level of depth.
    """
    filesystem, base_path = _resolve_filesystem(spark, root)
    if filesystem.get_file_info(base_path).type != fs.FileType.Directory:
        raise FileNotFoundError(f"No such folder: {root}")
    arrow_schema = parse_arrow_schema(_ENTRY_FIELDS)

    def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = (
            {"relative_path": posixpath.join(folder, name), "file_size_bytes": size}
            for batch in batches
            for folder in batch["relative_path"].to_pylist()
            for name, size in _list_children(
                filesystem, posixpath.join(base_path, folder).rstrip("/")
            )
        )
        for chunk in batched(entries, _ENTRIES_PER_BATCH):
            yield pa.RecordBatch.from_pylist(list(chunk), arrow_schema)

    levels = []
    folders = create_literal_df(spark, [("", None)], _ENTRY_FIELDS)
    count = 1
    while count:
        levels.append(
            pin(
                _repartition_entries(folders, count, _FOLDERS_PER_TASK).mapInArrow(
                    list_folders, _ENTRY_FIELDS
                )
            )
        )
        folders = levels[-1].filter(F.isnull("file_size_bytes"))
        count = folders.count()
    return reduce(DataFrame.union, levels)


def _file_content(spark: SparkSession, root: str) -> Column:
    """Return a column that lazily reads the bytes of the file at ``relative_path`` under ``root``."""
    filesystem, base_path = _resolve_filesystem(spark, root)

    def read_file(relative_path: str) -> bytes:
        with filesystem.open_input_file(
            posixpath.join(base_path, relative_path)
        ) as stream:
            return stream.read()

    @F.arrow_udf("BINARY")
    def read_files(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for relative_paths in batches:
            yield from to_batches(
                map(read_file, relative_paths.to_pylist()), pa.binary()
            )

    return read_files("relative_path")


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` points to a single file."""
    filesystem, resolved_path = _resolve_filesystem(spark, path)
    return filesystem.get_file_info(resolved_path).is_file


def add_file_content(listing: DataFrame, path: str) -> DataFrame:
    """Add a ``content`` column to a file listing of ``path``, which may be a directory or a single file.

    Files are repartitioned evenly across tasks, regardless of skew between directories.
    """
    spark = listing.sparkSession
    root = (posixpath.dirname(str(path)) or ".") if is_file(spark, path) else path
    return _repartition_entries(listing, listing.count(), _FILES_PER_TASK).withColumn(
        "content", _file_content(spark, root)
    )


def list_path(spark: SparkSession, path: str) -> DataFrame:
    """List a directory with ``list_tree``, or a single file as one entry under its base name."""
    filesystem, resolved_path = _resolve_filesystem(spark, path)
    if (file_info := filesystem.get_file_info(resolved_path)).is_file:
        return create_literal_df(
            spark, [(file_info.base_name, file_info.size)], _ENTRY_FIELDS
        )
    return list_tree(spark, path)


def read_entries(entries: DataFrame, path: str) -> DataFrame:
    """Read ``relative_path`` and ``content`` for the files in a listing of ``path``; raise if there are none."""
    listing = entries.filter(F.isnotnull("file_size_bytes")).select("relative_path")
    if listing.isEmpty():
        raise FileNotFoundError(f"No matching file below {path}.")
    return add_file_content(listing, path)


def scan_folder(
    spark: SparkSession, root: str, extensions: Iterable[str] | None = None
) -> DataFrame:
    """Read ``relative_path`` and ``content`` for the files under ``root`` with a matching extension."""
    return read_entries(
        list_tree(spark, root).filter(paths.has_extension(extensions)), root
    )


def write_folder(files: DataFrame, root: str) -> None:
    """Write each row's ``content`` to a file at its ``relative_path`` under ``root``.

    Writes are idempotent, so tasks can be retried safely after executor loss.
    """
    filesystem, base_path = _resolve_filesystem(files.sparkSession, root)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        created_folders = set()
        for batch in batches:
            for relative_path, content in zip(
                batch["relative_path"].to_pylist(), batch["content"]
            ):
                if {"", ".", ".."} & set(relative_path.split("/")):
                    raise ValueError(
                        f"Not a plain path below the target folder: {relative_path!r}"
                    )
                target = posixpath.join(base_path, relative_path)
                if (folder := posixpath.dirname(target)) not in created_folders:
                    filesystem.create_dir(folder)
                    created_folders.add(folder)
                with filesystem.open_output_stream(target, compression=None) as stream:
                    stream.write(content.as_py())
            yield batch.select(["relative_path"])

    written_paths = files.select("relative_path", "content").mapInArrow(
        write_files, "relative_path STRING"
    )
    written_paths.write.format("noop").mode("append").save()
