"""Read and write image collections stored as Parquet tables or directory trees."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelvet.functions import paths
from pixelvet.operators.resident import PartitionPinnedTable
from pixelvet.sources import folders
from pixelvet.sources.releases import list_complete_releases

LAYOUTS = ("table", "tree")

_FIELDS = "file_id BIGINT, relative_path STRING, content BINARY"
_FOLDER_BY_LAYOUT = {"table": "files.parquet", "tree": "files"}


def is_table(source: str) -> bool:
    """Return whether ``source`` refers to a Parquet table rather than a directory of images."""
    return str(source).rstrip("/").endswith(".parquet")


def _file_size() -> Column:
    return F.octet_length("content").cast("bigint").alias("file_size_bytes")


def _resolve_storage_path(spark: SparkSession, source: str) -> str:
    """Resolve ``source``, which may be a job's output directory, to the underlying table or directory tree."""
    if not is_table(source) and (
        release := next(list_complete_releases(spark, source), None)
    ):
        for folder in _FOLDER_BY_LAYOUT.values():
            if (release / folder).exists():
                return (release / folder).path
    return str(source)


class FileCollection:
    """Files read from a Parquet table, a directory tree, a job output containing either, or a single file."""

    def __init__(self, spark: SparkSession, source: str):
        self._spark = spark
        self._path = _resolve_storage_path(spark, source)

    @cached_property
    def entries(self) -> DataFrame:
        """The ``relative_path`` and ``file_size_bytes`` of each file.

        Directory trees are listed without opening any files. Their listings also include all directories,
        even empty ones, with a trailing slash in the path.
        """
        if is_table(self._path):
            return self.files.select("relative_path", _file_size())
        return folders.list_path(self._spark, self._path)

    @cached_property
    def files(self) -> DataFrame:
        """The ``file_id``, ``relative_path`` and ``content`` of each file; missing IDs default to the path hash."""
        path_hash = F.xxhash64("relative_path")
        if is_table(self._path):
            files_df = self._spark.read.schema(_FIELDS).parquet(self._path)
            file_id = F.coalesce("file_id", path_hash)
        else:
            files_df = folders.read_entries(self.entries, self._path)
            file_id = path_hash
        return files_df.select(file_id.alias("file_id"), "relative_path", "content")

    def with_content(self, listing_df: DataFrame) -> DataFrame:
        """Join file ``content`` to ``listing_df`` on ``relative_path``, which must be unique in the listing.

        File content is never shuffled: files in a directory tree are read by the tasks that hold their
        listing rows, and for a table the listing rows are sent to the tasks that scan it.
        """
        if not is_table(self._path):
            return folders.add_file_content(listing_df, self._path)
        table = PartitionPinnedTable(self.files.drop("file_id"), "relative_path")
        joined_df = table.attach(
            listing_df.select("relative_path", F.struct("*").alias("listed")),
            "relative_path",
        )
        return joined_df.filter(F.isnotnull("listed")).select("listed.*", "row.content")


def open_collection(spark: SparkSession, source: str) -> DataFrame:
    """Return the ``files`` DataFrame of the ``FileCollection`` at ``source``."""
    return FileCollection(spark, source).files


def write_collection(
    files_df: DataFrame, release_dir: str, layout: str = "table", by_class: bool = False
) -> str:
    """Write ``relative_path`` and ``content`` to a release directory and return the collection's path.

    With ``by_class``, paths must start with the split and class, which become partition columns in the table layout.
    """
    if layout not in LAYOUTS:
        raise ValueError(f"The layout must be one of {LAYOUTS}, not {layout!r}.")
    output_path = f"{release_dir}/{_FOLDER_BY_LAYOUT[layout]}"
    if layout == "tree":
        folders.write_folder(files_df, output_path)
    else:
        partition_columns = (
            {"split": paths.top_folder(), "class_name": paths.second_level_folder()}
            if by_class
            else {}
        )
        output_df = files_df.select(
            "relative_path", "content", _file_size()
        ).withColumns(partition_columns)
        output_df.write.partitionBy(*partition_columns).parquet(output_path)
    return output_path


def read_written_file_sizes(spark: SparkSession, path: str) -> DataFrame:
    """Return ``relative_path`` and ``file_size_bytes`` for ``write_collection`` output without reading file content."""
    if is_table(path):
        sizes_df = spark.read.schema(
            "relative_path STRING, file_size_bytes BIGINT"
        ).parquet(path)
        return sizes_df.select("relative_path", "file_size_bytes")
    return folders.list_tree(spark, path).filter(F.isnotnull("file_size_bytes"))
