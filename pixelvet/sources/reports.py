"""CSV and JSON Lines reports that other tools can read back losslessly."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Use RFC 4180 quoting with a header, and preserve whitespace in names and paths.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Write null fields explicitly and keep microsecond precision in timestamps.
JSON_OPTIONS = {
    "ignoreNullFields": False,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def write_csv(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write CSV part files that preserve the order of ``rows`` when read in file name order.

    An empty, unpartitioned report still includes the header.
    """
    rows.write.options(**_CSV_OPTIONS).partitionBy(*partition_by).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a CSV report, failing on any record that does not match ``schema``."""
    return (
        spark.read.schema(schema)
        .options(**_CSV_OPTIONS, multiLine=True, mode="FAILFAST")
        .csv(path)
    )


def write_json(rows: DataFrame, path: str) -> None:
    """Write a directory of JSON Lines part files."""
    rows.write.options(**JSON_OPTIONS).json(path)


def read_json(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a JSON Lines report, failing on any line that does not match ``schema``."""
    return spark.read.schema(schema).options(**JSON_OPTIONS, mode="FAILFAST").json(path)


def write_quarantine(rejected: DataFrame, folder: str) -> None:
    """Write rejected rows, each with its ``reason``, to the quarantine table under ``folder``."""
    rejected.write.parquet(f"{folder}/quarantine")
