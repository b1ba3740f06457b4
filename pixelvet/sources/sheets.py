"""Parse CSV result sheets reported by other teams, each with its own schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelvet.functions.numbers import parse_number
from pixelvet.functions.text import csv_cells, split_csv_records
from pixelvet.operators.metrics import COMPARISON_METRICS

COLUMNS = ("model", "input_size", *COMPARISON_METRICS, "notes")
# Maps alternative header names to canonical metric names.
HEADER_ALIASES = {"macro_f1": "f1_macro", "recall_macro": "sensitivity_macro"}


def read_sheets(spark: SparkSession, path: str) -> DataFrame:
    """Read each CSV file at ``path`` as one row, using its file path as the ``sheet_id``."""
    return spark.read.text(str(path), wholetext=True).selectExpr(
        "_metadata.file_path AS sheet_id", "value AS csv_text"
    )


def parse_reported_results(sheets: DataFrame) -> DataFrame:
    """Parse each sheet's ``csv_text`` into one typed row per record, matching columns by header name.

    If two headers map to the same column, the first is used. Missing, empty and unparsable cells become null.
    """

    def normalize_header(header: Column) -> Column:
        aliases = F.map_from_arrays(
            F.lit(list(HEADER_ALIASES)), F.lit(list(HEADER_ALIASES.values()))
        )
        return F.coalesce(F.try_element_at(aliases, header), header)

    lines = sheets.select("sheet_id", split_csv_records("csv_text").alias("lines"))
    with_header = lines.withColumn(
        "header", F.transform(csv_cells(F.get("lines", 0)), normalize_header)
    )
    with_indices = with_header.selectExpr(
        "sheet_id",
        "lines",
        *(f"int(array_position(header, '{name}')) - 1 AS {name}" for name in COLUMNS),
    )
    records = with_indices.selectExpr(
        "*", "posexplode_outer(lines) AS (record_no, record)"
    ).filter("record_no > 0")
    raw_values = records.withColumn("cells", csv_cells(F.col("record"))).selectExpr(
        "sheet_id",
        "record_no",
        *(f"nullif(get(cells, {name}), '') AS {name}" for name in COLUMNS),
    )
    metric_columns = {name: parse_number(F.col(name)) for name in COMPARISON_METRICS}
    return raw_values.withColumns(
        metric_columns | {"input_size": F.col("input_size").try_cast("int")}
    )
