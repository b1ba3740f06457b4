"""Helpers for reading tables as lists of dicts and comparing their rows."""

import csv
import json
import math
from pathlib import Path

import duckdb
import numpy as np
import pyarrow.parquet as pq

from pixelvet.sources.tables import SCHEMAS, table_path


def collect_rows(df):
    return df.toArrow().to_pylist(maps_as_pydicts="strict")


def read_table_rows(data_dir, table):
    return pq.read_table(table_path(data_dir, table)).to_pylist()


def distinct_by(rows, *keys):
    return list({tuple(row[key] for key in keys): row for row in rows}.values())


def run_sql(data_dir, statement):
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(table_path(data_dir, table)).create_view(table)
        result = connection.sql(statement)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def read_csv_rows(folder):
    """Read a CSV report's part files in file name order using Python's ``csv`` module."""
    rows = []
    for part_file in sorted(Path(folder).glob("part-*.csv")):
        with part_file.open(newline="", encoding="utf-8") as csv_file:
            rows.extend(csv.DictReader(csv_file))
    return rows


def read_json_rows(folder):
    def reject_constant(constant):
        raise AssertionError(f"{constant} is not strict JSON")

    part_files = sorted(Path(folder).glob("part-*"))
    return [
        json.loads(line, parse_constant=reject_constant)
        for part_file in part_files
        for line in part_file.read_bytes().splitlines()
    ]


def is_close(actual, expected):
    if isinstance(expected, np.ndarray):
        return len(actual or ()) == expected.size and np.allclose(
            actual, expected.ravel(), rtol=1e-9, atol=1e-11
        )
    if isinstance(expected, dict):
        return list(actual) == list(expected) and is_close(
            list(actual.values()), list(expected.values())
        )
    if isinstance(expected, list):
        return (
            actual is not None
            and len(actual) == len(expected)
            and all(map(is_close, actual, expected))
        )
    if isinstance(expected, float) and isinstance(actual, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-15)
    return actual == expected


def assert_same(actual, expected, keys=None):
    """Assert equal columns and rows, aligning rows on ``keys`` (default: all non-float scalar columns)."""
    actual = actual if isinstance(actual, list) else collect_rows(actual)
    expected = list(expected)
    assert len(actual) == len(expected)
    if keys is None and actual:
        keys = [
            name
            for name in actual[0]
            if not any(isinstance(row[name], (float, list, dict)) for row in actual)
        ]

    def sort_key(row):
        return [str(row[name]) for name in keys]

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert list(actual_row) == list(expected_row)
        mismatches = {
            name: (actual_row[name], expected_row[name])
            for name in expected_row
            if not is_close(actual_row[name], expected_row[name])
        }
        assert not mismatches, f"row {sort_key(actual_row)}"
