import pytest
from pyspark.sql import functions as F

from pixelvet.operators.resident import PartitionPinnedTable
from pixelvet.runtime import create_literal_df, stage

ROWS = [
    (1, b"a"),
    (1, b"b"),
    (None, b"c"),
    (2, None),
    *((key, bytes([key])) for key in range(3, 30)),
]


@pytest.mark.parametrize("shape", [stage, lambda df: df, lambda df: df.repartition(7)])
def test_attach_left_joins_results_by_key(spark, shape):
    table = PartitionPinnedTable(
        shape(create_literal_df(spark, ROWS, "key INT, place BINARY")), "key"
    )
    results_df = create_literal_df(
        spark,
        [(1, "one"), (29, "last"), (99, "stray"), (None, "null")],
        "key INT, name STRING",
    )
    actual = table.attach(results_df, "key").select("row.*", "name").collect()
    names_by_key = {1: "one", 29: "last"}
    assert sorted(map(tuple, actual), key=str) == sorted(
        ((*row, names_by_key.get(row[0])) for row in ROWS), key=str
    )


def test_filtered_scan_is_not_restaged_and_may_be_empty(spark, monkeypatch):
    staged_df = stage(create_literal_df(spark, ROWS, "key INT, content BINARY"))
    monkeypatch.delattr("pixelvet.operators.resident.stage")
    for min_key, expected in [(28, [(28, 56), (29, 58)]), (99, [])]:
        table = PartitionPinnedTable(staged_df.filter(F.col("key") >= min_key))
        doubled_df = table.rows.select("place", F.expr("row.key * 2").alias("double"))
        assert (
            sorted(
                map(
                    tuple,
                    table.attach(doubled_df).select("row.key", "double").collect(),
                )
            )
            == expected
        )
