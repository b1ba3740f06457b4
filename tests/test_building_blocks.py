"""Tests for the core ordering, join, text parsing and storage utilities."""

import csv
import io
import json
import math
import random
import subprocess
import sys
from itertools import groupby
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from pixelvet.functions import numbers, paths, scores, text
from pixelvet.learning.control import EarlyStopping
from pixelvet.operators import groups
from pixelvet.operators.joins import broadcast_if_small, salted_lookup_join, prefilter
from pixelvet.operators.ordering import with_position, with_running
from pixelvet.runtime import (
    collect_bounded,
    create_literal_df,
    broadcast_with_code,
    get_shared_dir,
)
from pixelvet.sources.keyed_table import KeyedTable
from pixelvet.sources.releases import list_complete_releases, latest_release, publish
from pixelvet.sources.reports import read_csv, write_csv
from pixelvet.sources.storage import Location
from tests.support.compare import assert_same, read_csv_rows, collect_rows

_RANDOM = random.Random(1)
SKEWED_ROWS = [
    (
        _RANDOM.choice(["hot", "hot", "warm", f"cold{n}"]),
        n,
        _RANDOM.choice([None, *range(50)]),
    )
    for n in range(300)
]


@pytest.fixture
def skewed(spark):
    return create_literal_df(
        spark,
        _RANDOM.sample(SKEWED_ROWS, len(SKEWED_ROWS)),
        "key STRING, id BIGINT, value BIGINT",
    )


def test_positions_are_consecutive_across_partitions(skewed):
    expected = {
        row[1]: position
        for _, group in groupby(
            sorted(SKEWED_ROWS, key=lambda row: (row[0], -row[1])),
            key=lambda row: row[0],
        )
        for position, row in enumerate(group)
    }
    assert (
        dict(
            with_position(skewed, ["key"], [F.desc("id")], "place")
            .select("id", "place")
            .collect()
        )
        == expected
    )


@pytest.mark.parametrize("block_rows", [None, 1, 7, 1000])
def test_running_totals_are_independent_of_block_size(skewed, block_rows):
    def expected_totals(key, row_id):
        non_null = [
            (other_id, value)
            for group, other_id, value in SKEWED_ROWS
            if group == key and value is not None
        ]
        preceding = [value for other_id, value in non_null if other_id < row_id]
        return {
            "sum": sum(preceding),
            "max": max(preceding, default=None),
            "all": sum(v for _, v in non_null) if non_null else None,
        }

    block = block_rows and F.expr(f"id DIV {block_rows}")
    value = F.col("value")
    totals_df = with_running(
        skewed,
        ["key"],
        ["id"],
        block,
        sum_before={"sum": value},
        max_before={"max": value},
        sum_overall={"all": value},
    )
    assert_same(
        totals_df.drop("key", "value"),
        (
            {"id": row_id, **expected_totals(key, row_id)}
            for key, row_id, _ in SKEWED_ROWS
        ),
    )


def number_and_sum(rows, keys):
    totals_df = keys.with_running(rows, sum_before={"sum": F.col("value")})
    return keys.with_position(totals_df, [F.desc("id")], "place").withColumn(
        "is_large", F.lit(keys.are_large)
    )


@pytest.mark.parametrize("max_listed", [1, 2], ids=["too many to list", "listed"])
def test_large_groups_switch_strategy_without_changing_results(
    skewed, request, monkeypatch, max_listed
):
    baseline = collect_rows(
        groups.apply_by_group_size(skewed, ["key"], "id", number_and_sum)
    )
    assert not any(row["is_large"] for row in baseline)

    request.getfixturevalue("tiny_limits")
    monkeypatch.setattr(groups, "MAX_LISTED_GROUPS", max_listed)
    expected = (
        row | {"is_large": max_listed == 1 or row["key"] in ("hot", "warm")}
        for row in baseline
    )
    assert_same(
        groups.apply_by_group_size(skewed, ["key"], "id", number_and_sum), expected
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_lookup_join_matches_plain_join(spark, skewed, how):
    lookup_df = spark.range(0, 50, 2).selectExpr("id AS value", "-id AS negated")
    assert_same(
        salted_lookup_join(skewed, lookup_df, ["value"], ["id"], how, rows_per_part=2),
        collect_rows(skewed.join(lookup_df, "value", how)),
    )


@pytest.mark.parametrize("hot_key", ["1L", "bigint(NULL)"])
def test_salted_lookup_join_distributes_hot_key_across_partitions(
    spark, fixed_partitions, hot_key
):
    skewed_df = spark.range(4_000).selectExpr("id", f"if(id > 0, {hot_key}, 0) AS key")
    joined_df = salted_lookup_join(
        skewed_df,
        spark.range(3).selectExpr("id AS key", "id AS found"),
        ["key"],
        ["id"],
        "left",
        rows_per_part=20,
    )
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(F.spark_partition_id())
        .agg(F.count("*").alias("count"), F.max("found"))
        .collect()
    ]
    assert sum(partition_sizes) == 4_000
    assert max(partition_sizes) < 1_600


def test_broadcast_and_collect_respect_row_limits(spark, tiny_limits):
    small_df = spark.range(2)
    large_df = spark.range(3)
    assert broadcast_if_small(large_df) is large_df
    assert broadcast_if_small(small_df) is not small_df
    assert broadcast_if_small(small_df).collect() == small_df.collect()
    with pytest.raises(ValueError, match="at most 2 rows"):
        collect_bounded(large_df, 2, "rows")


def test_broadcast_respects_byte_limit_for_wide_rows(spark, monkeypatch):
    monkeypatch.setattr("pixelvet.operators.joins.MAX_BROADCAST_BYTES", 5_000)
    empty_df, small_df, large_df = (
        spark.range(n).selectExpr("repeat('x', 2000) AS text") for n in (0, 2, 3)
    )
    assert broadcast_if_small(large_df) is large_df
    for df in (empty_df, small_df):
        assert (
            broadcast_df := broadcast_if_small(df)
        ) is not df and broadcast_df.collect() == df.collect()


def test_prefilter_applies_only_for_small_key_sets(spark, tiny_limits):
    df = spark.range(10)
    assert sorted(
        prefilter(df, spark.range(50).selectExpr("id % 2 AS id")).collect()
    ) == [(0,), (1,)]
    assert prefilter(df, spark.range(3)) is df


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    def make_session(master, conf):
        context = SimpleNamespace(
            master=master,
            getCheckpointDir=lambda: None,
            setCheckpointDir=lambda path: None,
        )
        return SimpleNamespace(sparkContext=context, conf=conf)

    assert (
        get_shared_dir(make_session("yarn", {"spark.checkpoint.dir": "hdfs://shared/"}))
        == "hdfs://shared"
    )
    assert get_shared_dir(make_session("local[2]", {}))
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(make_session("yarn", {}))


def test_broadcast_object_unpickles_without_pixelvet_installed(spark):
    broadcast = broadcast_with_code(spark, EarlyStopping(patience=3))
    script = "import pickle, sys; sys.modules['pixelvet'] = None; assert pickle.load(sys.stdin.buffer).should_stop(3)"
    with open(broadcast._path, "rb") as pickle_file:
        subprocess.run([sys.executable, "-c", script], stdin=pickle_file, check=True)


def test_requested_extensions_are_normalized():
    assert paths.normalize_extensions(["PNG", " .jpg ", "png", " "]) == [".jpg", ".png"]
    assert paths.normalize_extensions([]) == sorted(paths.IMAGE_EXTENSIONS)


def test_infers_extension_split_and_class_from_path(spark):
    cases = [
        ("a.PNG", ".png", None, None),
        ("x.d/.png", "", None, "x.d"),
        ("a/b/scan.", "", None, "b"),
        ("train/x.png", ".png", "train", "x.png"),
        ("old/Validation/B/test/x.tar.gz", ".gz", "val", "B"),
        ("training/TEST", "", "test", None),
        ("two\nlines/a.png\n", ".png\n", None, "two\nlines"),
    ]
    files_df = create_literal_df(
        spark, [case[:1] for case in cases], "relative_path STRING"
    )
    assert (
        files_df.select(
            "*", paths.extension(), paths.infer_split(), paths.infer_class()
        ).collect()
        == cases
    )


def test_all_finite_never_returns_null(spark):
    arrays = [
        [1.0, -2.0],
        None,
        [],
        [None],
        [1.0, None],
        [1.0, math.nan],
        [math.inf],
        [-math.inf, 0.0],
    ]
    flags_df = create_literal_df(spark, zip(arrays), "values ARRAY<FLOAT>").select(
        numbers.all_finite("values")
    )
    assert [flag for (flag,) in flags_df.collect()] == [True] + [False] * 7


def test_colliding_probability_column_names_are_disambiguated(spark):
    df = spark.range(1).select(F.lit([0.1, 0.2, 0.3, 0.4]).alias("probabilities"))
    columns = df.select(
        *scores.probability_columns(["Ring mark", "ring-mark", "A/B.c", None])
    ).columns
    assert columns == ["prob_ring_mark-0", "prob_ring_mark-1", "prob_a_b.c", "prob_-3"]


def test_csv_parsing_matches_standard_library(spark):
    texts = [
        "".join(
            _RANDOM.choices(
                ["a", "é ", ",", '"', '""', "\n", "\r\n"], k=_RANDOM.randrange(14)
            )
        )
        for _ in range(3_000)
    ]
    texts.append('"' + 'long ""cell""\n' * 5_000 + '",end')
    cells = F.transform(text.split_csv_records("text"), text.csv_cells)
    for source, parsed in (
        create_literal_df(spark, zip(texts), "text STRING")
        .select("text", cells)
        .collect()
    ):
        assert parsed == [
            record for record in csv.reader(io.StringIO(source, newline="")) if record
        ], repr(source)


def test_json_parsing_matches_standard_library(spark):
    # Fuzz a synthetic record with one random truncation, deletion or insertion per line.
    base_json = '{"note": "a \\"}\\u00e9", "epoch": 12, "loss": NaN, "more": [1, {"epoch": 3}], "loss": -1.5e2}'
    lines = [
        base_json,
        '{"epoch":1,"end":false,"_end":false}',
        '{"epoch":2},{"end":true,"_end":true}] junk',
    ]
    for _ in range(3_000):
        start = _RANDOM.randrange(len(base_json) + 1)
        lines.append(
            base_json[:start]
            + _RANDOM.choice(["", *'{}[]",:0 x'])
            + base_json[start + _RANDOM.choice([0, 1, 5, 99]) :]
        )

    def parse_epoch(line):
        try:
            epoch = json.loads(line)["epoch"]
        except (ValueError, KeyError, TypeError):
            return None
        return epoch if type(epoch) is int else None

    epoch_col = text.from_json_strict(
        "line", "epoch INT, loss DOUBLE, more DOUBLE, note DOUBLE"
    )["epoch"]
    actual = (
        create_literal_df(spark, zip(lines), "line STRING")
        .select("line", epoch_col)
        .collect()
    )
    assert [line for line, epoch in actual if epoch != parse_epoch(line)] == []


def test_csv_reports_preserve_special_characters_and_header(spark, tmp_path):
    df = create_literal_df(
        spark, [(' a, "b"\\\n', 0.1 + 0.2), (None, None)], "name STRING, value DOUBLE"
    )
    write_csv(df, f"{tmp_path}/full")
    write_csv(df.filter("value > 1"), f"{tmp_path}/empty")
    assert_same(read_csv(spark, f"{tmp_path}/full", df.schema), collect_rows(df))
    assert read_csv_rows(tmp_path / "full")[0] == {
        "name": ' a, "b"\\\n',
        "value": repr(0.1 + 0.2),
    }
    assert [part.read_text() for part in (tmp_path / "empty").glob("part-*")] == [
        "name,value\n"
    ]


def test_failed_publish_keeps_previous_release_current(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        latest_release(spark, tmp_path)
    with publish(spark, tmp_path) as first:
        spark.range(1).write.parquet(f"{first}/rows")
    with pytest.raises(KeyboardInterrupt), publish(spark, tmp_path) as second:
        spark.range(2).write.parquet(f"{second}/rows")
        raise KeyboardInterrupt
    assert latest_release(spark, tmp_path) == first
    with publish(spark, tmp_path) as third:
        spark.range(3).write.parquet(f"{third}/rows")
    assert latest_release(spark, tmp_path) == third
    assert spark.read.parquet(f"{first}/rows").count() == 1


def test_releases_are_resolved_without_directory_listing(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        Location, "names", lambda folder: pytest.fail(f"{folder.path} was listed")
    )
    assert not list(list_complete_releases(spark, tmp_path))
    with publish(spark, tmp_path) as release:
        pass
    assert latest_release(spark, tmp_path) == release


def test_upsert_keeps_highest_version_without_rewriting_compacted_loads(
    spark, tmp_path
):
    table = KeyedTable(spark, str(tmp_path), ["key"], ["version"], max_loads=2)
    for batch in (
        [("a", 2, "new"), ("b", 1, "b")],
        [("a", 1, "old")],
        [],
        [("b", 3, None), ("c", 1, "c")],
    ):
        table.upsert(
            create_literal_df(spark, batch, "key STRING, version INT, value STRING")
        )
    assert sorted(table.read().collect()) == [
        ("a", 2, "new"),
        ("b", 3, None),
        ("c", 1, "c"),
    ]
    compacted_load, _ = sorted(
        {path.split("/")[-3] for path in table.read().inputFiles()}
    )

    for version in (4, 5):
        table.upsert(
            create_literal_df(
                spark,
                [("c", version, "later")],
                "key STRING, version INT, value STRING",
            )
        )
    assert sorted(table.read().collect()) == [
        ("a", 2, "new"),
        ("b", 3, None),
        ("c", 5, "later"),
    ]
    assert (
        min(path.split("/")[-3] for path in table.read().inputFiles()) == compacted_load
    )
