"""Tests for streaming jobs with duplicate rows, late data, restarts and crashes."""

import json
from datetime import datetime, timedelta
from hashlib import sha256

import pytest
from pyspark.errors import StreamingQueryException

from pixelvet.plans import streams
from pixelvet.runtime import create_literal_df
from pixelvet.sources.checkpoints import load_released_models
from pixelvet.sources.keyed_table import KeyedTable
from pixelvet.sources.tables import SCHEMAS, read_table, table_path
from pixelvet.streaming import inbox, logs, outputs
from pixelvet.streaming.live import read_landing
from tests.support import inference, plain
from tests.support.awkward import CLASSES
from tests.support.compare import assert_same, read_json_rows, read_table_rows

DAY = datetime(2025, 2, 1)


@pytest.fixture
def feed(spark, tmp_path):
    """Provide a helper that appends rows to the landing directory and restarts a job on its existing output.

    The helper returns the job and its completed streaming query.
    """

    def append_and_run(table, job, rows, **options):
        create_literal_df(spark, rows, SCHEMAS[table]).coalesce(1).write.mode(
            "append"
        ).parquet(f"{tmp_path}/landing")
        stream = job(
            read_landing(spark, f"{tmp_path}/landing", table),
            f"{tmp_path}/out",
            **options,
        )
        return stream, stream.catch_up()

    return append_and_run


def expected_deliveries(data_dir):
    rows = (
        row
        for row in read_table_rows(data_dir, "inbox_files")
        if plain.is_image(row) and row["content"] is not None
    )
    return [
        row
        | {
            "sha256": sha256(row["content"]).hexdigest(),
            "file_size_bytes": len(row["content"]),
            "sent_day": row["sent_at"].date(),
        }
        for row in rows
    ]


@pytest.mark.parametrize(
    ("query", "key_columns"),
    [(streams.stream_duplicate_filter, 1), (streams.stream_duplicate_filter_daily, 2)],
)
def test_deduplication_keeps_one_input_delivery_per_key(
    spark, data_dir, query, key_columns
):
    deduplicated_df = query(spark, data_dir)
    deliveries = {
        tuple(row[name] for name in deduplicated_df.columns)
        for row in expected_deliveries(data_dir)
    }
    rows = deduplicated_df.collect()
    assert set(rows) <= deliveries
    assert sorted(row[:key_columns] for row in rows) == sorted(
        {row[:key_columns] for row in deliveries}
    )


def test_multi_file_table_is_streamed_without_copying(spark, awkward_tables, tmp_path):
    read_table(spark, awkward_tables, "inbox_files").repartition(6).write.parquet(
        table_path(tmp_path, "inbox_files")
    )
    rows = streams.stream_duplicate_filter(spark, tmp_path, f"{tmp_path}/out").collect()
    assert sorted(row.sha256 for row in rows) == sorted(
        {row["sha256"] for row in expected_deliveries(awkward_tables)}
    )
    assert len(list((tmp_path / "out/progress/commits").glob("[0-9]"))) == 3
    assert not (tmp_path / "out/landing").exists()


def test_deduplication_keeps_row_from_earliest_batch_regardless_of_age(feed):
    feed("inbox_files", inbox.distinct_files, [(5, None, "a.png", b"x", DAY)])
    second_batch = [
        (1, None, "b.png", b"x", DAY + timedelta(days=400)),
        (2, None, "c.png", b"", DAY - timedelta(days=400)),
    ]
    stream, _ = feed("inbox_files", inbox.distinct_files, second_batch)
    assert dict(stream.read().select("delivery_id", "content").collect()) == {
        5: b"x",
        2: b"",
    }


def test_daily_deduplication_keeps_late_rows_and_evicts_expired_state(feed):
    def run_batch(*deliveries):
        rows = [
            (delivery_id, None, "a.png", content, DAY + timedelta(days=day))
            for delivery_id, content, day in deliveries
        ]
        stream, query = feed("inbox_files", inbox.distinct_files_per_day, rows)
        return stream, query.lastProgress["stateOperators"][0]["numRowsTotal"]

    assert run_batch((1, b"x", 0), (2, b"x", 3))[1] == 2
    assert run_batch((3, b"x", 0.5), (4, b"y", 0))[1] == 3
    stream, num_state_rows = run_batch((5, b"x", 30))
    assert num_state_rows == 1
    assert sorted(row.delivery_id for row in stream.read().collect()) == [1, 2, 4, 5]


def test_crash_after_upsert_does_not_lose_or_duplicate_rows(feed, monkeypatch):
    def make_row(index, label, days=0):
        return 1, 1, "val", index, None, label, [0.0, 1.0], DAY + timedelta(days=days)

    def upsert_and_crash(table, rows, original_upsert=KeyedTable.upsert):
        original_upsert(table, rows)
        raise ConnectionError("the application died")

    stream, _ = feed(
        "model_outputs",
        outputs.running_metrics,
        [make_row(0, 1), make_row(0, 1)],
        num_classes=2,
    )
    assert stream.read().select("samples_seen", "running_accuracy").collect() == [
        (1, 1.0)
    ]
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="died"
    ):
        patch.setattr(KeyedTable, "upsert", upsert_and_crash)
        feed(
            "model_outputs",
            outputs.running_metrics,
            [make_row(0, 1), make_row(1, 0, days=50)],
            num_classes=2,
        )
    stream, _ = feed(
        "model_outputs",
        outputs.running_metrics,
        [make_row(2, 1, days=-50), make_row(3, 1)],
        num_classes=2,
    )
    assert stream.read().select(
        "samples_seen", "running_accuracy", "last_logged_at"
    ).collect() == [(4, 0.75, DAY + timedelta(days=50))]


def make_log_line(run_id, line_no, epoch, score):
    return run_id, line_no, json.dumps({"epoch": epoch, "val_f1_macro": score}), DAY


def test_combined_log_is_append_only(feed, tmp_path):
    # Synthetic non-JSON log line that simulates a worker crash.
    malformed_line = (1, 1, "worker lost", DAY)
    feed("epoch_log", logs.combined_log, [make_log_line(1, 0, 1, 0.5), malformed_line])
    existing_files = {
        part_file: part_file.read_bytes()
        for part_file in (tmp_path / "out/log").glob("kind=*/part-*")
    }
    stream, _ = feed(
        "epoch_log",
        logs.combined_log,
        [make_log_line(1, 0, 1, 0.5), malformed_line, make_log_line(1, 2, 1, None)],
    )
    assert all(
        part_file.read_bytes() == content
        for part_file, content in existing_files.items()
    )
    assert dict(stream.read().select("line_no", "val_f1_macro").collect()) == {
        0: 0.5,
        2: None,
    }
    assert stream.read().count() == 2
    assert [
        row["line_text"] for row in read_json_rows(tmp_path / "out/log/kind=quarantine")
    ] == ["worker lost"]


def test_detects_run_restart_from_late_log_line(feed):
    stream, _ = feed(
        "epoch_log",
        logs.standings,
        [
            make_log_line(1, 0, 1, 0.9),
            make_log_line(1, 2, 2, 0.3),
            make_log_line(2, 0, 1, None),
        ],
        patience=1,
    )
    assert sorted(stream.read().collect()) == [
        (1, 1, 2, 1, 0.9, 1, True),
        (2, 1, 1, 0, -1, 1, True),
    ]
    feed("epoch_log", logs.standings, [(3, 0, "", DAY)], patience=1)
    stream, _ = feed(
        "epoch_log", logs.standings, [make_log_line(1, 1, 1, 0.2)], patience=1
    )
    assert sorted(stream.read().collect()) == [
        (1, 2, 2, 2, 0.3, 0, False),
        (2, 1, 1, 0, -1, 1, True),
    ]


def test_inference_keeps_latest_scored_delivery_per_path(spark, data_dir):
    predictions_df = streams.stream_inbox_inference(spark, data_dir)
    sorted_deliveries = sorted(
        inference.scored_deliveries(data_dir),
        key=lambda row: (row["sent_at"], row["delivery_id"]),
    )
    assert_same(
        predictions_df,
        {
            row["relative_path"]: {name: row[name] for name in predictions_df.columns}
            for row in sorted_deliveries
        }.values(),
    )


def test_unscorable_deliveries_are_quarantined_once(
    spark, feed, awkward_tables, tmp_path
):
    models = load_released_models(
        read_table(spark, awkward_tables, "checkpoints"), CLASSES
    )
    for _ in range(2):
        stream, _ = feed(
            "inbox_files",
            inbox.latest_predictions,
            [(1, 1, "a.png", None, DAY)],
            models=models,
        )
    [quarantined_row] = (
        KeyedTable(spark, f"{tmp_path}/out/quarantine", ["delivery_id"], ["sent_at"])
        .read()
        .collect()
    )
    assert stream.read().isEmpty()
    assert quarantined_row.reason == "the content is missing"
