"""Tests for run configs, result sheets, and log analyses that depend on run settings."""

import csv
import io
import math
from collections import Counter, defaultdict
from dataclasses import asdict
from statistics import fmean

import pytest

from pixelvet.jobs import reports
from pixelvet.learning.control import LearningRateScheduler
from pixelvet.operators.metrics import COMPARISON_METRICS
from pixelvet.plans import evaluation, runs, runs_sql
from pixelvet.sources import configs, sheets
from pixelvet.sources.configs import RunSettings
from pixelvet.sources.releases import latest_release
from pixelvet.sources.tables import read_table
from tests.support import plain
from tests.support.compare import (
    assert_same,
    read_csv_rows,
    read_json_rows,
    collect_rows,
    run_sql,
    read_table_rows,
)


def load_run_settings(data_dir):
    settings_by_run = {}
    for row in read_table_rows(data_dir, "run_configs"):
        try:
            document = configs.parse_document(
                plain.get_extension({"relative_path": row["file_name"]}),
                row["config_text"],
            )
        except configs.ConfigError:
            continue
        settings_by_run[row["run_id"]] = RunSettings(
            **configs.resolve_settings(document)
        )
    return settings_by_run


def logged_runs(data_dir):
    """Return (run ID, settings, ordered last-attempt records) for each run with both settings and log records."""
    settings_by_run = load_run_settings(data_dir)
    records_by_run = defaultdict(list)
    for record in run_sql(
        data_dir,
        f"FROM ({runs_sql.LOG_RECORDS}) WHERE is_last_attempt ORDER BY line_no",
    ):
        records_by_run[record["run_id"]].append(record)
    return [
        (run_id, settings_by_run[run_id], records_by_run[run_id])
        for run_id in records_by_run
        if run_id in settings_by_run
    ]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (
            "",
            {
                "epochs": 30,
                "img_size": 224,
                "model_name": "efficientnet_b7",
                "use_class_weights": True,
            },
        ),
        (
            "epochs: 3\ntraining: {epochs: 4, batch_size: 5}",
            {"epochs": 3, "batch_size": 5},
        ),
        (
            "seed:\nexperiment: {seed: 7, experiment_name: x}",
            {"seed": None, "experiment_name": "classification_experiment"},
        ),
        ("image_size: 8\ndata: {image_size: null}", {"img_size": None}),
        (
            "image_size: 8\ndata: shared\nmodel: resnet18",
            {"img_size": 8, "model_name": "efficientnet_b7"},
        ),
        (
            "training: {mixed_precision: false}\nmodel: {pretrained: no}",
            {"use_amp": False, "use_pretrained": False},
        ),
        (
            "learning_rate: 1e-3\nbatch_size: ' 12 '\nepochs: 4.0",
            {"learning_rate": 0.001, "batch_size": 12, "epochs": 4},
        ),
        (
            "epochs: '30.0'\nbatch_size: 3e1\nseed: '2.5'",
            {"epochs": 30, "batch_size": 30, "seed": None},
        ),
        (
            "epochs: true\nbatch_size: 2.5\nimg_size: 3000000000",
            {"epochs": None, "batch_size": None, "img_size": None},
        ),
        (
            "dropout: .nan\nuse_amp: 1\noptimizer: 5\nseed: [1]",
            {"dropout": None, "use_amp": None, "optimizer": None, "seed": None},
        ),
        (
            "seed: 9007199254740993\nmodel_name: ' Mixed-Case '",
            {"seed": 9007199254740993, "model_name": " Mixed-Case "},
        ),
    ],
)
def test_settings_precedence_is_top_level_then_section_then_default(text, expected):
    assert (
        expected.items()
        <= configs.resolve_settings(configs.parse_document(".yaml", text)).items()
    )


def test_configs_resolve_or_are_quarantined(spark, data_dir, tmp_path):
    configs_df = read_table(spark, data_dir, "run_configs")
    settings_by_run = load_run_settings(data_dir)
    assert_same(
        reports.resolve_configs(configs_df, tmp_path),
        (
            {"run_id": run_id, **asdict(settings)}
            for run_id, settings in settings_by_run.items()
        ),
    )
    quarantine_df = spark.read.parquet(
        f"{latest_release(spark, tmp_path)}/quarantine"
    ).filter("reason != ''")
    assert quarantine_df.count() == configs_df.count() - len(settings_by_run)


def test_config_validation_reports_first_error(spark, awkward_tables):
    configs_df = read_table(spark, awkward_tables, "run_configs")
    statuses_df = runs.config_validation(spark, awkward_tables).join(
        configs_df, "run_id"
    )
    assert dict(
        statuses_df.filter("status != 'ok'").select("file_name", "status").collect()
    ) == {
        **dict.fromkeys(["other.toml", ".json"], "unsupported_format"),
        **dict.fromkeys(
            ["empty.json", "list.json", "cut.yaml", "date.yaml", "missing.yaml"],
            "unreadable",
        ),
        **dict.fromkeys(["growing.json", "null.yaml", "types.json"], "missing_number"),
        "model.json": "unsupported_model",
        "optimizer.json": "unsupported_optimizer",
        "scheduler.json": "unsupported_scheduler",
        "metric.yaml": "unknown_metric",
    }


def test_run_names_and_collision_counts(spark, awkward_dir):
    rows_by_run = {
        row.run_id: row[1:] for row in runs.run_names(spark, awkward_dir).collect()
    }
    assert rows_by_run[4] == (
        "classification_experiment__cnn-transformer__12px_seed42",
        1,
        "efficientnet_v2_transformer",
    )
    assert rows_by_run[5] == (
        "étude_1_efficientnet_b7_224px_seed42",
        1,
        "efficientnet_b7",
    )
    assert rows_by_run[10] == (None, None, "efficientnet_b7")
    assert rows_by_run[12][2] is None
    name_counts = Counter(name for name, _, _ in rows_by_run.values() if name)
    assert rows_by_run.keys() == load_run_settings(awkward_dir).keys()
    assert max(name_counts.values()) > 5
    assert all(
        count == name_counts.get(name) for name, count, _ in rows_by_run.values()
    )


def test_summaries_apply_per_run_early_stopping_settings(spark, data_dir, tmp_path):
    def build_summary(run_id, settings, records):
        best_score = -1.0
        best_epoch = 0
        bad_epochs = 0
        epoch_times = []
        stopped_early = False
        for record in records:
            epoch_times.append(record["epoch_time_seconds"] or 0.0)
            score = record.get(f"val_{settings.monitor_metric}")
            bad_epochs += 1
            if score is not None and score > best_score:
                best_score = score
                best_epoch = record["epoch"]
                bad_epochs = 0
            if (
                stopped_early := settings.early_stopping_patience is not None
                and bad_epochs >= settings.early_stopping_patience
            ):
                break
        return {
            "run_id": run_id,
            "model_name": settings.model_name,
            "monitor_metric": settings.monitor_metric,
            "epochs_requested": settings.epochs,
            "epochs_completed": len(epoch_times),
            "stopped_early": stopped_early,
            "best_epoch": best_epoch,
            "best_validation_score": best_score,
            "total_seconds": round(sum(epoch_times), 2),
        }

    expected = [build_summary(*run) for run in logged_runs(data_dir)]
    tables = (
        read_table(spark, data_dir, name) for name in ("epoch_log", "run_configs")
    )
    assert_same(reports.summarize_runs(*tables, tmp_path), expected)
    assert_same(
        read_json_rows(f"{latest_release(spark, tmp_path)}/summaries"), expected
    )


def test_plateau_replay_matches_sequential_reference_and_training_scheduler(
    spark, data_dir
):
    expected = []
    for run_id, settings, records in logged_runs(data_dir):
        if (settings.scheduler or "").lower() not in ("plateau", "reduce_on_plateau"):
            continue
        lr = settings.learning_rate
        best_score = None
        bad_epochs = 0
        scheduler = LearningRateScheduler(settings)
        for record in records:
            score = record.get(f"val_{settings.monitor_metric}")
            lr_used = lr
            best_score, bad_epochs = (
                (score, 0)
                if score is not None
                and (best_score is None or score > best_score * 1.0001)
                else (best_score, bad_epochs + 1)
            )
            if bad_epochs > settings.scheduler_patience:
                reduced_lr = lr * settings.scheduler_factor
                bad_epochs = 0
                lr = reduced_lr if lr - reduced_lr > 1e-8 else lr
            expected.append(
                {
                    "run_id": run_id,
                    "epoch": record["epoch"],
                    "rate_used": lr_used,
                    "rate_after": lr,
                    "reduced": lr < lr_used,
                    "bad_epochs": bad_epochs,
                }
            )
            scheduler.finish_epoch(record["epoch"], score)
            assert scheduler.rate == lr
    assert any(row["reduced"] for row in expected)
    assert_same(
        runs.plateau_schedule_replay(spark, data_dir), expected, ["run_id", "epoch"]
    )


def test_cosine_schedule_matches_training_scheduler(spark, data_dir):
    expected = []
    for run_id, settings in load_run_settings(data_dir).items():
        if (settings.scheduler or "").lower() in (
            "cosine",
            "cosine_annealing",
        ) and settings.epochs:
            scheduler = LearningRateScheduler(settings)
            for epoch in range(1, settings.epochs + 1):
                lr_used = scheduler.rate
                scheduler.finish_epoch(epoch, None)
                expected.append(
                    {
                        "run_id": run_id,
                        "epoch": epoch,
                        "rate_used": lr_used,
                        "rate_after": scheduler.rate,
                    }
                )
                if 2 * epoch == settings.epochs:
                    assert 2 * scheduler.rate == pytest.approx(
                        settings.learning_rate + settings.min_learning_rate
                    )
            assert scheduler.rate == settings.min_learning_rate
    assert_same(runs.cosine_schedule(spark, data_dir), expected)


def test_best_run_per_model(spark, data_dir):
    architectures = dict(
        runs.run_names(spark, data_dir).select("run_id", "architecture").collect()
    )
    sweeps = defaultdict(list)
    for run_id, settings, records in logged_runs(data_dir):
        epoch_scores = [
            (record["val_f1_macro"], -run_id, -record["epoch"])
            for record in records
            if record["val_f1_macro"] is not None
        ]
        if epoch_scores and architectures[run_id] and settings.img_size is not None:
            sweeps[architectures[run_id], settings.img_size].append(max(epoch_scores))
    expected = (
        {
            "architecture": name,
            "img_size": size,
            "num_runs": len(run_results),
            "mean_score": fmean(result[0] for result in run_results),
        }
        | {
            "best_run_id": -max(run_results)[1],
            "best_score": max(run_results)[0],
            "best_epoch": -max(run_results)[2],
        }
        for (name, size), run_results in sweeps.items()
    )
    assert_same(runs.best_run_per_model(spark, data_dir), expected)


def test_every_distinct_log_line_is_ingested_or_quarantined(
    spark, awkward_tables, tmp_path
):
    log_df = read_table(spark, awkward_tables, "epoch_log")
    records = collect_rows(reports.ingest_logs(log_df, tmp_path))
    release_dir = latest_release(spark, tmp_path)
    assert (
        len(records) + spark.read.parquet(f"{release_dir}/quarantine").count()
        == log_df.distinct().count()
    )
    history_keys = [
        (int(row["run_id"]), int(row["epoch"]))
        for row in read_csv_rows(f"{release_dir}/history")
    ]
    assert sorted(history_keys) == sorted(
        (row["run_id"], row["epoch"]) for row in records if row["is_last_attempt"]
    )


def test_result_sheets_merge_by_header_name(spark, data_dir):
    def parse_number(text, numeric_type):
        try:
            return numeric_type(text) if math.isfinite(numeric_type(text)) else None
        except (TypeError, ValueError):
            return None

    expected = []
    aliases = {"macro_f1": "f1_macro", "recall_macro": "sensitivity_macro"}
    for sheet in read_table_rows(data_dir, "result_sheets"):
        rows = [
            row
            for row in csv.reader(io.StringIO(sheet["csv_text"] or "", newline=""))
            if row
        ]
        for record_no, row in enumerate(rows[1:], start=1):
            cells = dict(
                reversed(
                    [
                        (aliases.get(name, name), cell or None)
                        for name, cell in zip(rows[0], row)
                    ]
                )
            )
            expected.append(
                {
                    "sheet_id": sheet["sheet_id"],
                    "record_no": record_no,
                    "model": cells.get("model"),
                }
                | {"input_size": parse_number(cells.get("input_size"), int)}
                | {
                    name: parse_number(cells.get(name), float)
                    for name in COMPARISON_METRICS
                }
                | {"notes": cells.get("notes")}
            )
    assert_same(evaluation.reported_results_merge(spark, data_dir), expected)


def test_sheets_can_be_read_from_csv_files(spark, tmp_path):
    (tmp_path / "ours.csv").write_text("model,macro_f1\na,0.5\n")
    (tmp_path / "theirs.csv").write_text("f1_macro,model\n0.25,b\n")
    merged_df = sheets.parse_reported_results(sheets.read_sheets(spark, tmp_path))
    assert dict(merged_df.select("model", "f1_macro").collect()) == {
        "a": 0.5,
        "b": 0.25,
    }
