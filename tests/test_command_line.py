"""End-to-end CLI tests that run against files on disk."""

import json
from pathlib import Path

import pytest

from pixelvet import cli
from pixelvet.sources.releases import latest_release
from tests.support import plain
from tests.support.compare import read_json_rows
from tests.support.synthetic import write_patch_dataset


def test_pipeline_runs_end_to_end_from_audit_to_explain(spark, tmp_path):
    write_patch_dataset(tmp_path)
    for row in plain.samples(tmp_path)[:120]:
        target = tmp_path / "raw" / row["class_name"] / plain.get_file_name(row)
        target.parent.mkdir(parents=True, exist_ok=True)
        target.write_bytes(row["content"])
    (tmp_path / "run.yaml").write_text(
        "model: {name: linear}\ndata: {image_size: 8}\ntraining: {epochs: 3, optimizer: sgd, learning_rate: 1e-2}\n"
    )

    def run(command, output):
        cli.main(
            [
                *command.replace("@", f"{tmp_path}/").split(),
                "--output",
                f"{tmp_path}/{output}",
            ]
        )
        return tmp_path / output

    def read_report(output_dir, name):
        return read_json_rows(Path(latest_release(spark, output_dir)) / name)

    checkpoint_arg = "--checkpoint @run/checkpoints/best.npz"
    image_path = "@raw/left/1.bmp"
    [audit] = read_report(run("audit --input @raw --check-images", "audit"), "summary")
    assert (audit["total_image_files"], audit["corrupted_or_unreadable_images"]) == (
        120,
        1,
    )
    [split_summary] = read_report(
        run("curate --input @raw --ratios 0.6 0.2 0.2", "dataset"), "split_summary"
    )
    assert [split_summary["splits"][name]["num_images"] for name in plain.SPLITS] == [
        71,
        24,
        24,
    ]
    test_metrics = json.loads(
        (
            run("train --input @dataset --config @run.yaml", "run")
            / "test_metrics.json"
        ).read_text()
    )
    [evaluation] = read_report(
        run(f"evaluate --input @dataset {checkpoint_arg}", "evaluation"), "metrics_json"
    )
    assert evaluation["metrics"] == pytest.approx(test_metrics)
    assert test_metrics["accuracy"] > 0.9
    assert evaluation["checkpoint_metadata"]["settings"]["img_size"] == 8
    [prediction] = read_report(
        run(f"infer --image {image_path} {checkpoint_arg} --top-k 2", "inference"),
        "predictions_json",
    )
    explanation_dir = run(
        f"explain --input {image_path} {checkpoint_arg} --target-class 2", "explanation"
    )
    [explanation] = read_report(explanation_dir, "summaries")
    assert (
        prediction["predicted_class"] == explanation["predicted_class_name"] == "left"
    )
    assert explanation["target_class_name"] == "top"
    assert (explanation["image_path"], explanation["model_name"]) == ("1.bmp", "linear")
    assert explanation["has_gradcam"]
    assert explanation["has_saliency"]


def test_named_query_writes_parquet(spark, awkward_tables, tmp_path):
    cli.main(
        [
            "query",
            "extension_counts",
            "--tables",
            awkward_tables,
            "--output",
            str(tmp_path),
        ]
    )
    assert (
        dict(
            spark.read.parquet(
                f"{latest_release(spark, tmp_path)}/extension_counts.parquet"
            ).collect()
        )[".gz"]
        == 1
    )


def test_query_writes_reports_alongside_results(spark, awkward_tables, tmp_path):
    cli.main(
        [
            "query",
            "training_summary",
            "--tables",
            awkward_tables,
            "--output",
            str(tmp_path),
        ]
    )
    release = latest_release(spark, tmp_path)
    summaries = read_json_rows(
        Path(latest_release(spark, f"{release}/job"), "summaries")
    )
    assert (
        len(summaries)
        == spark.read.parquet(f"{release}/training_summary.parquet").count()
        > 0
    )


def test_follow_processes_available_landing_files(spark, awkward_tables, tmp_path):
    spark.read.parquet(f"{awkward_tables}/inbox_files.parquet").write.parquet(
        f"{tmp_path}/landing"
    )
    path_args = ["--landing", f"{tmp_path}/landing", "--output", f"{tmp_path}/out"]
    with pytest.raises(ValueError, match="needs a checkpoint"):
        cli.main(["follow", "latest-predictions", *path_args])
    cli.main(["follow", "distinct-files", *path_args])
    accepted_df = spark.read.parquet(f"{tmp_path}/out/accepted.parquet")
    assert accepted_df.count() == accepted_df.select("content").distinct().count() > 0


def test_help_lists_queries(capsys):
    with pytest.raises(SystemExit):
        cli.main(["query", "--help"])
    assert "global_metrics: Loss, accuracy" in capsys.readouterr().out
