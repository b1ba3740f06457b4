from collections import defaultdict
from fractions import Fraction
from pathlib import Path

import numpy as np
import pytest

from pixelvet.jobs.explain import explain_images
from pixelvet.plans import explanations, runs
from pixelvet.sources.releases import latest_release
from pixelvet.sources.tables import read_classes, table_path
from tests.support import pictures, plain
from tests.support.compare import (
    assert_same,
    read_json_rows,
    collect_rows,
    read_table_rows,
)


def reference_heatmap(capture):
    """Compute Grad-CAM with exact fractions and resize it bilinearly; return ``None`` for an invalid layer."""
    shape = [
        (capture["layer"] or {}).get(dim) or 0
        for dim in ("channels", "height", "width")
    ]
    tensors = [capture["activations"], capture["gradients"]]
    if min(shape) < 1 or not all(
        plain.is_finite_list(values, np.prod(shape)) for values in tensors
    ):
        return None
    activations, gradients = (
        np.reshape(list(map(Fraction, values)), shape) for values in tensors
    )
    weighted = (
        activation * gradient.sum() / gradient.size
        for activation, gradient in zip(activations, gradients)
    )
    heatmap = sum(weighted).astype(float).clip(0)
    for _ in range(2):
        positions = (np.arange(capture["img_size"]) + 0.5) * len(heatmap) / capture[
            "img_size"
        ] - 0.5
        heatmap = np.array(
            [np.interp(positions, range(len(column)), column) for column in heatmap.T]
        )
    return (heatmap - heatmap.min()) / (np.ptp(heatmap) or 1)


def get_target_class(capture):
    logits = capture["logits"]
    target = capture["target_class"]
    if not plain.is_finite_list(logits) or target not in (None, *range(len(logits))):
        return None
    return logits.index(max(logits)) if target is None else target


def load_captures_with_heatmaps(data_dir):
    captures = read_table_rows(data_dir, "layer_captures")
    return [
        (capture, heatmap)
        for capture in captures
        if (heatmap := reference_heatmap(capture)) is not None
    ]


def test_gradcam(spark, data_dir):
    expected = (
        {
            "capture_id": row["capture_id"],
            "img_size": row["img_size"],
            "heatmap": heatmap,
        }
        for row, heatmap in load_captures_with_heatmaps(data_dir)
    )
    assert_same(explanations.gradcam_heatmaps(spark, data_dir), expected)


def test_overlays(spark, data_dir):
    content_by_id = {
        row["file_id"]: row["content"]
        for row in read_table_rows(data_dir, "split_files")
    }
    expected = []
    for capture, heatmap in load_captures_with_heatmaps(data_dir):
        if (
            image := pictures.decode(content_by_id.get(capture["file_id"]))
        ) is not None:
            red = np.interp(heatmap, [0.35, 0.66, 0.89, 1], [0, 1, 1, 0.5])
            green = np.interp(heatmap, [0.125, 0.375, 0.64, 0.91], [0, 1, 1, 0])
            blue = np.interp(heatmap, [0, 0.11, 0.34, 0.65], [0.5, 1, 1, 0])
            background = pictures.resize(
                image, len(heatmap), pictures.cubic_kernel
            ).clip(0, 1)
            metadata = {
                name: capture[name] for name in ("capture_id", "file_id", "img_size")
            }
            expected.append(
                metadata
                | {
                    "overlay_pixels": 0.6 * background
                    + 0.4 * np.dstack([red, green, blue])
                }
            )
    assert_same(explanations.heatmap_overlays(spark, data_dir), expected)


def test_class_mean_heatmaps(spark, data_dir):
    groups = defaultdict(list)
    for capture, heatmap in load_captures_with_heatmaps(data_dir):
        groups[get_target_class(capture), capture["img_size"]].append(heatmap)
    expected = (
        {
            "class_index": index,
            "img_size": size,
            "num_captures": len(maps),
            "mean_heatmap": np.mean(maps, axis=0),
        }
        for (index, size), maps in groups.items()
        if index is not None
    )
    assert_same(explanations.class_mean_heatmaps(spark, data_dir), expected)


def test_explanation_records(spark, data_dir):
    class_names = dict(enumerate(read_classes(spark, data_dir)))
    saliency = dict(
        explanations.saliency_maps(spark, data_dir).drop("img_size").collect()
    )

    def expected_record(capture):
        probabilities = plain.softmax(capture["logits"])
        predicted = int(np.argmax(capture["logits"]))
        top_indices = sorted(
            range(len(probabilities)),
            key=lambda index: (probabilities[index], index),
            reverse=True,
        )[:5]
        return {
            "capture_id": capture["capture_id"],
            "predicted_class_index": predicted,
            "predicted_class_name": class_names.get(predicted, str(predicted)),
            "target_class_index": capture["target_class"],
            "target_class_name": class_names.get(capture["target_class"]),
            "explained_class_index": get_target_class(capture),
            "top_predictions": [
                {
                    "class_index": index,
                    "class_name": class_names.get(index, str(index)),
                    "probability": probabilities[index],
                }
                for index in top_indices
            ],
            "gradcam": reference_heatmap(capture),
            "saliency": saliency.get(capture["capture_id"]),
        }

    valid_captures = (
        capture
        for capture in read_table_rows(data_dir, "layer_captures")
        if get_target_class(capture) is not None
    )
    assert_same(
        explanations.explain_images_job(spark, data_dir),
        map(expected_record, valid_captures),
    )


def test_explain_job_writes_images_summaries_and_quarantine(
    spark, awkward_tables, tmp_path
):
    files_path = table_path(awkward_tables, "split_files")
    captures_path = table_path(awkward_tables, "layer_captures")
    with pytest.raises(ValueError, match="exactly one"):
        explain_images(spark, files_path, tmp_path)
    records = explain_images(
        spark, files_path, tmp_path, captures=captures_path, saliency=False
    ).collect()
    release = Path(latest_release(spark, tmp_path))
    assert all(record.saliency is None for record in records)
    summary_ids = [row["capture_id"] for row in read_json_rows(release / "summaries")]
    assert sorted(summary_ids) == sorted(row.capture_id for row in records)
    assert spark.read.parquet(f"{release}/quarantine").count() == spark.read.parquet(
        captures_path
    ).count() - len(records)
    rendered_ids = [
        row.capture_id
        for row in spark.read.parquet(f"{release}/heatmaps").collect()
        if pictures.decode(row.gradcam) is not None
    ]
    assert sorted(rendered_ids) == sorted(
        record.capture_id for record in records if record.gradcam
    )

    expected_pixels = dict(
        explanations.heatmap_overlays(spark, awkward_tables)
        .select("capture_id", "overlay_pixels")
        .collect()
    )
    overlays = spark.read.parquet(f"{release}/overlays").collect()
    assert {row.capture_id for row in overlays} == expected_pixels.keys() & set(
        rendered_ids
    )
    for row in overlays:
        assert pictures.decode(row.overlay).ravel() / 255 == pytest.approx(
            expected_pixels[row.capture_id], abs=0.002
        )
        assert (
            pictures.decode(row.panel)[:, 2 * row.img_size :]
            == pictures.decode(row.overlay)
        ).all()


def test_records_include_image_path_model_name_and_output_flags(
    spark, data_dir, tmp_path
):
    captures = {
        row["capture_id"]: row for row in read_table_rows(data_dir, "layer_captures")
    }
    files = {row["file_id"]: row for row in read_table_rows(data_dir, "split_files")}
    model_names = dict(
        runs.resolve_run_configs(spark, data_dir)
        .select("run_id", "model_name")
        .collect()
    )

    def expected_record(explanation):
        capture = captures[explanation["capture_id"]]
        image = files.get(capture["file_id"], {"relative_path": None, "content": b""})
        return explanation | {
            "image_path": image["relative_path"],
            "model_name": model_names.get(capture["run_id"]),
            "image_size": capture["img_size"],
            "confidence": float(plain.softmax(np.array(capture["logits"])).max()),
            "has_gradcam": explanation["gradcam"] is not None,
            "has_overlay": explanation["gradcam"] is not None
            and pictures.decode(image["content"]) is not None,
            "has_saliency": explanation["saliency"] is not None,
        }

    actual_df = explanations.explanation_records(spark, data_dir, tmp_path)
    expected = list(
        map(
            expected_record,
            collect_rows(explanations.explain_images_job(spark, data_dir)),
        )
    )
    written = read_json_rows(Path(latest_release(spark, tmp_path), "summaries"))
    for rows in (expected, written):
        assert_same(
            actual_df, ({name: row[name] for name in actual_df.columns} for row in rows)
        )
