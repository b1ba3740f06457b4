"""Tests for the output of the tensor preprocessing jobs and how much of it they rescan."""

import numpy as np
import pytest

from pixelvet.jobs import preprocess
from pixelvet.operators import images
from pixelvet.runtime import create_literal_df
from pixelvet.sources.releases import latest_release
from tests.support import pictures
from tests.support.compare import assert_same, collect_rows

# All files, including the corrupt ones, are synthetic test data.
PNG_BYTES = pictures.png(np.arange(48, dtype=np.uint8).reshape(4, 4, 3))
VALID_FILES = [
    (1, "train/a/twice.png", PNG_BYTES),
    (1, "train/a/twice.png", PNG_BYTES),
    (2, "train/b/same id.png", PNG_BYTES),
    (None, "train/b/no id.png", PNG_BYTES),
]
CORRUPT_FILES = [
    (2, "train/a/cut.png", PNG_BYTES[:20]),
    (3, "train/a/empty.png", b""),
    (3, "train/a/empty.png", b""),
    (4, "train/b/null.png", None),
]
NON_SAMPLE_FILES = [(5, None, PNG_BYTES), (6, "", None), (7, "train/a/notes.txt", b"")]
REJECTION_REASONS = {
    PNG_BYTES[:20]: "the file is cut short",
    b"": "the file is empty",
    None: "the content is missing",
}


@pytest.fixture(
    params=[preprocess.prepare_training_tensors, preprocess.prepare_eval_tensors],
    ids=["train", "eval"],
)
def prepare(request, spark, tmp_path_factory):
    """Provide a function that runs a tensor job on the given files and returns its result and release path."""

    def run_job(files):
        base_dir = tmp_path_factory.mktemp("tensors")
        source_path = f"{base_dir}/files.parquet"
        output_path = f"{base_dir}/output"
        create_literal_df(
            spark, files, "file_id BIGINT, relative_path STRING, content BINARY"
        ).write.parquet(source_path)
        return request.param(spark, source_path, output_path, size=2), latest_release(
            spark, output_path
        )

    return run_job


def test_quarantine_scan_skips_parquet_pages_of_valid_images(prepare, monkeypatch):
    captured_dfs = []
    monkeypatch.setattr(
        preprocess, "write_quarantine", lambda df, _: captured_dfs.append(df)
    )
    prepare(
        [
            (index, f"train/a/{index}.png", PNG_BYTES if index % 1_000 else b"")
            for index in range(5_000)
        ]
    )
    [quarantine_df] = captured_dfs
    assert sorted(row.file_id for row in quarantine_df.collect()) == list(
        range(0, 5_000, 1_000)
    )
    scan = quarantine_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert 5 <= scan.metrics().apply("numOutputRows").value() <= 1_000


def test_tensors_stay_aligned_with_files_across_full_pages_of_corrupt_images(
    prepare, monkeypatch
):
    monkeypatch.setattr(images, "_VALUES_PER_CHUNK", 100)
    valid_files = [
        (grey, f"train/a/{grey}.png", pictures.png(np.full((1, 1, 1), grey, np.uint8)))
        for grey in range(100)
    ]
    corrupt_files = [
        (index, f"train/a/{index}.png", b"") for index in range(100, 5_000)
    ]
    (valid_only_df, _), (mixed_df, _) = prepare(valid_files), prepare(
        valid_files + corrupt_files
    )
    assert_same(mixed_df, collect_rows(valid_only_df), ["file_id"])


@pytest.mark.parametrize("intact", [VALID_FILES, []], ids=["intact", "none intact"])
@pytest.mark.parametrize(
    "damaged", [CORRUPT_FILES, []], ids=["damaged", "none damaged"]
)
def test_every_sample_is_converted_to_tensor_or_quarantined(
    spark, prepare, intact, damaged
):
    tensors_df, release_dir = prepare([*intact, *damaged, *NON_SAMPLE_FILES])
    quarantine_df, stored_df = (
        spark.read.parquet(f"{release_dir}/{name}")
        for name in ("quarantine", "tensors.parquet")
    )
    assert quarantine_df.columns == ["file_id", "relative_path", "reason"]
    assert sorted(quarantine_df.collect()) == [
        (file_id, path, REJECTION_REASONS[content])
        for file_id, path, content in damaged
    ]
    assert sorted(row.relative_path for row in stored_df.collect()) == sorted(
        path for _, path, _ in intact + damaged
    )
    assert tensors_df.columns[-1] == "tensor"
    assert [len(row.tensor) for row in tensors_df.collect()] == [12] * len(intact)
    assert sorted(tensors_df.collect()) == sorted(
        stored_df.filter("image_error IS NULL").select(tensors_df.columns).collect()
    )
