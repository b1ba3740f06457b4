"""Tests on real directory trees, where a class directory can be empty."""

import pytest

from pixelvet.jobs.audit import take_inventory
from pixelvet.jobs.split import split_dataset
from pixelvet.jobs.train import train_classifier
from pixelvet.plans.models import PIXEL_BASELINE
from pixelvet.sources import folders
from pixelvet.sources.releases import latest_release
from pixelvet.sources.storage import Location
from tests.support.compare import read_csv_rows


def make_tree(root, *entries):
    """Create dummy files containing their own relative path; entries ending in a slash become directories."""
    for entry in entries:
        (root / entry.rpartition("/")[0]).mkdir(parents=True, exist_ok=True)
        if not entry.endswith("/"):
            (root / entry).write_text(entry)
    return root


def test_inventory_includes_empty_classes_without_reading_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.delattr(folders, "_file_content")
    entries = (
        "a/1.png",
        "B/",
        "c/deep/.2.JPG",
        "c/notes.txt",
        ".cache/",
        "train/b/3.png",
        "train/C/",
        "val/d/unit/",
    )
    inventory_df = take_inventory(
        spark, make_tree(tmp_path / "a tree 100%", *entries), tmp_path / "out"
    )
    assert sorted(inventory_df.collect()) == [
        ("root", "B", 1, 0, 0),
        ("root", "a", 0, 1, 7),
        ("root", "c", 2, 1, 13),
        ("train", "C", 0, 0, 0),
        ("train", "b", 1, 1, 13),
        ("val", "d", 0, 0, 0),
    ]
    empty_classes = read_csv_rows(
        f"{latest_release(spark, tmp_path / 'out')}/empty_train_classes"
    )
    assert [row["class_name"] for row in empty_classes] == ["C"]


def test_inventory_requires_existing_root_with_class_directory(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        take_inventory(spark, tmp_path / "missing", tmp_path / "out")
    with pytest.raises(ValueError, match="no class folder"):
        take_inventory(
            spark, make_tree(tmp_path / "tree", "train/", "1.png"), tmp_path / "out"
        )


def test_split_reserves_index_for_empty_class(spark, tmp_path):
    image_paths = [
        f"{class_name}/{index}.png" for class_name in "ac" for index in range(10)
    ]
    manifest_df = split_dataset(
        spark, make_tree(tmp_path / "raw", "b/", *image_paths), tmp_path / "out"
    )
    assert set(
        manifest_df.select("class_name", "class_index", "file_size_bytes").collect()
    ) == {("a", 0, 7), ("c", 2, 7)}


def test_empty_train_class_raises_error_with_class_name(spark, tmp_path):
    entries = (
        f"{split}/{subpath}"
        for split in ("train", "val", "test")
        for subpath in ("a/1.png", "b/")
    )
    root = make_tree(tmp_path / "data", *entries)
    with pytest.raises(ValueError, match="no train sample: b"):
        train_classifier(spark, PIXEL_BASELINE, root, tmp_path / "run")


def test_path_without_scheme_resolves_to_default_filesystem(spark, monkeypatch):
    monkeypatch.setattr(Location, "address", lambda location: f"mock://{location.path}")
    filesystem, path = folders._resolve_filesystem(spark, "/data/images")
    assert (filesystem.type_name, path.strip("/")) == ("mock", "data/images")
