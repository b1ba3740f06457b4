import math
import random
import warnings
from collections import Counter, defaultdict
from hashlib import sha256
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from pixelvet.functions import paths
from pixelvet.jobs.split import curate_dataset, split_dataset, summarize_dataset
from pixelvet.operators import balance, layout, splitting
from pixelvet.operators.naming import with_destination_name
from pixelvet.operators.splitting import Ratios
from pixelvet.plans import curation
from pixelvet.runtime import create_literal_df
from pixelvet.sources.collections import FileCollection, open_collection
from pixelvet.sources.releases import latest_release
from pixelvet.sources.tables import table_path
from tests.support import pictures, plain
from tests.support.awkward import START, write_table
from tests.support.compare import (
    assert_same,
    read_csv_rows,
    read_json_rows,
    collect_rows,
)


def make_files(spark, **class_sizes):
    rows = [
        (f"{name}/{index}.png", name)
        for name, size in class_sizes.items()
        for index in range(size)
    ]
    return create_literal_df(spark, rows, "relative_path STRING, class_name STRING")


def assert_exact_sizes(rows):
    num_train = 7 * len(rows) // 10
    num_test = math.ceil((len(rows) - num_train) / 2)
    assert Counter(row["split"] for row in rows) == Counter(
        train=num_train, test=num_test, val=len(rows) - num_train - num_test
    )


def is_proportional(rows, split):
    split_counts = Counter(row["class_name"] for row in rows if row["split"] == split)
    class_sizes = Counter(row["class_name"] for row in rows)
    return all(
        abs(split_counts[name] - split_counts.total() * size / len(rows)) < 1
        for name, size in class_sizes.items()
    )


def assert_stratified(rows):
    assert_exact_sizes(rows)
    for subset, split, min_class_size in (
        (rows, "train", 3),
        ([row for row in rows if row["split"] != "train"], "test", 2),
    ):
        assert min(
            Counter(row["class_name"] for row in subset).values()
        ) < min_class_size or is_proportional(subset, split)


@pytest.mark.parametrize(
    "shares",
    [(0.7, 0.3, 0.0), (1.2, -0.1, -0.1), (0.7, 0.15, 0.151), (math.nan, 0.5, 0.5)],
)
def test_rejects_invalid_split_ratios(shares):
    with pytest.raises(ValueError, match="ratio"):
        Ratios(*shares)


def test_quotas_avoid_floating_point_rounding_errors(spark):
    [quota] = splitting.compute_quotas(
        make_files(spark, a=100), Ratios(0.29, 0.57, 0.14)
    ).collect()
    assert quota[2:5] == (29, 57, 14)


@pytest.mark.parametrize(
    ("class_sizes", "ignoring"),
    [
        ({"a": 40, "b": 10, "c": 7}, []),
        ({"a": 40, "b": 3}, ["between val and test"]),
        ({"a": 9}, ["train cut", "between val and test"]),
        ({"a": 1}, ["train cut", "between val and test"]),
    ],
)
def test_stratified_split_warns_on_unstratified_fallback(spark, class_sizes, ignoring):
    with warnings.catch_warnings(record=True) as caught:
        warnings.simplefilter("always")
        rows = collect_rows(
            splitting.stratified_split(make_files(spark, **class_sizes))
        )
    messages = [
        str(warning.message)
        for warning in caught
        if warning.category is splitting.UnstratifiedSplitWarning
    ]
    assert len(messages) == len(ignoring)
    assert all(stage in message for stage, message in zip(ignoring, messages))
    assert_stratified(rows)


def test_val_test_split_is_stratified_when_rare_class_is_in_train(spark):
    files_df = make_files(spark, a=400, b=300, c=200, d=100, rare=1)
    seed = next(
        s
        for s in range(9)
        if splitting.random_split(files_df, seed=s)
        .filter("class_name = 'rare'")
        .first()
        .split
        == "train"
    )
    with pytest.warns(splitting.UnstratifiedSplitWarning, match="train cut"):
        rows = collect_rows(splitting.stratified_split(files_df, seed=seed))
    assert_exact_sizes(rows)
    assert is_proportional([row for row in rows if row["split"] != "train"], "test")


@pytest.mark.parametrize(
    "cut", [splitting.stratified_split, splitting.random_split, splitting.stable_split]
)
def test_split_assignments_depend_on_seed_but_not_row_order(spark, cut):
    files_df = make_files(spark, a=60, b=30)
    assignments = set(cut(files_df).collect())
    assert (
        set(cut(files_df.orderBy(F.desc("relative_path")).repartition(3)).collect())
        == assignments
    )
    assert set(cut(files_df, seed=1).collect()) != assignments


def test_random_split_has_exact_sizes(spark, data_dir):
    rows = collect_rows(curation.random_split_fallback(spark, data_dir))
    expected_paths = [row["relative_path"] for row in plain.class_images(data_dir)]
    assert sorted(row["relative_path"] for row in rows) == sorted(expected_paths)
    assert_exact_sizes(rows)


def test_stable_split_approximates_ratios_and_keeps_assignments_when_files_are_added(
    spark, sample_dir
):
    assert curation.approx_stable_split(spark, sample_dir).count() == len(
        plain.class_images(sample_dir)
    )
    expanded_rows = splitting.stable_split(make_files(spark, a=20_000, b=50)).collect()
    assert set(splitting.stable_split(make_files(spark, a=500)).collect()) < set(
        expanded_rows
    )
    for split, ratio in zip(plain.SPLITS, (0.7, 0.15, 0.15)):
        assert sum(row.split == split for row in expanded_rows) / len(
            expanded_rows
        ) == pytest.approx(ratio, abs=0.01)


def test_destination_names_match_sequential_reference(spark, data_dir):
    rows_by_class = defaultdict(list)
    for row in plain.class_images(data_dir):
        rows_by_class[row["class_name"]].append(row)
    expected = {
        (path, class_name, Path(path).name, name, name != Path(path).name)
        for class_name, rows in rows_by_class.items()
        for path, name in plain.unique_names(rows).items()
    }
    assert sorted(curation.destination_names(spark, data_dir).collect()) == sorted(
        expected
    )


def test_chained_name_collisions_match_sequential_reference(spark):
    rng = random.Random(3)
    suffixes = ["_1", "_1", "_1", "_2", "_3", "_01", "_0", "_", ".x", "_" + "9" * 30]
    folders = {
        folder: [
            {
                "relative_path": f"{folder}/{n}/a{''.join(rng.choices(suffixes, k=rng.randrange(4)))}.png"
            }
            for n in range(rng.randrange(1, 25))
        ]
        for folder in range(400)
    }
    rows = [
        (folder, row["relative_path"])
        for folder, folder_rows in folders.items()
        for row in folder_rows
    ]
    files_df = create_literal_df(
        spark, rows, "folder INT, relative_path STRING"
    ).withColumn("file_name", paths.file_name())
    actual = dict(
        with_destination_name(files_df, ["folder"])
        .select("relative_path", "destination_name")
        .collect()
    )
    assert actual == {
        path: name
        for folder_rows in folders.values()
        for path, name in plain.unique_names(folder_rows).items()
    }


def test_split_job_assigns_each_file_exactly_once(spark, data_dir):
    manifest = collect_rows(curation.split_dataset_job(spark, data_dir))
    assert_stratified(manifest)
    class_to_index = dict(
        curation.class_folder_discovery(spark, data_dir)
        .select("class_name", "class_index")
        .collect()
    )
    split_by_path = {row["relative_path"]: row["split"] for row in manifest}
    rows_by_folder = defaultdict(list)
    for row in plain.class_images(data_dir):
        rows_by_folder[split_by_path[row["relative_path"]], row["class_name"]].append(
            row
        )
    names_by_folder = {
        folder: plain.unique_names(rows) for folder, rows in rows_by_folder.items()
    }
    expected = (
        {
            "relative_path": row["relative_path"],
            "file_name": plain.get_file_name(row),
            "class_name": class_name,
            "class_index": class_to_index[class_name],
            "extension": plain.get_extension(row),
            "file_size_bytes": len(row["content"]),
            "split": split,
            "destination_relative_path": f"{split}/{class_name}/{names_by_folder[split, class_name][row['relative_path']]}",
        }
        for (split, class_name), rows in rows_by_folder.items()
        for row in rows
    )
    assert_same(manifest, expected)


@pytest.mark.parametrize("stored_as", ["table", "tree"])
def test_split_job_writes_file_contents_and_reports(
    spark, awkward_tables, tmp_path, stored_as
):
    source = table_path(awkward_tables, "raw_files")
    (tmp_path / "earlier.txt").write_text("stays")
    with pytest.raises(FileExistsError):
        split_dataset(spark, source, tmp_path)
    manifest = collect_rows(
        split_dataset(spark, source, tmp_path, layout=stored_as, overwrite=True)
    )
    contents = {
        row["relative_path"]: row["content"]
        for row in plain.class_images(awkward_tables)
    }
    written = dict(
        open_collection(spark, tmp_path).select("relative_path", "content").collect()
    )
    assert written == {
        row["destination_relative_path"]: contents[row["relative_path"]]
        for row in manifest
    }

    release_dir = Path(latest_release(spark, tmp_path))
    csv_entries = [
        (row["split"], row["class_name"], row["file_name"])
        for row in read_csv_rows(release_dir / "split_manifest")
    ]
    counts = Counter(entry[:2] for entry in csv_entries)
    [summary] = read_json_rows(release_dir / "split_summary")
    assert csv_entries == sorted(csv_entries)
    assert len(csv_entries) == len(manifest) == summary["total_images"]
    distribution = read_csv_rows(release_dir / "split_class_distribution")
    assert {
        (row["split"], row["class_name"]): int(row["num_images"])
        for row in distribution
    } == counts
    assert summary["splits"]["val"]["class_distribution"] == {
        name: n for (split, name), n in counts.items() if split == "val"
    }
    assert (tmp_path / "earlier.txt").read_text() == "stays"


@pytest.mark.parametrize("stored_as", ["table", "tree"])
def test_manifest_file_sizes_do_not_require_source_scan(
    spark, tmp_path, monkeypatch, stored_as
):
    file_sizes = {f"{'ab'[size % 2]}/{size}.png": size for size in range(20)}
    write_table(
        tmp_path,
        "raw_files",
        [(path, bytes(size), START) for path, size in file_sizes.items()],
    )
    failing_size_col = (
        F.raise_error(F.col("relative_path")).cast("bigint").alias("file_size_bytes")
    )
    monkeypatch.setattr(
        FileCollection,
        "entries",
        property(lambda self: self.files.select("relative_path", failing_size_col)),
    )
    manifest_df = split_dataset(
        spark, table_path(tmp_path, "raw_files"), tmp_path / "out", layout=stored_as
    )
    assert (
        dict(manifest_df.select("relative_path", "file_size_bytes").collect())
        == file_sizes
    )


@pytest.mark.parametrize(
    ("path", "message"),
    [("train/a/x.png", "no class folder"), ("a/x.txt", "no image file")],
)
def test_split_job_requires_classes_and_images(spark, tmp_path, path, message):
    write_table(tmp_path, "raw_files", [(path, b"", START)])
    with pytest.raises(ValueError, match=message):
        split_dataset(spark, table_path(tmp_path, "raw_files"), tmp_path / "out")


def test_curation_deduplicates_by_content_and_quarantines_unreadable_files(
    spark, data_dir, tmp_path
):
    source = table_path(data_dir, "raw_files")
    actual = collect_rows(curate_dataset(spark, source, tmp_path))
    assert_stratified([row for row in actual if row["status"] == "kept"])
    assert all(
        (row.pop("split") is None) == (row["status"] != "kept") for row in actual
    )
    expected, seen = [], set()
    for row in sorted(
        plain.class_images(data_dir), key=lambda row: row["relative_path"]
    ):
        content = row["content"]
        status = (
            "unreadable"
            if pictures.decode(content) is None
            else "duplicate" if content in seen else "kept"
        )
        metadata = {name: row[name] for name in ("relative_path", "class_name")}
        expected.append(
            metadata | {"sha256": sha256(content).hexdigest(), "status": status}
        )
        seen.add(content)
    assert_same(actual, expected)

    release_dir = Path(latest_release(spark, tmp_path))
    status_counts = Counter(row["status"] for row in expected)
    written = [row.content for row in open_collection(spark, tmp_path).collect()]
    assert len(written) == len(set(written)) == status_counts["kept"]
    assert (
        spark.read.parquet(f"{release_dir}/quarantine").filter("reason != ''").count()
        == status_counts["unreadable"]
    )
    assert (
        sum(
            int(row["duplicate_files"])
            for row in read_csv_rows(release_dir / "cleaning_counts")
        )
        == status_counts["duplicate"]
    )
    assert read_csv_rows(release_dir / "duplicates")
    with pytest.raises(FileExistsError):
        curate_dataset(spark, source, tmp_path)


def test_dataset_summary_lists_empty_splits(spark, tmp_path):
    write_table(
        tmp_path,
        "split_files",
        [(1, "train/b/x.png", b"", START), (2, "train/B/x.png", b"", START)],
    )
    totals_df = summarize_dataset(
        spark, table_path(tmp_path, "split_files"), tmp_path / "out"
    )
    split_counts = dict(
        totals_df.filter("level = 'split'").select("split", "num_images").collect()
    )
    assert split_counts == {"train": 2, "val": 0, "test": 0}
    [summary] = read_json_rows(
        f"{latest_release(spark, tmp_path / 'out')}/split_summary"
    )
    assert summary["classes"] == ["B", "b"]
    assert summary["splits"]["val"] == {"num_images": 0, "class_distribution": {}}


@pytest.mark.parametrize(
    ("folders", "message"),
    [
        (["train/a", "Val/a", "test/a"], "missing.*val"),
        (["train/a", "val/a", "test/A"], "differ in: A, a"),
    ],
)
def test_layout_requires_same_classes_in_all_splits(spark, folders, message):
    with pytest.raises(ValueError, match=message):
        layout.require_layout(
            create_literal_df(
                spark,
                [(f"{folder}/x.png",) for folder in folders],
                "relative_path STRING",
            )
        )


def test_class_weights_error_lists_classes_without_samples(spark):
    files_df = create_literal_df(
        spark,
        zip(["train/a/x.png", "train/b/x.txt", "val/c/x.png"]),
        "relative_path STRING",
    )
    with pytest.raises(ValueError, match="no train sample: b"):
        balance.class_weights(files_df)
    with pytest.raises(ValueError, match="no train sample: c"):
        balance.class_weights(files_df, ["a", "c"])
    with pytest.raises(ValueError, match="no train sample in any class"):
        balance.class_weights(files_df.filter("relative_path LIKE 'val%'"))


def test_weighted_sampler_samples_classes_uniformly(spark, data_dir):
    class_by_file_id = {
        row["file_id"]: row["class_name"] for row in plain.samples(data_dir, "train")
    }
    class_sizes = Counter(class_by_file_id.values())
    draws = curation.weighted_sampler_draws(spark, data_dir).collect()
    total = len(class_by_file_id)
    expected_per_class = len(class_by_file_id) / len(class_sizes)
    assert sorted(draw.draw_index for draw in draws) == list(range(total))
    assert all(class_by_file_id[draw.file_id] == draw.class_name for draw in draws)
    for name, size in class_sizes.items():
        class_draws = [draw for draw in draws if draw.class_name == name]
        assert abs(len(class_draws) - expected_per_class) <= 5 * math.sqrt(
            expected_per_class
        )
        assert all(
            draw.sample_weight == pytest.approx(expected_per_class / size)
            for draw in class_draws
        )
        expected_distinct = size * (1 - (1 - 1 / (len(class_sizes) * size)) ** total)
        assert (
            abs(len({draw.file_id for draw in class_draws}) - expected_distinct)
            <= 3 * math.sqrt(size) + 1
        )


def test_resample_counts_balance_classes_exactly(spark, data_dir):
    class_sizes = Counter(row["class_name"] for row in plain.samples(data_dir, "train"))
    counts = curation.balanced_resample_counts(spark, data_dir).collect()
    for name, size in class_sizes.items():
        undersample_counts, oversample_counts = zip(
            *(row[2:] for row in counts if row.class_name == name)
        )
        assert len(undersample_counts) == size
        assert set(undersample_counts) <= {0, 1}
        assert sum(undersample_counts) == min(class_sizes.values())
        assert sum(oversample_counts) == max(class_sizes.values())
        assert max(oversample_counts) - min(oversample_counts) <= 1


def test_epochs_are_shuffled_independently(spark, sample_dir):
    file_ids = sorted(row["file_id"] for row in plain.samples(sample_dir, "train"))
    rows = sorted(curation.epoch_shuffle_batches(spark, sample_dir).collect())
    assert [row[:2] for row in rows] == [
        (epoch, file_id) for epoch in (1, 2, 3) for file_id in file_ids
    ]
    assert all(row.batch_index == row.position // 8 for row in rows)
    permutations = np.reshape([row.position for row in rows], (3, -1))
    assert (np.sort(permutations) == np.arange(len(file_ids))).all()
    assert np.abs(
        np.corrcoef([*permutations, file_ids]) - np.eye(4)
    ).max() < 5 / math.sqrt(len(file_ids))
