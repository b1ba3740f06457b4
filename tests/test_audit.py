from collections import Counter, defaultdict
from datetime import datetime
from hashlib import sha256
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from pixelvet.jobs.audit import (
    StoredManifest,
    audit_collection,
    deduplicate_collection,
    list_folder,
)
from pixelvet.plans import curation
from pixelvet.runtime import create_literal_df
from pixelvet.sources.collections import open_collection
from pixelvet.sources.folders import write_folder
from pixelvet.sources.releases import latest_release
from pixelvet.sources.tables import SCHEMAS, table_path
from tests.support import pictures, plain
from tests.support.compare import (
    assert_same,
    read_csv_rows,
    read_json_rows,
    collect_rows,
    read_table_rows,
)

EDGE_CASE_PATHS = [
    "_a/.b/_c.PNG",
    '100%25 +x/é画,"q".jpg',
    "a:b/[c]*{d}.png",
    "empty.png",
    "packed.png.gz",
    "deep/er/.png",
]


def raw_images(data_dir):
    return [
        row for row in read_table_rows(data_dir, "raw_files") if plain.is_image(row)
    ]


def expected_file_metadata(row):
    return {
        "relative_path": row["relative_path"],
        "file_name": plain.get_file_name(row),
        "extension": plain.get_extension(row),
        "file_size_bytes": len(row["content"]),
    }


def test_manifest_lists_files_in_directory_traversal_order(spark, data_dir):
    expected = (
        {
            "file_index": index,
            **expected_file_metadata(row),
            **plain.split_and_class(row),
        }
        | {
            "sha256": sha256(row["content"]).hexdigest(),
            "is_valid_image": pictures.decode(row["content"]) is not None,
        }
        for index, row in enumerate(
            sorted(
                raw_images(data_dir), key=lambda row: row["relative_path"].split("/")
            ),
            1,
        )
    )
    assert_same(curation.file_manifest(spark, data_dir), expected)


def test_reports_every_corrupted_image_with_an_error(spark, data_dir):
    report = collect_rows(curation.corrupted_image_report(spark, data_dir))
    assert all(row.pop("error") for row in report)
    corrupted_rows = (
        row for row in raw_images(data_dir) if pictures.decode(row["content"]) is None
    )
    assert_same(
        report,
        (
            {"relative_path": row["relative_path"], **plain.split_and_class(row)}
            for row in corrupted_rows
        ),
    )


def test_summary_counts_files_duplicates_and_corrupted_images(spark, data_dir):
    images = raw_images(data_dir)
    splits_by_content = defaultdict(list)
    assignments = [plain.split_and_class(row) for row in images]
    for row, assignment in zip(images, assignments):
        splits_by_content[row["content"]].append(assignment["split"])
    duplicate_groups = [
        splits for splits in splits_by_content.values() if len(splits) > 1
    ]
    assert collect_rows(curation.audit_summary(spark, data_dir)) == [
        {
            "total_image_files": len(images),
            "unique_hashes": len(splits_by_content),
            "duplicate_groups": len(duplicate_groups),
            "duplicate_files_including_references": sum(map(len, duplicate_groups)),
            "duplicated_files_beyond_reference": len(images) - len(splits_by_content),
            "possible_split_leakage_groups": sum(
                len(set(splits) - {None}) > 1 for splits in duplicate_groups
            ),
            "corrupted_or_unreadable_images": sum(
                pictures.decode(row["content"]) is None for row in images
            ),
            "extensions_used": [
                ".bmp",
                ".jpeg",
                ".jpg",
                ".png",
                ".tif",
                ".tiff",
                ".webp",
            ],
            "class_distribution": Counter(
                assignment["class_name"]
                for assignment in assignments
                if assignment["class_name"]
            ),
            "split_distribution": Counter(
                assignment["split"] for assignment in assignments if assignment["split"]
            ),
        }
    ]


def test_approx_distinct_counts_are_within_five_percent(spark, data_dir):
    contents_by_class = defaultdict(list)
    for row in plain.class_images(data_dir):
        contents_by_class[row["class_name"]].append(row["content"])
    estimates = curation.approx_unique_contents(spark, data_dir).collect()
    assert {name: file_count for name, file_count, _ in estimates} == {
        name: len(contents) for name, contents in contents_by_class.items()
    }
    for name, file_count, estimate in estimates:
        assert 1 <= estimate <= file_count
        assert estimate == pytest.approx(
            len(set(contents_by_class[name])), rel=0.05, abs=2
        )


def test_audit_publishes_summary_duplicates_and_corrupted_reports(
    spark, awkward_tables, tmp_path
):
    duplicates_df = audit_collection(
        spark, table_path(awkward_tables, "raw_files"), tmp_path
    )
    release_dir = Path(latest_release(spark, tmp_path))
    [summary] = read_json_rows(release_dir / "summary")
    written_paths = [
        row["relative_path"] for row in read_csv_rows(release_dir / "duplicates")
    ]
    assert written_paths == [
        row.relative_path for row in sorted(duplicates_df.collect())
    ]
    assert summary["duplicate_files_including_references"] == duplicates_df.count()
    assert (
        summary["corrupted_or_unreadable_images"]
        == len(read_csv_rows(release_dir / "corrupted"))
        > 0
    )


def test_audit_writes_headers_for_empty_reports(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/only.gif").write_bytes(b"not checked")
    with pytest.raises(ValueError, match="no image file"):
        audit_collection(spark, tmp_path / "in", tmp_path / "out")
    assert audit_collection(
        spark, tmp_path / "in", tmp_path / "out", ["GIF"], check_images=False
    ).isEmpty()
    release_dir = Path(latest_release(spark, tmp_path / "out"))
    for report, first_column in (
        ("duplicates", "duplicate_group_id,"),
        ("corrupted", "relative_path,"),
    ):
        [[header]] = (
            part_file.read_text().splitlines()
            for part_file in (release_dir / report).glob("part-*")
        )
        assert header.startswith(first_column)


def test_files_with_edge_case_paths_round_trip(spark, tmp_path):
    files = [
        {"relative_path": path, "content": b"" if "empty" in path else path.encode()}
        for path in EDGE_CASE_PATHS
    ]
    write_folder(
        create_literal_df(
            spark, map(dict.values, files), "relative_path STRING, content BINARY"
        ),
        f"file:{tmp_path}",
    )
    assert all(
        (tmp_path / row["relative_path"]).read_bytes() == row["content"]
        for row in files
    )
    (tmp_path / "deep/loop").symlink_to(tmp_path)
    expected = (
        expected_file_metadata(row) | {"sha256": sha256(row["content"]).hexdigest()}
        for row in files[:4]
    )
    assert_same(list_folder(spark, tmp_path, ["PNG", " .jpg "]), expected)


def test_list_folder_raises_on_missing_folder_or_no_matching_files(spark, tmp_path):
    (tmp_path / "notes.txt").touch()
    with pytest.raises(FileNotFoundError, match="No such folder"):
        list_folder(spark, tmp_path / "missing")
    with pytest.raises(FileNotFoundError, match="No matching file"):
        list_folder(spark, tmp_path)


def test_write_folder_rejects_path_traversal(spark, tmp_path):
    files_df = create_literal_df(
        spark, [("../outside.png", b"x")], "relative_path STRING, content BINARY"
    )
    with pytest.raises(PySparkException, match="Not a plain path"):
        write_folder(files_df, tmp_path / "inside")
    assert not (tmp_path / "outside.png").exists()


@pytest.mark.parametrize("layout", ["table", "tree"])
def test_deduplicated_collection_stores_one_file_per_content_hash(
    spark, awkward_tables, tmp_path, layout
):
    deduplicated_df = deduplicate_collection(
        spark, table_path(awkward_tables, "raw_files"), tmp_path, layout=layout
    )
    stored_df = open_collection(spark, tmp_path).select(
        F.sha2("content", 256), "relative_path"
    )
    assert sorted(stored_df.collect()) == sorted(
        deduplicated_df.select("sha256", "relative_path").collect()
    )


def test_manifest_upserts_are_idempotent_order_independent_and_atomic(spark, tmp_path):
    def make_batch(*deliveries):
        rows = [
            (delivery_id, None, path, content, datetime(2025, 1, day))
            for delivery_id, path, content, day in deliveries
        ]
        return create_literal_df(spark, rows, SCHEMAS["inbox_files"])

    newer_df = make_batch(
        (2, "a.png", b"raw", 2), (4, "b.png", b"second", 1), (5, "b.png", None, 9)
    )
    manifest = StoredManifest(spark, str(tmp_path))
    manifest.add_collection(
        create_literal_df(
            spark, [("z.png", b"raw", datetime(2025, 1, 1))], SCHEMAS["raw_files"]
        )
    )
    for batch_df in (
        newer_df,
        make_batch((9, "a.png", b"older", 1), (3, "b.png", b"first", 1)),
        newer_df,
    ):
        manifest.add_deliveries(batch_df)
    failing_df = make_batch((6, "c.png", b"c", 3), (7, "d.png", b"d", 3)).repartition(2)
    with pytest.raises(Exception, match="transfer broke"):
        manifest.add_deliveries(
            failing_df.withColumn(
                "sent_at",
                F.expr("if(delivery_id = 6, sent_at, raise_error('transfer broke'))"),
            )
        )
    assert sorted(manifest.read().collect()) == [
        ("inbox", "a.png", sha256(b"raw").hexdigest(), 2, False),
        ("inbox", "b.png", sha256(b"second").hexdigest(), 1, True),
        ("raw", "z.png", sha256(b"raw").hexdigest(), 2, True),
    ]
