import math
import struct
import sys
import zlib
from contextlib import nullcontext
from types import SimpleNamespace

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from pixelvet.imaging import codec, transforms
from pixelvet.jobs.preprocess import prepare_eval_tensors
from pixelvet.operators import images as operators
from pixelvet.plans import images
from pixelvet.runtime import create_literal_df
from pixelvet.sources.releases import latest_release
from pixelvet.sources.tables import table_path
from tests.support import pictures, plain
from tests.support.compare import assert_same, collect_rows, read_table_rows

PIXEL_ARRAYS = arrays(
    np.uint8,
    st.tuples(st.integers(1, 9), st.integers(1, 9), st.sampled_from([1, 3, 4])),
    fill=st.nothing(),
)
GRADIENT = np.arange(48, dtype=np.uint8).reshape(4, 4, 3) * 5


def decode_images(rows):
    return [
        (row, image)
        for row in rows
        if (image := pictures.decode(row["content"])) is not None
    ]


def crafted_png(width=1, height=1, depth=8, colour=0, interlace=0, lines=b"\0\0"):
    """Build a synthetic PNG with valid checksums but possibly invalid contents."""
    header = struct.pack(">IIBBBBB", width, height, depth, colour, 0, 0, interlace)
    chunks = ((b"IHDR", header), (b"IDAT", zlib.compress(lines)), (b"IEND", b""))
    return pictures.SIGNATURE + b"".join(pictures.png_chunk(*chunk) for chunk in chunks)


@given(
    st.lists(
        st.tuples(PIXEL_ARRAYS, st.lists(st.integers(0, 4), min_size=1)),
        min_size=1,
        max_size=4,
    )
)
def test_batch_png_decoding_is_lossless(originals):
    rasters = [
        codec.open_raster(pictures.png(pixels, filters=filters))
        for pixels, filters in originals
    ]
    for (pixels, _), image in zip(originals, codec.to_rgb(rasters)):
        assert image.shape == (*pixels.shape[:2], 3)
        assert (image == pixels[..., :3]).all()


def test_encode_png_round_trips():
    assert (pictures.decode(codec.encode_png(GRADIENT / 255)) == GRADIENT).all()


@pytest.mark.parametrize(
    "whole", [pictures.png(GRADIENT), pictures.encode_bmp(GRADIENT)], ids=["png", "bmp"]
)
def test_file_truncated_at_any_offset_is_unreadable(whole):
    for length in range(len(whole)):
        with pytest.raises(codec.UnreadableImageError):
            codec.open_raster(whole[:length])


def test_png_corruption_is_detected_at_any_offset():
    content = pictures.png(GRADIENT)
    for offset in range(len(content)):
        with pytest.raises(codec.UnreadableImageError):
            codec.open_raster(
                content[:offset] + bytes([content[offset] ^ 16]) + content[offset + 1 :]
            )


@pytest.mark.parametrize(
    "flaw",
    [
        {"depth": 16},
        {"interlace": 1},
        {"colour": 3},
        {"width": 0},
        {"width": 2**31, "height": 2**31},
        {"lines": b"\5\0"},
        {"lines": bytes(10**6)},
    ],
    ids=lambda flaw: "-".join(flaw),
)
def test_malformed_or_unsupported_png_is_rejected_despite_valid_checksums(flaw):
    assert codec.open_raster(crafted_png())
    for check_only in (False, True):
        with pytest.raises(codec.UnreadableImageError):
            codec.open_raster(crafted_png(**flaw), check_only=check_only)


def test_large_image_is_validated_incrementally_without_size_limit(spark):
    size, compressor = 13_500, zlib.compressobj(1)
    body = b"".join(compressor.compress(bytes(1 + size)) for _ in range(size - 1))
    header = struct.pack(">IIBBBBB", size, size, 8, 0, 0, 0, 0)

    def build_png(last_row_filter):
        clone = compressor.copy()
        chunks = (
            (b"IHDR", header),
            (
                b"IDAT",
                body + clone.compress(last_row_filter + bytes(size)) + clone.flush(),
            ),
            (b"IEND", b""),
        )
        return pictures.SIGNATURE + b"".join(
            pictures.png_chunk(*chunk) for chunk in chunks
        )

    files_df = create_literal_df(
        spark, [(build_png(b"\0"),), (build_png(b"\5"),)], "content BINARY"
    )
    assert operators.with_image_error(files_df).collect() == [
        (None,),
        ("a row has an unknown filter",),
    ]


def test_extra_formats_require_pillow(spark, monkeypatch, request):
    monkeypatch.setitem(sys.modules, "PIL", None)
    spark.conf.set(operators.EXTRA_FORMATS_KEY, "true")
    request.addfinalizer(lambda: spark.conf.unset(operators.EXTRA_FORMATS_KEY))
    with pytest.raises(ImportError, match="Pillow"):
        operators.decode(create_literal_df(spark, [], "content BINARY"))


def test_pillow_fallback_is_opt_in(monkeypatch):
    # Stub Pillow to accept one fake JPEG and any PNG.
    def fake_open(stream, formats):
        if formats != ["PNG"] and stream.read() != b"\xff\xd8 whole":
            raise OSError("image file is truncated")
        return nullcontext(SimpleNamespace(size=(4, 4), convert={"RGB": GRADIENT}.get))

    monkeypatch.setitem(
        sys.modules, "PIL", SimpleNamespace(Image=SimpleNamespace(open=fake_open))
    )
    rasters = [
        codec.open_raster(content, True)
        for content in (b"\xff\xd8 whole", crafted_png(depth=16))
    ]
    assert (np.array(codec.to_rgb(rasters)) == GRADIENT).all()
    with pytest.raises(codec.UnreadableImageError, match="cannot be decoded"):
        codec.open_raster(b"\xff\xd8 cut", extra_formats=True)
    with pytest.raises(codec.UnreadableImageError, match="neither PNG nor BMP"):
        codec.open_raster(b"\xff\xd8 whole")


@pytest.mark.parametrize("kernel", [transforms.triangle, transforms.cubic])
def test_banded_resize_matches_full_matrix_product(kernel):
    image = np.random.default_rng(3).integers(0, 256, (150, 41, 3), np.uint8)
    row_weights, col_weights = (
        transforms.compute_resampling_weights(size, 70, kernel)
        for size in image.shape[:2]
    )
    expected = np.einsum(
        "yi,ijc,xj->yxc", row_weights, image / 255, col_weights, optimize=True
    )
    assert np.allclose(
        transforms.resize([image], 70, kernel)[0], expected, rtol=0, atol=1e-12
    )


def test_decoding_returns_rgb_bytes(spark, data_dir, monkeypatch):
    monkeypatch.setattr(operators, "_VALUES_PER_CHUNK", 2_000)
    expected = (
        {
            "relative_path": row["relative_path"],
            "source_format": "bmp" if row["content"].startswith(b"BM") else "png",
            "height": image.shape[0],
            "width": image.shape[1],
            "pixels": image.tobytes(),
        }
        for row, image in decode_images(
            filter(plain.is_image, read_table_rows(data_dir, "raw_files"))
        )
    )
    assert_same(images.decode_images_rgb(spark, data_dir), expected, ["relative_path"])


def test_evaluation_tensors(spark, data_dir):
    expected = (
        {name: row[name] for name in ("file_id", "split", "class_name")}
        | {"tensor": pictures.tensor(pictures.resize(image, 16))}
        for row, image in decode_images(plain.samples(data_dir))
    )
    assert_same(images.preprocess_eval_tensors(spark, data_dir), expected)


def test_unreadable_samples_are_quarantined(spark, awkward_tables, tmp_path):
    prepare_eval_tensors(
        spark, table_path(awkward_tables, "split_files"), tmp_path, size=2
    )
    quarantined = spark.read.parquet(
        f"{latest_release(spark, tmp_path)}/quarantine"
    ).collect()
    corrupt_ids = [
        row["file_id"]
        for row in plain.samples(awkward_tables)
        if pictures.decode(row["content"]) is None
    ]
    assert sorted(row.file_id for row in quarantined if row.reason) == corrupt_ids


def test_channel_statistics(spark, data_dir):
    pixels = [
        image.reshape(-1, 3) / 255
        for _, image in decode_images(plain.samples(data_dir, "train"))
    ]
    expected = (
        {
            "channel": channel,
            "num_images": len(pixels),
            "num_pixels": len(values),
            "mean_value": values.mean(),
            "std_value": values.std(),
        }
        for channel, values in enumerate(np.concatenate(pixels).T)
    )
    assert_same(images.channel_statistics(spark, data_dir), expected)


def test_channel_statistics_for_empty_file_and_constant_image(spark):
    def collect_statistics(content):
        return operators.compute_channel_statistics(
            create_literal_df(spark, [(content,)], "content BINARY")
        ).collect()

    assert collect_statistics(b"") == [
        (channel, 0, 0, None, None) for channel in range(3)
    ]
    assert [
        row.std_value
        for row in collect_statistics(pictures.png(np.full((7, 3, 1), 77, np.uint8)))
    ] == [0, 0, 0]


def test_augmentation_draws_are_uniform_and_independent(spark, sample_dir):
    plan = images.augmentation_plan(spark, sample_dir).collect()
    file_ids = [row["file_id"] for row in plain.samples(sample_dir, "train")]
    assert sorted(row[:2] for row in plan) == sorted(
        (file_id, epoch) for file_id in file_ids for epoch in (1, 2, 3)
    )
    draws = np.array([row[2:] for row in plan], float).T
    sqrt_n = math.sqrt(len(plan))
    ranges = [
        (-7, 7),
        (-0.03, 0.03),
        (-0.03, 0.03),
        (0.97, 1.03),
        (0.92, 1.08),
        (0.92, 1.08),
    ]
    for values, bounds in zip(draws, ranges):
        bin_counts, _ = np.histogram(values, 4, bounds)
        assert bin_counts.sum() == len(plan)
        assert np.abs(bin_counts - len(plan) / 4).max() <= 2.5 * sqrt_n
    assert abs(draws[6].sum() - len(plan) / 2) <= 2.5 * sqrt_n
    assert np.abs(np.corrcoef(draws) - np.eye(7)).max() <= 5 / sqrt_n


def expected_variants(data_dir, make_variants):
    return (
        {
            "file_id": row["file_id"],
            "variant": variant,
            "height": image.shape[0],
            "width": image.shape[1],
            "pixels": pixels,
        }
        for row, image in decode_images(plain.samples(data_dir, "train"))
        for variant, pixels in enumerate(make_variants(image), start=1)
    )


def test_color_jitter(spark, data_dir):
    def make_variants(image):
        return (
            pictures.jitter(image / 255, *factors).transpose(2, 0, 1)
            for factors in ((1.08, 0.92), (0.92, 1.08))
        )

    assert_same(
        images.color_jitter_images(spark, data_dir),
        expected_variants(data_dir, make_variants),
    )


def test_affine_warp(spark, data_dir):
    def make_variants(image):
        return (
            pictures.warp(image, *params).tobytes()
            for params in ((7, 0.03, -0.03, 1.024), (-7, -0.03, 0.03, 0.976))
        )

    assert_same(
        images.affine_warp_images(spark, data_dir),
        expected_variants(data_dir, make_variants),
        ["file_id", "variant"],
    )


def test_training_tensors_match_first_epoch_of_augmentation_plan(spark, data_dir):
    first_epoch_df = (
        images.augmentation_plan(spark, data_dir).filter("epoch = 1").drop("epoch")
    )
    plan = {row.pop("file_id"): row for row in collect_rows(first_epoch_df)}

    def expected_record(row, image):
        params = list(plan[row["file_id"]].values())
        augmented = pictures.jitter(
            pictures.warp(pictures.resize(image, 24), *params[:4]), *params[4:]
        )
        return {
            "file_id": row["file_id"],
            "class_name": row["class_name"],
            **plan[row["file_id"]],
            "tensor": pictures.tensor(augmented),
        }

    decoded = decode_images(plain.samples(data_dir, "train"))
    assert_same(
        images.augmented_training_tensors(spark, data_dir),
        (expected_record(*sample) for sample in decoded),
    )
