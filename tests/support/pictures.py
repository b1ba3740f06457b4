"""Test image encoders and per-pixel reference implementations of image decoding and transforms."""

import math
import struct
import zlib
from functools import cache

import numpy as np

SIGNATURE = b"\x89PNG\r\n\x1a\n"
MEAN = np.array([0.485, 0.456, 0.406])
STD = np.array([0.229, 0.224, 0.225])


def _filter_predictor(filter_type, left, up, upper_left):
    paeth = min(
        (left, up, upper_left), key=lambda value: abs(left + up - upper_left - value)
    )
    return (0, left, up, (left + up) // 2, paeth)[filter_type]


def png_chunk(chunk_type, body):
    return (
        struct.pack(">I", len(body))
        + chunk_type
        + body
        + struct.pack(">I", zlib.crc32(chunk_type + body))
    )


def png(pixels, palette=None, filters=(0, 1, 2, 3, 4)):
    """Encode a (height, width, channels) byte array as a PNG with two IDAT chunks, cycling ``filters`` by row."""
    height, width, channels = pixels.shape
    prev_scanline, filtered = [0] * ((width + 1) * channels), bytearray()
    for y in range(height):
        filter_type, scanline = (
            filters[y % len(filters)],
            [0] * channels + pixels[y].ravel().tolist(),
        )
        filtered.append(filter_type)
        filtered += bytes(
            (
                scanline[i]
                - _filter_predictor(
                    filter_type,
                    scanline[i - channels],
                    prev_scanline[i],
                    prev_scanline[i - channels],
                )
            )
            % 256
            for i in range(channels, len(scanline))
        )
        prev_scanline = scanline
    color_type = 3 if palette is not None else {1: 0, 2: 4, 3: 2, 4: 6}[channels]
    compressed = zlib.compress(filtered)
    return b"".join(
        [
            SIGNATURE,
            png_chunk(
                b"IHDR", struct.pack(">IIBBBBB", width, height, 8, color_type, 0, 0, 0)
            ),
            b"" if palette is None else png_chunk(b"PLTE", palette.tobytes()),
            png_chunk(b"IDAT", compressed[:5]),
            png_chunk(b"IDAT", compressed[5:]),
            png_chunk(b"IEND", b""),
        ]
    )


def encode_bmp(rgb, top_down=False):
    height, width, _ = rgb.shape
    body = b"".join(
        row[:, ::-1].tobytes() + bytes(-3 * width % 4)
        for row in (rgb if top_down else rgb[::-1])
    )
    header = struct.pack(
        "<IiiHHI20x", 40, width, -height if top_down else height, 1, 24, 0
    )
    return b"BM" + struct.pack("<III", 54 + len(body), 0, 54) + header + body


@cache
def decode(content):
    """Decode PNG or BMP bytes to an RGB array, or return ``None`` if they are unreadable."""
    try:
        pixels = (
            _decode_png(content) if content[:8] == SIGNATURE else _decode_bmp(content)
        )
    except (AssertionError, IndexError, KeyError, TypeError, struct.error, zlib.error):
        return None
    return np.array(pixels, np.uint8)


def _decode_png(content):
    chunks, remaining = {}, content[8:]
    while b"IEND" not in chunks:
        length = int.from_bytes(remaining[:4])
        chunk_type = remaining[4:8]
        body = remaining[8 : 8 + length]
        assert remaining.startswith(png_chunk(chunk_type, body))
        chunks[chunk_type], remaining = (
            chunks.get(chunk_type, b"") + body,
            remaining[12 + length :],
        )
    width, height, _, color_type = struct.unpack(">IIBB3x", chunks[b"IHDR"])
    channels = {0: 1, 2: 3, 3: 1, 6: 4}[color_type]
    data = iter(zlib.decompress(chunks[b"IDAT"]))
    prev_scanline = [0] * ((width + 1) * channels)
    rows = []
    for _ in range(height):
        filter_type, scanline = next(data), [0] * channels
        for i in range(channels, len(prev_scanline)):
            scanline.append(
                (
                    next(data)
                    + _filter_predictor(
                        filter_type,
                        scanline[i - channels],
                        prev_scanline[i],
                        prev_scanline[i - channels],
                    )
                )
                % 256
            )
        prev_scanline = scanline
        if color_type == 3:
            rows.append(
                [
                    list(chunks[b"PLTE"][3 * entry : 3 * entry + 3])
                    for entry in scanline[1:]
                ]
            )
        else:
            rows.append(
                [
                    (scanline[i : i + channels] * 3)[:3]
                    for i in range(channels, len(scanline), channels)
                ]
            )
    return rows


def _decode_bmp(content):
    assert content[:2] == b"BM"
    data_offset, _, width, height = struct.unpack("<IIii", content[10:26])
    stride = 3 * width + -3 * width % 4
    assert len(content) >= data_offset + stride * abs(height)
    rows = [
        [
            [
                content[data_offset + y * stride + 3 * x + channel]
                for channel in (2, 1, 0)
            ]
            for x in range(width)
        ]
        for y in range(abs(height))
    ]
    return rows[::-1] if height > 0 else rows


def linear_kernel(offset):
    return max(0.0, 1 - abs(offset))


def cubic_kernel(offset, a=-0.5):
    x = abs(offset)
    return (
        (a + 2) * x**3 - (a + 3) * x**2 + 1
        if x < 1
        else a * (x**3 - 5 * x**2 + 8 * x - 4) if x < 2 else 0.0
    )


def resize(image, size, kernel=linear_kernel):
    """Resample the image to ``size`` x ``size`` one axis at a time and rescale values from 0..255 to 0..1."""
    for _ in range(2):
        scale = len(image) / size
        weights = (
            [
                kernel((j + 0.5 - (i + 0.5) * scale) / max(scale, 1))
                for j in range(len(image))
            ]
            for i in range(size)
        )
        image = np.array(
            [np.average(image, axis=0, weights=row_weights) for row_weights in weights]
        ).swapaxes(0, 1)
    return image / 255


def tensor(image):
    return ((image - MEAN) / STD).transpose(2, 0, 1).ravel()


def warp(image, angle_degrees, shift_x, shift_y, scale):
    height, width, _ = image.shape

    def remap(source, inverse_transform):
        target = np.zeros_like(source)
        for y in range(height):
            for x in range(width):
                u, v = inverse_transform(x + 0.5 - width / 2, y + 0.5 - height / 2)
                column = math.floor(u + width / 2)
                row = math.floor(v + height / 2)
                if 0 <= column < width and 0 <= row < height:
                    target[y, x] = source[row, column]
        return target

    cos = math.cos(math.radians(angle_degrees))
    sin = math.sin(math.radians(angle_degrees))
    dx = round(shift_x * width)
    dy = round(shift_y * height)
    rotated = remap(image, lambda u, v: (u * cos - v * sin, u * sin + v * cos))
    return remap(rotated, lambda u, v: ((u - dx) / scale, (v - dy) / scale))


def jitter(image, brightness, contrast, contrast_first=False):
    def adjust_brightness(pixels):
        return (pixels * brightness).clip(0, 1)

    def adjust_contrast(pixels):
        mean_luma = (
            0.299 * pixels[..., 0] + 0.587 * pixels[..., 1] + 0.114 * pixels[..., 2]
        ).mean()
        return (mean_luma + (pixels - mean_luma) * contrast).clip(0, 1)

    return (
        adjust_brightness(adjust_contrast(image))
        if contrast_first
        else adjust_contrast(adjust_brightness(image))
    )
