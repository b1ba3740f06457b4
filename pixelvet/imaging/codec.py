"""Decode 8-bit PNG and 24-bit BMP images, and encode PNG, using only zlib and numpy.

JPEG, TIFF, WebP and less common PNG and BMP variants are treated as unreadable unless
``extra_formats`` enables the Pillow fallback. There is no limit on image size.
"""

from __future__ import annotations

import io
import struct
import zlib
from collections import defaultdict, deque
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

# The first two magic bytes of each image format.
FORMAT_SIGNATURES = {
    b"\x89P": "png",
    b"BM": "bmp",
    b"\xff\xd8": "jpeg",
    b"II": "tiff",
    b"MM": "tiff",
    b"RI": "webp",
}

_PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"
# Samples per pixel for the PNG colour types greyscale, RGB, palette and RGBA.
_PNG_CHANNELS = {0: 1, 2: 3, 3: 1, 6: 4}
_PNG_RGB, _PNG_PALETTE = 2, 3
_NUM_PNG_FILTERS = 5
# Each chunk decompresses to at most about 1000 times this size.
_DECOMPRESS_CHUNK_BYTES = 1 << 13


class UnreadableImageError(ValueError):
    """Raised when the content is not a complete, valid image. The message gives the reason."""


class _UnsupportedFormatError(UnreadableImageError):
    """Raised when the content may be a valid image but the built-in decoders do not support its format."""


class Raster(NamedTuple):
    """A validated image whose ``samples`` (row, column, channel) still have their PNG row ``filters`` applied."""

    samples: np.ndarray
    filters: np.ndarray | None = None
    palette: np.ndarray | None = None


def open_raster(
    content: bytes | None, extra_formats: bool = False, check_only: bool = False
) -> Raster | None:
    """Fully validate a file's content and return a raster that ``to_rgb`` can decode.

    With ``check_only``, PNG data is decompressed incrementally and discarded, and ``None`` is returned.
    This keeps memory usage low at any image size.
    """
    if not content:
        raise UnreadableImageError(
            "the content is missing" if content is None else "the file is empty"
        )
    if content[:2] not in FORMAT_SIGNATURES:
        raise UnreadableImageError("the content is no known picture format")
    try:
        if content.startswith(_PNG_SIGNATURE):
            return _open_png(content, check_only)
        if content.startswith(b"BM"):
            return _open_bmp(content)
        raise _UnsupportedFormatError("the content is neither PNG nor BMP")
    except struct.error as error:
        raise UnreadableImageError("the file is cut short") from error
    except zlib.error as error:
        raise UnreadableImageError("the compressed pixels are damaged") from error
    except _UnsupportedFormatError:
        if not extra_formats:
            raise
    return _open_with_pillow(content)


def _open_with_pillow(content: bytes) -> Raster:
    from PIL import Image

    Image.MAX_IMAGE_PIXELS = None
    try:
        with Image.open(
            io.BytesIO(content), formats=[FORMAT_SIGNATURES[content[:2]].upper()]
        ) as image:
            return Raster(np.asarray(image.convert("RGB")))
    except MemoryError:
        raise
    except Exception as error:
        # Pillow's decoders raise many unrelated exception types for corrupt files.
        raise UnreadableImageError(
            f"the picture cannot be decoded ({type(error).__name__})"
        ) from error


def _read_png_chunks(content: bytes) -> dict[bytes, bytes]:
    """Read all chunks through IEND, verify their checksums and concatenate their payloads by chunk type."""
    payloads = defaultdict(list)
    start = len(_PNG_SIGNATURE)
    while b"IEND" not in payloads:
        length, chunk_type = struct.unpack_from(">I4s", content, start)
        end = start + 8 + length
        if struct.unpack_from(">I", content, end)[0] != zlib.crc32(
            content[start + 4 : end]
        ):
            raise UnreadableImageError(
                f"the chunk at byte {start} has a wrong checksum"
            )
        payloads[chunk_type].append(content[start + 8 : end])
        start = end + 4
    return {chunk_type: b"".join(parts) for chunk_type, parts in payloads.items()}


def _decompress_scanlines(
    compressed: bytes, scanline_bytes: int, height: int
) -> Iterator[bytes]:
    """Yield decompressed PNG scanline data in chunks, validating the total size and each row's filter type."""
    decompressor = zlib.decompressobj()
    total_bytes = 0
    expected_bytes = scanline_bytes * height
    for start in range(0, len(compressed), _DECOMPRESS_CHUNK_BYTES):
        chunk = decompressor.decompress(
            compressed[start : start + _DECOMPRESS_CHUNK_BYTES]
        )
        filters = chunk[-total_bytes % scanline_bytes :: scanline_bytes]
        total_bytes = total_bytes + len(chunk)
        if total_bytes > expected_bytes:
            break
        if max(filters, default=0) >= _NUM_PNG_FILTERS:
            raise UnreadableImageError("a row has an unknown filter")
        yield chunk
    if total_bytes != expected_bytes or not decompressor.eof:
        raise UnreadableImageError("the pixel data does not match the picture's size")


def _open_png(content: bytes, check_only: bool) -> Raster | None:
    chunks = _read_png_chunks(content)
    if next(iter(chunks)) != b"IHDR":
        raise UnreadableImageError("the PNG header is missing")
    width, height, bit_depth, colour_type, *methods = struct.unpack(
        ">IIBBBBB", chunks[b"IHDR"]
    )
    if bit_depth != 8 or colour_type not in _PNG_CHANNELS or any(methods):
        raise _UnsupportedFormatError(
            "the PNG is not 8-bit grey, palette, RGB or RGBA without interlacing"
        )
    _validate_dimensions(width, height)

    palette = None
    if colour_type == _PNG_PALETTE:
        palette_data = chunks.get(b"PLTE", b"")
        if not 0 < len(palette_data) <= 768 or len(palette_data) % 3:
            raise UnreadableImageError("the palette is missing or malformed")
        palette = np.frombuffer(palette_data.ljust(768, b"\0"), np.uint8).reshape(
            256, 3
        )
    decompressed_chunks = _decompress_scanlines(
        chunks.get(b"IDAT", b""), 1 + width * _PNG_CHANNELS[colour_type], height
    )
    if check_only:
        deque(decompressed_chunks, maxlen=0)
        return None
    scanlines = np.frombuffer(b"".join(decompressed_chunks), np.uint8).reshape(
        height, -1
    )
    return Raster(scanlines[:, 1:].reshape(height, width, -1), scanlines[:, 0], palette)


def _open_bmp(content: bytes) -> Raster:
    offset, header_size, width, height, planes, bits_per_pixel, compression = (
        struct.unpack_from("<IIiiHHI", content, 10)
    )
    if (
        header_size < 40
        or offset < 14 + header_size
        or (planes, bits_per_pixel, compression) != (1, 24, 0)
    ):
        raise _UnsupportedFormatError("the BMP is not uncompressed 24-bit")
    rows = abs(height)
    stride = (3 * width + 3) // 4 * 4
    _validate_dimensions(width, rows)
    if len(content) < offset + rows * stride:
        raise UnreadableImageError("the file is cut short")
    scanlines = np.frombuffer(content, np.uint8, rows * stride, offset).reshape(
        rows, stride
    )
    top_down = scanlines[::-1] if height > 0 else scanlines
    return Raster(top_down[:, : 3 * width].reshape(rows, width, 3)[..., ::-1])


def _validate_dimensions(width: int, height: int) -> None:
    if min(width, height) < 1:
        raise UnreadableImageError(
            f"a size of {width} by {height} pixels is out of range"
        )


def _unfilter_scanlines(rasters: Sequence[Raster]) -> list[np.ndarray]:
    """Reverse the PNG row filters for a batch of similarly sized images.

    A sample depends on its left, upper and upper-left neighbours, so reconstruction is vectorized over
    each anti-diagonal. The channels of all images are stacked along the last axis.
    """
    height, width, _ = np.max([raster.samples.shape for raster in rasters], axis=0)
    channel_ends = np.cumsum([raster.samples.shape[2] for raster in rasters]).tolist()
    grid = np.zeros((height + 1, width + 1, channel_ends[-1]), np.uint8)
    filters = np.zeros((height, channel_ends[-1]), np.uint8)
    views = []
    for raster, end in zip(rasters, channel_ends):
        rows, columns, channels = raster.samples.shape
        views.append(grid[1 : rows + 1, 1 : columns + 1, end - channels : end])
        views[-1][...] = raster.samples
        filters[:rows, end - channels : end] = raster.filters[:, None]

    for diagonal in range(height + width - 1):
        y = np.arange(max(0, diagonal - width + 1), min(height, diagonal + 1))
        x = diagonal - y
        left, up, up_left = (
            grid[coords].astype(np.int16) for coords in ((y + 1, x), (y, x + 1), (y, x))
        )
        dist_left = abs(up - up_left)
        dist_up = abs(left - up_left)
        dist_up_left = abs(left + up - 2 * up_left)
        paeth = np.where(
            dist_left <= np.minimum(dist_up, dist_up_left),
            left,
            np.where(dist_up <= dist_up_left, up, up_left),
        )
        filter_type = filters[y]
        predictor = (
            left * (filter_type == 1)
            + up * (filter_type == 2)
            + ((left + up) >> 1) * (filter_type == 3)
            + paeth * (filter_type == 4)
        )
        grid[y + 1, x + 1] += predictor.astype(np.uint8)
    return views


def to_rgb(rasters: Sequence[Raster]) -> list[np.ndarray]:
    """Decode rasters to (row, column, RGB) uint8 arrays, expanding greyscale and palettes and dropping alpha."""
    samples = [raster.samples for raster in rasters]
    size_buckets = defaultdict(list)
    for index, raster in enumerate(rasters):
        if raster.filters is not None and raster.filters.any():
            size_buckets[
                tuple((dim - 1).bit_length() for dim in raster.samples.shape[:2])
            ].append(index)
    for indices in size_buckets.values():
        for index, unfiltered in zip(
            indices, _unfilter_scanlines([rasters[index] for index in indices])
        ):
            samples[index] = unfiltered

    def samples_to_rgb(values: np.ndarray, palette: np.ndarray | None) -> np.ndarray:
        if palette is not None:
            return palette[values[..., 0]]
        return (
            values.repeat(3, axis=2)
            if values.shape[2] == 1
            else np.ascontiguousarray(values[..., :3])
        )

    return [
        samples_to_rgb(values, raster.palette)
        for values, raster in zip(samples, rasters)
    ]


def encode_png(image: np.ndarray) -> bytes:
    """Encode a (row, column, RGB) array with values in [0, 1] as PNG."""
    height, width, _ = image.shape
    scanlines = np.zeros((height, 1 + 3 * width), np.uint8)
    scanlines[:, 1:] = np.rint(image * 255).reshape(height, -1)
    header = struct.pack(">IIBBBBB", width, height, 8, _PNG_RGB, 0, 0, 0)
    chunks = (b"IHDR" + header, b"IDAT" + zlib.compress(scanlines), b"IEND")
    framed_chunks = (
        struct.pack(">I", len(chunk) - 4) + chunk + struct.pack(">I", zlib.crc32(chunk))
        for chunk in chunks
    )
    return _PNG_SIGNATURE + b"".join(framed_chunks)
