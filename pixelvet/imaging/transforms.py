"""Image resizing, augmentation and normalization. A batch is an array with axes (image, row, column, RGB)."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
from numpy.typing import ArrayLike

# ImageNet RGB means and standard deviations, as expected by pretrained networks.
CHANNEL_MEAN = (0.485, 0.456, 0.406)
CHANNEL_STD = (0.229, 0.224, 0.225)
# Luma coefficients for RGB to greyscale conversion (ITU-R BT.601).
GREY_WEIGHTS = (0.299, 0.587, 0.114)

_OUTPUTS_PER_BAND = 32

Kernel = Callable[[np.ndarray], np.ndarray]
Bands = list[tuple[slice, np.ndarray]]


def triangle(distance: np.ndarray) -> np.ndarray:
    """Evaluate the triangle kernel used for bilinear resampling."""
    return np.maximum(0, 1 - distance)


def cubic(distance: np.ndarray) -> np.ndarray:
    """Evaluate the cubic convolution kernel with a = -0.5."""
    near = (1.5 * distance - 2.5) * distance**2 + 1
    far = ((2.5 - 0.5 * distance) * distance - 4) * distance + 2
    return np.where(distance < 1, near, np.where(distance < 2, far, 0))


def compute_resampling_weights(
    input_size: int, size: int, kernel: Kernel = triangle
) -> np.ndarray:
    """Compute the (size, input_size) resampling matrix for one axis, widening the kernel when downsampling."""
    step = input_size / size
    offsets = np.arange(input_size) + 0.5 - (np.arange(size)[:, None] + 0.5) * step
    weights = kernel(np.abs(offsets) / max(step, 1))
    return weights / weights.sum(axis=1, keepdims=True)


def _split_into_bands(weights: np.ndarray) -> Bands:
    """Split a resampling matrix into row bands, each trimmed to the range of source pixels it uses."""
    bands = []
    for start in range(0, len(weights), _OUTPUTS_PER_BAND):
        band = weights[start : start + _OUTPUTS_PER_BAND]
        nonzero_columns = np.flatnonzero(band.any(axis=0))
        source_slice = slice(nonzero_columns[0], nonzero_columns[-1] + 1)
        bands.append((source_slice, np.ascontiguousarray(band[:, source_slice])))
    return bands


def stack_by_shape(
    images: Sequence[np.ndarray],
) -> Iterator[tuple[list[int], np.ndarray]]:
    """Group images by shape and yield each group's indices in ``images`` with its stacked batch."""
    indices_by_shape = defaultdict(list)
    for index, image in enumerate(images):
        indices_by_shape[image.shape].append(index)
    for indices in indices_by_shape.values():
        yield indices, np.array([images[index] for index in indices])


def resize(
    images: Sequence[np.ndarray], size: int, kernel: Kernel = triangle
) -> np.ndarray:
    """Resize uint8 images of any shape to ``size`` by ``size`` and return one batch, divided by 255."""
    input_sizes = {dim for image in images for dim in image.shape[:2]}
    bands = {
        dim: _split_into_bands(compute_resampling_weights(dim, size, kernel))
        for dim in input_sizes
    }
    resized = np.empty((len(images), 3, size, size))
    for indices, batch in stack_by_shape(images):
        planes = np.ascontiguousarray(batch.transpose(0, 3, 1, 2), np.float64)
        planes = np.concatenate(
            [weights @ planes[:, :, rows] for rows, weights in bands[batch.shape[1]]],
            axis=2,
        )
        parts = [
            planes[..., columns] @ weights.T
            for columns, weights in bands[batch.shape[2]]
        ]
        resized[indices] = np.concatenate(parts, axis=3)
    resized /= 255
    return resized.transpose(0, 2, 3, 1)


def normalize(batch: np.ndarray) -> np.ndarray:
    """Standardize a batch with values in [0, 1] and return model inputs in channels-first (NCHW) layout."""
    mean, std = (
        np.array(values, batch.dtype)[:, None, None]
        for values in (CHANNEL_MEAN, CHANNEL_STD)
    )
    planes = batch.transpose(0, 3, 1, 2).copy()
    planes -= mean
    planes /= std
    return planes


def apply_affine_transform(
    batch: np.ndarray,
    angle_degrees: ArrayLike,
    shift_x: ArrayLike,
    shift_y: ArrayLike,
    scale: ArrayLike,
) -> np.ndarray:
    """Rotate about the centre, then translate by whole pixels and scale. Out-of-bounds pixels are black.

    Each parameter is a scalar or one value per image. Both steps use nearest-neighbour sampling, so
    their inverse mappings are composed and the pixels are copied only once.
    """
    batch_size, height, width, _ = batch.shape
    angle, shift_x, shift_y, scale = (
        np.broadcast_to(param, batch_size)
        for param in (np.radians(angle_degrees), shift_x, shift_y, scale)
    )

    def to_pixel_coords(
        u: np.ndarray, v: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        u += width / 2
        v += height / 2
        x, y = np.floor(u, out=u), np.floor(v, out=v)
        return x, y, ((x >= 0) & (x < width)) & ((y >= 0) & (y < height))

    def to_centred_coords(
        x: np.ndarray, y: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return x + 0.5 - width / 2, y + 0.5 - height / 2

    # Coordinate arrays have axes (row, column, image).
    u, v = to_centred_coords(
        np.arange(width)[:, None], np.arange(height)[:, None, None]
    )
    x, y, in_rotated = to_pixel_coords(
        (u - np.rint(shift_x * width)) / scale, (v - np.rint(shift_y * height)) / scale
    )
    u, v = to_centred_coords(x, y)
    x, y, in_source = to_pixel_coords(
        u * np.cos(angle) - v * np.sin(angle), u * np.sin(angle) + v * np.cos(angle)
    )
    y += np.arange(batch_size) * float(height)
    y *= width
    y += x
    warped = batch.reshape(-1, 3).take(
        y.transpose(2, 0, 1).astype(np.intp, order="C").ravel(), axis=0, mode="clip"
    )
    warped[np.flatnonzero(~(in_rotated & in_source).transpose(2, 0, 1))] = 0
    return warped.reshape(batch.shape)


def apply_color_jitter(
    batch: np.ndarray,
    brightness: ArrayLike,
    contrast: ArrayLike,
    contrast_first: ArrayLike = False,
) -> np.ndarray:
    """Adjust brightness and contrast, clipping to [0, 1] after each step.

    Contrast is scaled around each image's greyscale mean. Each parameter is a scalar or one value per image.
    """
    pre_brightness, post_brightness = np.where(contrast_first, 1, brightness), np.where(
        contrast_first, brightness, 1
    )
    pre_brightness, contrast, post_brightness = (
        np.asarray(factor, batch.dtype).reshape(-1, 1, 1, 1)
        for factor in (pre_brightness, contrast, post_brightness)
    )
    batch = batch * pre_brightness
    batch.clip(0, 1, out=batch)
    greyscale = batch.reshape(len(batch), -1, 3) @ np.array(GREY_WEIGHTS, batch.dtype)
    mean = greyscale.mean(axis=1).reshape(-1, 1, 1, 1)
    batch -= mean
    batch *= contrast
    batch += mean
    batch.clip(0, 1, out=batch)
    batch *= post_brightness
    return batch.clip(0, 1, out=batch)


def augment(batch: np.ndarray, settings: Mapping[str, ArrayLike]) -> np.ndarray:
    """Apply an affine transform and colour jitter to a batch, using the columns of an augmentation plan."""
    affine_params = (
        np.asarray(settings[name])
        for name in ("angle_degrees", "shift_x", "shift_y", "scale")
    )
    jitter_params = (
        np.asarray(settings[name])
        for name in ("brightness", "contrast", "contrast_first")
    )
    return apply_color_jitter(
        apply_affine_transform(batch, *affine_params), *jitter_params
    )
