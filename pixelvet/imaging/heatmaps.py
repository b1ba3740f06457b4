"""Compute and render Grad-CAM heatmaps and saliency maps."""

from __future__ import annotations

import numpy as np

# The jet colormap as (value, intensity) control points for red, green and blue.
JET_COLORMAP = (
    ((0, 0), (0.35, 0), (0.66, 1), (0.89, 1), (1, 0.5)),
    ((0, 0), (0.125, 0), (0.375, 1), (0.64, 1), (0.91, 0), (1, 0)),
    ((0, 0.5), (0.11, 1), (0.34, 1), (0.65, 0), (1, 0)),
)
# Opacity of the heatmap in an overlay.
OVERLAY_ALPHA = 0.4


def compute_grad_cam(activations: np.ndarray, gradients: np.ndarray) -> np.ndarray:
    """Sum (channel, position) activations over channels, weighted by mean gradient, and apply ReLU.

    Dividing last ensures that terms that cancel give exactly 0, rather than rounding noise that
    min-max scaling would amplify.
    """
    return np.maximum(gradients.sum(axis=1) @ activations, 0) / activations.shape[1]


def min_max_scale(values: np.ndarray) -> np.ndarray:
    """Rescale ``values`` to [0, 1]. Constant input returns all zeros."""
    shifted = values - values.min()
    return shifted / (shifted.max() or 1)


def to_heatmap(cam: np.ndarray, size: int) -> np.ndarray:
    """Resize an activation map to ``size`` by ``size`` with bilinear interpolation, then rescale to [0, 1]."""
    for _ in range(2):
        position = ((np.arange(size) + 0.5) * len(cam) / size - 0.5).clip(
            0, len(cam) - 1
        )
        low = position.astype(np.intp)
        high = np.minimum(low + 1, len(cam) - 1)
        cam = (cam[low] + (cam[high] - cam[low]) * (position - low)[:, None]).T
    return min_max_scale(cam)


def to_saliency(input_gradients: np.ndarray) -> np.ndarray:
    """Return each pixel's maximum absolute gradient across its three channels, rescaled to [0, 1]."""
    return min_max_scale(np.abs(input_gradients).reshape(3, -1).max(axis=0))


def colourize(heatmap: np.ndarray) -> np.ndarray:
    """Apply the jet colormap to a heatmap, returning (row, column, RGB) values in [0, 1]."""
    return np.stack(
        [np.interp(heatmap, *zip(*points)) for points in JET_COLORMAP], axis=-1
    )


def blend(
    image: np.ndarray, heatmap: np.ndarray, alpha: float = OVERLAY_ALPHA
) -> np.ndarray:
    """Alpha-blend the coloured heatmap over an image of the same size."""
    return (1 - alpha) * image + alpha * colourize(heatmap)
