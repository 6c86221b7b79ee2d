"""Resizing, colour histograms and HOG descriptors for individual images."""

from __future__ import annotations

import numpy as np

_BLOCK_EPSILON = 1e-10
_BLOCK_CAP = 0.2


def resize_nearest(pixels: np.ndarray, size: int) -> np.ndarray:
    """Resize an image to a square using nearest-neighbour sampling at pixel centres."""
    centres = 2 * np.arange(size) + 1
    rows, columns = (centres * dim // (2 * size) for dim in pixels.shape[:2])
    return pixels.take(rows, axis=0).take(columns, axis=1)


def resize_bilinear(pixels: np.ndarray, size: int) -> np.ndarray:
    """Resize bilinearly to a square, with half-pixel centres, edge replication and no rounding.

    For uint8 input and a size of 64 or 128, every result is exactly representable in float32.
    """
    height, width, channels = pixels.shape
    # Flatten each row so NumPy does not loop over the short channel axis for every pixel.
    values = pixels.astype(np.float32).reshape(height, width * channels)
    for axis, dim, stride in ((1, width, channels), (0, height, 1)):
        fraction, lower = np.modf(
            ((np.arange(size) + 0.5) * dim / size - 0.5).clip(0, dim - 1)
        )
        bounds = np.minimum([lower, lower + 1], dim - 1).astype(np.intp)
        indices = (bounds[..., None] * stride + np.arange(stride)).reshape(2, -1)
        values, delta = (values.take(idx, axis) for idx in indices)
        delta -= values
        delta *= np.expand_dims(fraction.astype(np.float32).repeat(stride), 1 - axis)
        values += delta
    return values.reshape(size, size, channels)


def average_pool(pixels: np.ndarray, size: int) -> np.ndarray:
    """Downsample a square image by average pooling. ``size`` must divide its side length."""
    side, _, channels = pixels.shape
    row_means = pixels.reshape(size, side // size, -1).mean(axis=1)
    return row_means.reshape(size, size, side // size, channels).mean(axis=2)


def color_histogram(pixels: np.ndarray, bins: int = 32) -> np.ndarray:
    """Return concatenated per-channel histograms with equal-width bins over 0..255."""
    channel_bins = (
        (pixels * (bins / 256)).astype(np.uint8).reshape(-1, pixels.shape[2]).T
    )
    counts = [np.bincount(values, minlength=bins) for values in channel_bins]
    return np.concatenate(counts, dtype=np.int32)


def oriented_gradients(
    pixels: np.ndarray, orientations: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the magnitude and orientation bin of each pixel's strongest channel gradient."""
    values = pixels.astype(np.float32)
    height, width, channels = values.shape
    dx, dy = np.zeros((2, height, width, channels), np.float32)
    dx[:, 1:-1] = values[:, 2:] - values[:, :-2]
    dy[1:-1] = values[2:] - values[:-2]
    pixel_offsets = np.arange(0, values.size, channels).reshape(height, width)
    max_indices = pixel_offsets + (dx * dx + dy * dy).argmax(axis=2)
    gx, gy = (component.take(max_indices).astype(np.float64) for component in (dx, dy))
    angle_over_pi = np.arctan2(gy, gx) / np.pi
    orientation = np.floor(angle_over_pi * orientations).astype(int) % orientations
    return np.sqrt(gx * gx + gy * gy), orientation


def hog(pixels: np.ndarray, orientations: int = 8, cell: int = 8) -> np.ndarray:
    """Compute histograms of oriented gradients (Dalal and Triggs, 2005) for an image in 0..255.

    Overlapping blocks of 2 x 2 cells are L2-Hys normalized and flattened in row-major order.
    """
    magnitude, orientation = oriented_gradients(pixels, orientations)
    cell_row, cell_column = (np.arange(dim) // cell for dim in magnitude.shape)
    shape = (cell_row[-1] + 1, cell_column[-1] + 1, orientations)
    bin_indices = (
        cell_row[:, None] * shape[1] + cell_column
    ) * orientations + orientation
    cells = np.bincount(bin_indices.ravel(), magnitude.ravel(), np.prod(shape)).reshape(
        shape
    )
    cells /= 255 * cell * cell
    blocks = np.dstack([cells[:-1, :-1], cells[:-1, 1:], cells[1:, :-1], cells[1:, 1:]])
    return _l2_normalize(np.minimum(_l2_normalize(blocks), _BLOCK_CAP)).ravel()


def _l2_normalize(blocks: np.ndarray) -> np.ndarray:
    return blocks / np.sqrt(
        (blocks * blocks).sum(axis=2, keepdims=True) + _BLOCK_EPSILON
    )
