"""Pixel layout helpers shared by image files and video frames.

Decoded images use Spark's image-row layout: height, width, nChannels,
mode and row-major bytes in BGR (or BGRA) order, grey as one channel.
These helpers run inside Arrow-batched tasks.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

# OpenCV type codes used by Spark's image rows, by channel count.
MODES = {1: 0, 2: 8, 3: 16, 4: 24}

# Channel normalisation of the model input: ImageNet means and standard
# deviations for red, green and blue.
MEAN = np.array([0.485, 0.456, 0.406])
STD = np.array([0.229, 0.224, 0.225])


# Rows of an image that a resize holds as floating-point numbers at a time.
RESIZED_ROWS = 64


def to_image_row(pixels: np.ndarray) -> tuple[int, int, int, int, bytes]:
    """Stored pixels (RGB order) -> (height, width, nChannels, mode, BGR bytes)."""
    h, w, c = pixels.shape
    if c >= 3:
        order = [2, 1, 0] + list(range(3, c))
        pixels = pixels[:, :, order]
    return h, w, c, MODES.get(c, -1), np.ascontiguousarray(pixels).tobytes()


def rgb(height: int, width: int, channels: int, data: bytes) -> np.ndarray:
    """An image row's bytes as a (height, width, 3) RGB uint8 array.

    Grey is copied to three channels; alpha is dropped.
    """
    arr = np.frombuffer(data, dtype=np.uint8).reshape(height, width, channels)
    if channels in (1, 2):
        return np.repeat(arr[:, :, :1], 3, axis=2)
    return arr[:, :, [2, 1, 0]]


def three_channels(pixels: np.ndarray) -> np.ndarray:
    """Stored pixels (RGB order) as (height, width, 3): grey is copied, alpha dropped."""
    return np.repeat(pixels[:, :, :1], 3, axis=2) if pixels.shape[2] < 3 else pixels[:, :, :3]


# The normalised value of each byte, one row per channel.
_NORMALISED = np.ascontiguousarray(((np.arange(256)[:, None] / 255.0 - MEAN) / STD).T)


def normalised(rgb_pixels: np.ndarray, dtype=np.float64) -> np.ndarray:
    """(h, w, 3) uint8 -> (3, h, w): (v / 255 - mean[c]) / std[c], computed in float64."""
    out = np.empty((3, *rgb_pixels.shape[:2]), dtype)
    for values, channel, target in zip(_NORMALISED.astype(dtype), np.moveaxis(rgb_pixels, 2, 0), out):
        np.take(values, channel, out=target, mode="clip")
    return out


def quadrant_means(tensor: np.ndarray) -> np.ndarray:
    """12 values: per quadrant (top-left, top-right, bottom-left,
    bottom-right) the mean of each channel; an empty quadrant gives 0.

    Top means row < floor(h / 2), left means column < floor(w / 2).
    """
    _, h, w = tensor.shape
    hh, hw = h // 2, w // 2
    out = []
    for rows in (slice(0, hh), slice(hh, h)):
        for cols in (slice(0, hw), slice(hw, w)):
            part = tensor[:, rows, cols]
            if part.shape[1] == 0 or part.shape[2] == 0:
                out.extend([0.0, 0.0, 0.0])
            else:
                out.extend(part.reshape(3, -1).mean(axis=1).tolist())
    return np.array(out)


@lru_cache(maxsize=256)
def _axis_weights(in_size: int, out_size: int) -> np.ndarray:
    """Triangle-filter weights (out_size x in_size), widened when shrinking."""
    scale = in_size / out_size
    support = max(scale, 1.0)
    weights = np.zeros((out_size, in_size))
    for i in range(out_size):
        centre = (i + 0.5) * scale
        lo = max(int(centre - support + 0.5), 0)
        hi = min(int(centre + support + 0.5), in_size)
        x = (np.arange(lo, hi) + 0.5 - centre) / support
        w = np.clip(1.0 - np.abs(x), 0.0, None)
        if w.sum() == 0:
            w = np.ones_like(w)
        weights[i, lo:hi] = w / w.sum()
    return weights


def resize_bilinear(pixels: np.ndarray, height: int, width: int) -> np.ndarray:
    """Separable bilinear resize of (h, w, c) uint8 to (height, width, c).

    The aspect ratio is not kept and nothing is cropped. Horizontal then
    vertical passes, each rounded to 8 bits.
    """
    h, w, c = pixels.shape
    wx = _axis_weights(w, width)
    wy = _axis_weights(h, height)
    # The weights of a pixel add up to 1, so no value leaves the range of a byte.
    tmp = np.empty((h, width, c))
    for rows in (slice(top, top + RESIZED_ROWS) for top in range(0, h, RESIZED_ROWS)):
        np.matmul(wx, pixels[rows].astype(np.float64), out=tmp[rows])
    np.rint(tmp, out=tmp)
    out = wy @ tmp.reshape(h, width * c)
    return np.rint(out, out=out).astype(np.uint8).reshape(height, width, c)
