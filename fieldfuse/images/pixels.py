"""Pixel operations on a single image. Images are uint8 arrays of shape (3, height, width)."""

import functools
import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

# RGB weights for greyscale conversion (ITU-R BT.601).
GREY_WEIGHTS = np.array([0.299, 0.587, 0.114], np.float32)

# Kernel function and support radius of each resampling filter.
FILTERS = {
    "bilinear": (lambda distance: np.maximum(1 - distance, 0), 1),
    "lanczos": (
        lambda distance: np.sinc(distance) * np.sinc(distance / 3) * (distance < 3),
        3,
    ),
}
BAND_PIXELS = 56


class Box(NamedTuple):
    top: int
    left: int
    height: int
    width: int


def crop(image: np.ndarray, box: Box) -> np.ndarray:
    return image[:, box.top : box.top + box.height, box.left : box.left + box.width]


def resize(
    image: np.ndarray, height: int, width: int, method: str, keep: Box | None = None
) -> np.ndarray:
    """Resize each axis separately by matrix multiplication. If `keep` is given, compute only that output region."""
    keep = keep or Box(0, 0, height, width)
    resized_x = np.empty((3, image.shape[1], keep.width), np.float32)
    for target, source, weights in _bands(
        image.shape[2], width, keep.left, keep.width, method
    ):
        np.matmul(
            image[:, :, source].astype(np.float32, order="C"),
            weights.T,
            out=resized_x[:, :, target],
        )
    resized = np.empty((3, keep.height, keep.width), np.float32)
    for target, source, weights in _bands(
        image.shape[1], height, keep.top, keep.height, method
    ):
        np.matmul(weights, resized_x[:, source], out=resized[:, target])
    return _to_uint8(resized)


@functools.lru_cache(maxsize=512)
def _bands(
    size: int, new_size: int, first: int, count: int, method: str
) -> list[tuple[slice, slice, np.ndarray]]:
    """Return the target slice, source slice and resampling weights for each band of output pixels.

    The kernel widens when downsampling. Skipping source pixels outside its support avoids most of the computation.
    """
    (kernel, radius), scale = FILTERS[method], size / new_size
    kernel_scale, bands = max(scale, 1.0), []
    for start in range(0, count, BAND_PIXELS):
        target = slice(start, min(start + BAND_PIXELS, count))
        centres = (first + np.arange(target.start, target.stop) + 0.5) * scale
        source = slice(
            max(0, int(centres[0] - radius * kernel_scale)),
            min(size, int(centres[-1] + radius * kernel_scale) + 1),
        )
        weights = kernel(
            np.abs(np.arange(source.start, source.stop) + 0.5 - centres[:, None])
            / kernel_scale
        )
        bands.append(
            (
                target,
                source,
                (weights / weights.sum(axis=1, keepdims=True)).astype(np.float32),
            )
        )
    return bands


def flip(image: np.ndarray, horizontal: bool, vertical: bool) -> np.ndarray:
    return image[:, :: -1 if vertical else 1, :: -1 if horizontal else 1]


def rotate(image: np.ndarray, degrees: float) -> np.ndarray:
    """Rotate counter-clockwise about the centre, using nearest-neighbour interpolation and black fill."""
    _, height, width = image.shape
    cos = math.cos(math.radians(degrees))
    sin = math.sin(math.radians(degrees))
    x = np.arange(width) + 0.5 - width / 2
    y = np.arange(height) + 0.5 - height / 2
    # Out-of-bounds coordinates are clipped to a one-pixel black border, so no mask is needed.
    padded = np.zeros((3, height + 2, width + 2), np.uint8)
    padded[:, 1:-1, 1:-1] = image
    columns = (
        np.add.outer(width / 2 + 1 - y * sin, x * cos)
        .astype(np.int32)
        .clip(0, width + 1)
    )
    rows = (
        np.add.outer(height / 2 + 1 + y * cos, x * sin)
        .astype(np.int32)
        .clip(0, height + 1)
    )
    return padded.reshape(3, -1).take(rows * (width + 2) + columns, axis=1)


def adjust_colours(
    image: np.ndarray,
    order: str,
    brightness: float,
    contrast: float,
    saturation: float,
    hue: float,
) -> np.ndarray:
    """Apply the four colour adjustments in the order of their initials in `order`, clipping after each."""
    values = image.astype(np.float32, order="C").reshape(3, -1)
    for step in order:
        if step == "b":
            _blend(values, 0.0, brightness)
        elif step == "c":
            _blend(values, (GREY_WEIGHTS @ values).mean(), contrast)
        elif step == "s":
            _blend(values, GREY_WEIGHTS @ values, saturation)
        else:
            _shift_hue(values, hue)
    return _to_uint8(values).reshape(image.shape)


def _blend(values: np.ndarray, grey: np.ndarray | float, factor: float) -> None:
    values *= factor
    values += grey * (1 - factor)
    values.clip(0, 255, out=values)


def _shift_hue(values: np.ndarray, hue_shift: float) -> None:
    """Shift each pixel's hue in place along the HSV hexagon, whose vertices 0, 2 and 4 are red, green and blue."""
    red, green, blue = values
    max_rgb = values.max(axis=0)
    min_rgb = values.min(axis=0)
    chroma = max_rgb - min_rgb
    # Hue is the signed distance from red along the hexagon, negative where blue exceeds green.
    hue = np.subtract(max_rgb, red, out=max_rgb)
    hue += green - min_rgb
    hue += blue - min_rgb
    hue /= chroma + 1e-12
    np.copysign(hue, green - blue, out=hue)
    # In-place operations keep the arrays in the CPU cache.
    wraps = np.empty_like(hue)
    for vertex, channel in zip((0, 2, 4), values):
        distance = np.add(hue, 6 * hue_shift - vertex, out=channel)
        np.rint(np.divide(distance, 6, out=wraps), out=wraps)
        distance -= np.multiply(wraps, 6, out=wraps)
        np.subtract(2, np.abs(distance, out=distance), out=distance).clip(
            0, 1, out=channel
        )
        channel *= chroma
        channel += min_rgb


def normalize(
    image: np.ndarray, means: Sequence[float], stds: Sequence[float]
) -> np.ndarray:
    """Compute (value / 255 - mean) / std per channel in double precision and return it as float32."""
    mean, std = (255 * np.reshape(values, (3, 1, 1)) for values in (means, stds))
    tensor = image.astype(np.float64, order="C")
    tensor -= mean
    tensor *= 1 / std
    return tensor.astype(np.float32)


def _to_uint8(values: np.ndarray) -> np.ndarray:
    values += 0.5
    return values.clip(0, 255, out=values).astype(np.uint8)
