"""Single-image resizing and augmentation. Input images are never modified in place."""

from __future__ import annotations

from functools import lru_cache
from math import ceil, cos, radians, sin

import numpy as np

from sorthouse.arrays import take_unchecked

BILINEAR, BICUBIC = RESIZE_FILTERS = ("bilinear", "bicubic")

# Each output sample depends on a few neighbours, so a band of outputs is a small matrix product.
_BAND_SIZE = 32

# Rotate images in strips so the working arrays fit in the CPU cache.
_STRIP_PIXELS = 17_000

Bands = list[tuple[slice, slice, np.ndarray]]


def _build_bands(indices: np.ndarray, weights: np.ndarray) -> Bands:
    """Convert (output, tap) indices and weights to (output slice, input slice, matrix) bands."""
    outputs = np.arange(len(indices))
    out_starts = outputs[::_BAND_SIZE]
    in_starts = np.minimum.reduceat(indices, out_starts).min(axis=1)
    in_ends = np.maximum.reduceat(indices, out_starts).max(axis=1) + 1
    matrix = np.zeros((len(outputs), (in_ends - in_starts).max()), dtype=np.float32)
    np.add.at(
        matrix,
        (outputs[:, None], indices - in_starts[outputs // _BAND_SIZE, None]),
        weights,
    )
    return [
        (
            slice(out_start, out_start + _BAND_SIZE),
            slice(in_start, in_end),
            matrix[out_start:][:_BAND_SIZE, : in_end - in_start],
        )
        for out_start, in_start, in_end in zip(
            out_starts.tolist(), in_starts.tolist(), in_ends.tolist()
        )
    ]


def _resample_horizontal(picture: np.ndarray, bands: Bands) -> np.ndarray:
    rows = picture.reshape(-1, picture.shape[2])
    result = np.empty(
        (len(rows), sum(len(matrix) for *_, matrix in bands)), dtype=np.float32
    )
    for out_slice, in_slice, matrix in bands:
        np.matmul(rows[:, in_slice], matrix.T.copy(), out=result[:, out_slice])
    return result.reshape(*picture.shape[:2], -1)


def _resample_vertical(picture: np.ndarray, bands: Bands) -> np.ndarray:
    height = sum(len(matrix) for *_, matrix in bands)
    result = np.empty((len(picture), height, picture.shape[2]), dtype=np.float32)
    for out_slice, in_slice, matrix in bands:
        np.matmul(matrix, picture[:, in_slice], out=result[:, out_slice])
    return result


def _linear_bands(positions: np.ndarray, size: int) -> Bands:
    """Build linear interpolation bands for the positions, reflecting at the image borders."""
    lower = np.floor(positions)
    indices = (lower.astype(int)[:, None] + [0, 1]) % (2 * size)
    weights = np.column_stack([1 - (positions - lower), positions - lower])
    return _build_bands(np.minimum(indices, 2 * size - 1 - indices), weights)


def _pixel_centres(size: int, new_size: int) -> np.ndarray:
    return (np.arange(new_size) + 0.5) * size / new_size - 0.5


@lru_cache(maxsize=256)
def _bilinear_bands(size: int, new_size: int) -> Bands:
    return _linear_bands(_pixel_centres(size, new_size).clip(0, size - 1), size)


@lru_cache(maxsize=256)
def _bicubic_bands(size: int, new_size: int) -> Bands:
    """Build cubic kernel bands (a = -0.5), widened when downsampling and renormalized at edges."""
    scale = max(size / new_size, 1)
    centres = _pixel_centres(size, new_size)[:, None]
    radius = ceil(2 * scale)
    indices = np.floor(centres).astype(int) + np.arange(1 - radius, radius + 1)
    x = np.abs(indices - centres) / scale
    kernel = np.where(
        x < 1, (1.5 * x - 2.5) * x * x + 1, ((2.5 - 0.5 * x) * x - 4) * x + 2
    )
    weights = kernel * ((x < 2) & (indices >= 0) & (indices < size))
    return _build_bands(
        indices.clip(0, size - 1), weights / weights.sum(axis=1, keepdims=True)
    )


def resize_bilinear(picture: np.ndarray, height: int, width: int) -> np.ndarray:
    """Resize bilinearly with half-pixel centres, without antialiasing or rounding."""
    if picture.shape[1:] == (height, width):
        return np.asarray(picture, np.float32)
    resized_x = _resample_horizontal(picture, _bilinear_bands(picture.shape[2], width))
    return _resample_vertical(resized_x, _bilinear_bands(picture.shape[1], height))


def resize_bicubic(picture: np.ndarray, height: int, width: int) -> np.ndarray:
    """Resize as imaging libraries do: antialiased, rounding to 8-bit values after each axis."""
    resized_x = np.floor(
        _resample_horizontal(picture, _bicubic_bands(picture.shape[2], width)) + 0.5
    ).clip(0, 255)
    return np.floor(
        _resample_vertical(resized_x, _bicubic_bands(picture.shape[1], height)) + 0.5
    ).clip(0, 255)


def resize(picture: np.ndarray, size: int, resize_filter: str) -> np.ndarray:
    """Resize to a square, ignoring the aspect ratio."""
    if resize_filter == BICUBIC:
        return resize_bicubic(picture, size, size)
    if resize_filter == BILINEAR:
        return resize_bilinear(picture, size, size).clip(0, 255)
    raise ValueError(
        f"Unknown resize filter {resize_filter!r}; choose one of {RESIZE_FILTERS}."
    )


def divide(picture: np.ndarray, divisor: float) -> np.ndarray:
    return picture if divisor == 1 else picture / np.float32(divisor)


def flip(picture: np.ndarray, flipped: bool) -> np.ndarray:
    return picture[..., ::-1] if flipped else picture


def zoom(picture: np.ndarray, factor: float) -> np.ndarray:
    """Scale the sampling grid about the centre by ``factor``. Values above 1 zoom out."""
    bands = {
        size: _linear_bands(
            (np.arange(size) - (size - 1) / 2) * factor + (size - 1) / 2, size
        )
        for size in set(picture.shape[1:])
    }
    return _resample_vertical(
        _resample_horizontal(picture, bands[picture.shape[2]]), bands[picture.shape[1]]
    )


def rotate(picture: np.ndarray, degrees: float) -> np.ndarray:
    """Rotate about the centre using bilinear interpolation and symmetric padding."""
    _, height, width = picture.shape
    cosine = cos(radians(degrees))
    sine = sin(radians(degrees))
    dx = np.arange(width) - (width - 1) / 2
    dy = np.arange(height) - (height - 1) / 2
    pad_x = 2 + max(0, ceil(dx[-1] * (abs(cosine) - 1) + dy[-1] * abs(sine)))
    pad_y = 2 + max(0, ceil(dy[-1] * (abs(cosine) - 1) + dx[-1] * abs(sine)))
    stride = width + 2 * pad_x

    x = np.float32(dx * cosine + dx[-1] + pad_x) - np.float32(dy * sine)[:, None]
    y = np.float32(dx * sine + dy[-1] + pad_y) + np.float32(dy * cosine)[:, None]
    top_left = (_extract_integer_parts(y) * stride + _extract_integer_parts(x)).astype(
        np.intp
    )

    def lerp_inplace(first: np.ndarray, second: np.ndarray, weight: np.ndarray) -> None:
        second -= first
        second *= weight
        first += second

    def interpolate_x(flat: np.ndarray, rows: slice, out: np.ndarray) -> np.ndarray:
        right = take_unchecked(flat[1:], top_left[rows], scratch[: len(out)])
        lerp_inplace(take_unchecked(flat, top_left[rows], out), right, x[rows])
        return out

    result = np.empty(picture.shape, np.float32)
    lower, scratch = np.empty((2, max(1, _STRIP_PIXELS // width), width), np.float32)
    for channel, rotated in zip(picture, result):
        flat = _mirror_pad(channel, pad_y, pad_x).ravel()
        for start in range(0, height, len(lower)):
            rows = slice(start, start + len(lower))
            upper = interpolate_x(flat, rows, rotated[rows])
            lerp_inplace(
                upper, interpolate_x(flat[stride:], rows, lower[: len(upper)]), y[rows]
            )
    return result


def _extract_integer_parts(positions: np.ndarray) -> np.ndarray:
    """Return the floor of ``positions``, replacing them in place with their fractional parts."""
    integer_parts = np.floor(positions)
    positions -= integer_parts
    return integer_parts.astype(np.int32)


def _mirror_pad(channel: np.ndarray, pad_y: int, pad_x: int) -> np.ndarray:
    """Pad a channel symmetrically, using the slower ``np.pad`` only if padding exceeds its size."""
    height, width = channel.shape
    if pad_y > height or pad_x > width:
        return np.pad(
            channel.astype(np.float32), ((pad_y, pad_y), (pad_x, pad_x)), "symmetric"
        )
    padded = np.empty((height + 2 * pad_y, width + 2 * pad_x), np.float32)
    padded[pad_y:-pad_y, pad_x:-pad_x] = channel
    for view, pad in (padded[pad_y:-pad_y].T, pad_x), (padded, pad_y):
        view[:pad] = view[pad : 2 * pad][::-1]
        view[-pad:] = view[-2 * pad : -pad][::-1]
    return padded


def adjust_contrast(picture: np.ndarray, factor: float) -> np.ndarray:
    """Scale each pixel's deviation from its channel mean and clip to [0, 255]."""
    adjusted = picture * np.float32(factor)
    adjusted += picture.mean(axis=(1, 2), keepdims=True) * (1 - factor)
    return adjusted.clip(0, 255, out=adjusted)
