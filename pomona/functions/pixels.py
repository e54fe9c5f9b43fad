"""NumPy pixel kernels run inside Arrow-batched Spark UDFs.

Images are interleaved bytes, row-major: byte ``(y*width + x)*nChannels + c``
holds channel ``c`` of pixel (y, x). Colour images are stored B, G, R(, A), as
Spark's image source decodes them.

The bicubic resize follows the fixed-point separable filter used by common
imaging libraries:

* kernel: Keys' cubic convolution with a = -0.5, support 2;
* per axis: ``scale = in/out``, ``s = max(scale, 1)``; output ``i`` has centre
  ``c = (i + 0.5)*scale`` and reads inputs ``j`` in
  ``[max(0, floor(c - 2s + 0.5)), min(in, floor(c + 2s + 0.5)))`` with weights
  ``K((j + 0.5 - c)/s)`` normalised to sum 1;
* weights are rounded to 22 fractional bits; each pass adds half a unit,
  shifts, and clips to 0..255; the horizontal pass runs first.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

PRECISION_BITS = 22  # fractional bits of the fixed-point resize weights
CUBIC_A = -0.5  # Keys' cubic parameter
CUBIC_SUPPORT = 2.0


def cubic_kernel(x: np.ndarray) -> np.ndarray:
    x = np.abs(x)
    a = CUBIC_A
    near = ((a + 2.0) * x - (a + 3.0)) * x * x + 1.0
    far = (((x - 5.0) * x + 8.0) * x - 4.0) * a
    return np.where(x < 1.0, near, np.where(x < 2.0, far, 0.0))


@lru_cache(maxsize=512)
def resize_weights(in_size: int, out_size: int) -> np.ndarray:
    """Fixed-point weight matrix (out_size x in_size) for one axis, as float64.

    The entries are integers (weights scaled by 2**22), so float64 matrix
    products of byte images are exact.
    """
    scale = in_size / out_size
    filterscale = max(scale, 1.0)
    support = CUBIC_SUPPORT * filterscale
    weights = np.zeros((out_size, in_size), dtype=np.float64)
    for i in range(out_size):
        centre = (i + 0.5) * scale
        lo = max(0, int(np.floor(centre - support + 0.5)))
        hi = min(in_size, int(np.floor(centre + support + 0.5)))
        j = np.arange(lo, hi)
        w = cubic_kernel((j + 0.5 - centre) / filterscale)
        total = w.sum()
        if total != 0.0:
            w = w / total
        scaled = w * (1 << PRECISION_BITS)
        weights[i, lo:hi] = np.where(scaled < 0, np.ceil(scaled - 0.5), np.floor(scaled + 0.5))
    weights.setflags(write=False)
    return weights


def _fixed_point_pass(acc: np.ndarray) -> np.ndarray:
    out = np.floor((acc + (1 << (PRECISION_BITS - 1))) / (1 << PRECISION_BITS))
    return np.clip(out, 0, 255).astype(np.uint8)


def resize(img: np.ndarray, out_h: int, out_w: int) -> np.ndarray:
    """Bicubic resize of a (h, w, c) uint8 image to (out_h, out_w, c)."""
    h, w, _ = img.shape
    out = img
    if out_w != w:
        wx = resize_weights(w, out_w)
        # (h, w, c) -> (h, out_w, c): weighted sums over the width axis.
        out = _fixed_point_pass(np.einsum("ij,hjc->hic", wx, out.astype(np.float64), optimize=True))
    if out_h != h:
        wy = resize_weights(h, out_h)
        out = _fixed_point_pass(np.einsum("ij,jwc->iwc", wy, out.astype(np.float64), optimize=True))
    return out


def as_image(data: bytes, height: int, width: int, channels: int) -> np.ndarray | None:
    """View stored bytes as an (h, w, c) uint8 array, or None when they do not fit."""
    if data is None or height is None or height <= 0 or width <= 0 or channels <= 0:
        return None
    buf = np.frombuffer(data, dtype=np.uint8)
    if buf.size != height * width * channels:
        return None
    return buf.reshape(height, width, channels)


def grey(img: np.ndarray) -> np.ndarray:
    """One grey channel: floor((B+G+R)/3) of the first three channels; grey stays grey."""
    if img.shape[2] == 1:
        return img
    total = img[:, :, 0].astype(np.uint16) + img[:, :, 1] + img[:, :, 2]
    return (total // 3).astype(np.uint8)[:, :, None]


def three_channels(img: np.ndarray) -> np.ndarray:
    """B, G, R channels: alpha dropped, a grey channel repeated three times."""
    c = img.shape[2]
    if c == 1:
        return np.repeat(img, 3, axis=2)
    return img[:, :, :3]


def reverse_colour(img: np.ndarray) -> np.ndarray:
    """Reverse the colour channels (B,G,R <-> R,G,B); alpha stays last."""
    c = img.shape[2]
    if c == 1:
        return img
    out = img.copy()
    out[:, :, :3] = img[:, :, 2::-1]
    return out


def average_hash(img: np.ndarray) -> int:
    """64-bit average hash: grey, resized to 8x8; bit i set when pixel i exceeds the mean."""
    small = resize(grey(img), 8, 8).reshape(64).astype(np.float64)
    bits = small > small.mean()
    value = 0
    for i in np.flatnonzero(bits):
        value |= 1 << int(i)
    if value >= 1 << 63:
        value -= 1 << 64
    return value
