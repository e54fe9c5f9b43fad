"""Pixel kernels against a slow, literal reading of the resize rule."""

import math

import numpy as np
import pytest

from pomona.functions import pixels as px


def keys_cubic(x, a=-0.5):
    x = abs(x)
    if x < 1:
        return ((a + 2) * x - (a + 3)) * x * x + 1
    if x < 2:
        return (((x - 5) * x + 8) * x - 4) * a
    return 0.0


def slow_axis(values, out_size):
    """One axis of the fixed-point bicubic pass, written out with plain loops."""
    n = len(values)
    scale = n / out_size
    s = max(scale, 1.0)
    out = []
    for i in range(out_size):
        c = (i + 0.5) * scale
        lo = max(0, math.floor(c - 2 * s + 0.5))
        hi = min(n, math.floor(c + 2 * s + 0.5))
        w = [keys_cubic((j + 0.5 - c) / s) for j in range(lo, hi)]
        tot = sum(w)
        w = [x / tot for x in w]
        k = [int(x * (1 << 22) + (0.5 if x >= 0 else -0.5)) for x in w]
        acc = (1 << 21) + sum(int(values[j]) * kk for j, kk in zip(range(lo, hi), k))
        out.append(min(255, max(0, acc >> 22)))
    return out


def slow_resize(img, oh, ow):
    h, w, c = img.shape
    mid = np.zeros((h, ow, c), dtype=np.int64)
    for y in range(h):
        for ch in range(c):
            mid[y, :, ch] = slow_axis(img[y, :, ch], ow) if ow != w else img[y, :, ch]
    out = np.zeros((oh, ow, c), dtype=np.int64)
    for x in range(ow):
        for ch in range(c):
            out[:, x, ch] = slow_axis(mid[:, x, ch], oh) if oh != h else mid[:, x, ch]
    return out.astype(np.uint8)


@pytest.mark.parametrize("shape,target", [((5, 7, 3), (3, 4)), ((9, 4, 1), (16, 11)),
                                          ((13, 29, 4), (8, 8)), ((6, 6, 3), (6, 10))])
def test_resize_matches_literal_rule(shape, target):
    rng = np.random.default_rng(sum(shape))
    img = rng.integers(0, 256, size=shape, dtype=np.uint8)
    assert np.array_equal(px.resize(img, *target), slow_resize(img, *target))


def test_resize_same_size_is_identity():
    img = np.arange(5 * 7 * 3, dtype=np.uint8).reshape(5, 7, 3)
    assert np.array_equal(px.resize(img, 5, 7), img)


def test_constant_image_stays_constant():
    img = np.full((9, 4, 3), 77, dtype=np.uint8)
    out = px.resize(img, 224, 224)
    assert out.shape == (224, 224, 3) and (out == 77).all()


def test_grey_widens_before_adding():
    img = np.array([[[200, 200, 200], [1, 1, 0]]], dtype=np.uint8)
    assert px.grey(img)[:, :, 0].tolist() == [[200, 0]]


def test_reverse_colour_keeps_alpha_and_grey():
    rgba = np.array([[[30, 20, 10, 40]]], dtype=np.uint8)
    assert px.reverse_colour(rgba).tolist() == [[[10, 20, 30, 40]]]
    g = np.array([[[9]]], dtype=np.uint8)
    assert px.reverse_colour(g).tolist() == [[[9]]]


def test_three_channels_drops_alpha_and_repeats_grey():
    rgba = np.array([[[30, 20, 10, 40]]], dtype=np.uint8)
    assert px.three_channels(rgba).tolist() == [[[30, 20, 10]]]
    g = np.array([[[9]]], dtype=np.uint8)
    assert px.three_channels(g).tolist() == [[[9, 9, 9]]]


def test_average_hash_bit_order():
    img = np.zeros((8, 8, 1), dtype=np.uint8)
    img[0, 0, 0] = 255  # only pixel 0 exceeds the mean
    assert px.average_hash(img) == 1
    img = np.zeros((8, 8, 1), dtype=np.uint8)
    img[7, 7, 0] = 255  # only pixel 63: the sign bit of a signed 64-bit value
    assert px.average_hash(img) == -(1 << 63)


def test_as_image_rejects_wrong_length():
    assert px.as_image(b"\x00" * 11, 2, 2, 3) is None
    assert px.as_image(b"", -1, -1, -1) is None
