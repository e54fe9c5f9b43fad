"""Whole texts as arrays of hashed words.

Text columns reach the Python workers as Arrow buffers. Words are found and
hashed with NumPy over the raw UTF-8 bytes of many texts at once, so the
operators of this package never build one Python object per word.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa

# Bytes of text handled at once inside a task; bounds a worker's memory.
SLICE_BYTES = 2 << 20

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
# White space (0x20, 0x09-0x0D) separates words; A-Z become a-z.
SPACE_SEPARATED = bytes(32 if b == 32 or 9 <= b <= 13 else _LOWER[b] for b in range(256))
# Only 0-9, a-z (after lower-casing) and non-ASCII bytes belong to words.
ALPHANUMERIC = bytes(
    _LOWER[b] if b >= 128 or 48 <= b <= 57 or 97 <= _LOWER[b] <= 122 else 32 for b in range(256))

_M1 = np.uint64(0x9E3779B97F4A7C15)
_M2 = np.uint64(0xBF58476D1CE4E5B9)
_M3 = np.uint64(0x94D049BB133111EB)
_BYTE_MASKS = np.array([(1 << (8 * n)) - 1 for n in range(8)] + [2**64 - 1], dtype=np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all others (in place)."""
    h ^= h >> np.uint64(30)
    h *= _M2
    h ^= h >> np.uint64(27)
    h *= _M3
    h ^= h >> np.uint64(31)
    return h


class Words:
    """The words of several texts, one after the other.

    ``hashes``: a 64-bit hash per word; ``offsets``: where each text's words
    begin (one entry more than texts); ``starts``, ``ends``: byte positions in
    ``data``, the lower-cased bytes of all texts.
    """

    def __init__(self, data: bytes, offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray):
        self.data, self.offsets, self.starts, self.ends = data, offsets, starts, ends

    @cached_property
    def hashes(self) -> np.ndarray:
        return _hash_spans(self.data, self.starts, self.ends)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A string column's bytes and offsets; nulls are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    off = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    return data[off[0]:off[-1]], off - off[0]


def split_words(column: pa.Array, table: bytes = SPACE_SEPARATED) -> Words:
    """Find and hash the words of every text; ``table`` maps bytes, separators to a space."""
    data, off = utf8(column)
    low = data.tobytes().translate(table)
    buf = np.frombuffer(low, dtype=np.uint8)
    if not len(buf):
        return Words(low, np.zeros(len(off), np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64))
    inside = buf != 32
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    cuts = off[1:-1][(off[1:-1] > 0) & (off[1:-1] < len(buf))]  # words never run from one text into the next
    first[cuts] = inside[cuts]
    last[cuts - 1] = inside[cuts - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return Words(low, np.searchsorted(starts, off), starts, ends)


def _hash_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of byte spans, eight bytes a round for all spans at once."""
    size = ends - starts
    h = size.astype(np.uint64) * _M1
    if not len(h):
        return h
    loads = np.ndarray(len(data), dtype="<u8", buffer=data + b"\0" * 8, strides=(1,))
    h ^= loads[starts] & _BYTE_MASKS[np.minimum(size, 8)]
    mix(h)
    at, more = 8, np.flatnonzero(size > 8)
    while len(more):
        part = h[more] * _M1
        part ^= loads[starts[more] + at] & _BYTE_MASKS[np.minimum(size[more] - at, 8)]
        h[more] = mix(part)
        at += 8
        more = more[size[more] > at]
    return h


def hash_words(words: list[str]) -> np.ndarray:
    """The hashes that :func:`split_words` gives to these (lower-case) words."""
    raw = [w.encode() for w in words]
    ends = np.cumsum([len(r) for r in raw], dtype=np.int64)
    return _hash_spans(b"".join(raw), ends - [len(r) for r in raw], ends)


def return_memory() -> None:
    """Hand freed memory back to the system, since idle workers stay alive beside busy ones."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def text_slices(batches: Iterator[pa.RecordBatch], column: str,
                max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches into row ranges holding about ``max_bytes`` of text each."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, off = utf8(batch.column(batch.schema.get_field_index(column)))
        at = 0
        while at < batch.num_rows:
            end = max(at + 1, int(np.searchsorted(off, off[at] + max_bytes, side="right")) - 1)
            yield batch.slice(at, end - at)
            at = end
        return_memory()


def ngram_hashes(h: np.ndarray, n: int) -> np.ndarray:
    """Hashes of all runs of ``n`` consecutive words (``len(h) - n + 1`` of them)."""
    if len(h) < n:
        return np.zeros(0, np.uint64)
    size = len(h) - n + 1
    out = h[:size].copy()
    for k in range(1, n):
        out *= _M1
        out += h[k:k + size]
    return mix(out)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum ``values[offsets[i]:offsets[i + 1]]`` for every i; empty segments give zero."""
    out = np.zeros((len(offsets) - 1, *values.shape[1:]), values.dtype if values.dtype.kind == "f" else np.int64)
    full = np.flatnonzero(np.diff(offsets))
    if len(full):
        out[full] = np.add.reduceat(values, offsets[full], axis=0, dtype=out.dtype)
    return out


def byte_class_counts(column: pa.Array, classes: bytes, n: int) -> np.ndarray:
    """How many bytes of each of ``n`` classes every text holds; ``classes`` maps bytes to classes."""
    data, off = utf8(column)
    kind = np.frombuffer(data.tobytes().translate(classes), np.uint8)
    text = np.repeat(np.arange(len(off) - 1) * n, np.diff(off))
    return np.bincount(text + kind, minlength=(len(off) - 1) * n).reshape(-1, n)


class WordIndex:
    """Positions of 64-bit keys, looked up for whole arrays by open addressing."""

    def __init__(self, keys: np.ndarray, room: int = 0):
        bits = max(4, int(4 * max(len(keys), room)).bit_length())
        self.shift, self.mask = np.uint64(64 - bits), (1 << bits) - 1
        self.slots = np.full(1 << bits, -1, np.int32)
        self.keys, self.size = np.zeros(max(len(keys), room) + 1, np.uint64), 0
        self.add(keys)

    def add(self, keys: np.ndarray) -> None:
        """Append new keys, none of them present yet; ``room`` bounds how many fit."""
        left = np.arange(self.size, self.size + len(keys))
        self.keys[left] = keys
        self.size += len(keys)
        at = (keys >> self.shift).astype(np.int64)
        while len(left):
            free = self.slots[at] < 0
            self.slots[at[free]] = left[free]
            lost = self.slots[at] != left
            left, at = left[lost], (at[lost] + 1) & self.mask

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Each hash's position in the keys, or -1."""
        at = (hashes >> self.shift).astype(np.int64)
        out = self.slots[at]
        open_ = np.flatnonzero((out >= 0) & (self.keys[out] != hashes))
        while len(open_):
            at[open_] = (at[open_] + 1) & self.mask
            out[open_] = self.slots[at[open_]]
            open_ = open_[(out[open_] >= 0) & (self.keys[out[open_]] != hashes[open_])]
        return out
