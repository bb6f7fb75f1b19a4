"""Hashes of all windows of a byte or word sequence, computed with numpy.

A window's hash is a polynomial over 64-bit codes, taken from prefix sums, so
its cost does not depend on the window's length. Equal windows have equal
hashes wherever they stand.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

_MASK = (1 << 64) - 1
_BASE = 0x9E3779B97F4A7C15
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
#: Texts are hashed in stretches of this many codes to bound memory.
STRETCH = 1 << 20


@lru_cache(maxsize=None)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    out = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        powers = np.full(size, base, np.uint64)
        powers[0] = 1
        out.append(np.multiply.accumulate(powers))
    return out[0], out[1]


def _upto(n: int) -> tuple[np.ndarray, np.ndarray]:
    size = 1 << max(12, int(n).bit_length())
    a, b = _powers(size)
    return a[:n], b[:n]


@lru_cache(maxsize=4)
def byte_codes(seed: int = 1) -> np.ndarray:
    """A random 64-bit code for each byte value."""
    return np.random.default_rng(seed).integers(1, 1 << 63, 256, np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    h = h ^ (h >> np.uint64(32))
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    return h


def window_hashes(codes: np.ndarray, length: int) -> np.ndarray:
    """The hash of each run of ``length`` codes, by start."""
    n = len(codes)
    if n < length:
        return np.empty(0, np.uint64)
    up, down = _upto(n)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(codes * up, out=sums[1:])
    return mix((sums[length:] - sums[:-length]) * down[: n - length + 1])


def range_hashes(codes: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """The hash of each run of codes from ``start`` to ``stop``."""
    up, down = _upto(len(codes) + 1)
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * up[:-1], out=sums[1:])
    return mix((sums[stop] - sums[start]) * down[start])


def word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each run of bytes other than ASCII white space."""
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = ~_SPACE[data]
    edge = np.diff(inside)
    return np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)


def word_codes(data: np.ndarray) -> np.ndarray:
    """A 64-bit code for each word of a UTF-8 text."""
    starts, ends = word_bounds(data)
    if not len(starts):
        return np.empty(0, np.uint64)
    out = np.empty(len(starts), np.uint64)
    table = byte_codes()
    first = 0
    while first < len(starts):
        last = max(first + 1, int(np.searchsorted(ends, starts[first] + STRETCH)))
        lo, hi = starts[first], ends[last - 1]
        up, down = _upto(hi - lo)
        sums = np.zeros(hi - lo + 1, np.uint64)
        np.cumsum(table[data[lo:hi]] * up, out=sums[1:])
        s, e = starts[first:last] - lo, ends[first:last] - lo
        out[first:last] = mix((sums[e] - sums[s]) * down[s])
        first = last
    return out


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of each ``width`` neighbours, by start."""
    span = 1
    while span * 2 <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values
