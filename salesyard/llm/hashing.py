"""Hashes of a text's words and word windows, computed with NumPy on the UTF-8 bytes.

All arithmetic is modulo 2**64.  Equal words give equal hashes on every
machine.  A window of any length is built by doubling: two windows of length n
make one of length 2n, and two overlapping ones make every length between.
"""

from __future__ import annotations

import numpy as np

_RANDOM = np.random.default_rng(20011)
_BYTE = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 2**64)
_JOIN = np.uint64(0xD6E8FEB86659FD93)
_MIX = np.uint64(0xFF51AFD7ED558CCD)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of ``x`` over all bits."""
    x = (x ^ (x >> np.uint64(32))) * _MIX
    return x ^ (x >> np.uint64(29))


def _power_table(base: int, size: int) -> np.ndarray:
    """base**0, base**1, ... for at least ``size`` entries, kept between calls."""
    table = _powers.get(base)
    if table is None or len(table) < size:
        factors = np.full(max(size, 4096) * 5 // 4, base, dtype=np.uint64)
        factors[0] = 1
        table = _powers[base] = np.multiply.accumulate(factors)
    return table


def word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end (exclusive) of every run of bytes that are not ASCII whitespace."""
    inside = np.zeros(len(data) + 2, dtype=np.int8)
    inside[1:-1] = ~_SPACE[data]
    edge = np.diff(inside)
    return np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)


def word_hashes(text: str | None) -> np.ndarray:
    """One 64-bit hash for each word of ``text``, in order; none for None."""
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), dtype=np.uint8)
    starts, ends = word_bounds(data)
    if not len(starts):
        return np.zeros(0, dtype=np.uint64)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE[data] * _power_table(_BASE, len(data))[:len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _power_table(_INVERSE, len(data))[starts])


def windows(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of ``length`` consecutive words; none if there are fewer words."""
    if len(words) < length:
        return words[:0]
    out, size = words, 1
    while size < length:
        step = min(size, length - size)
        out = mix(out[:len(out) - step] * _JOIN + out[step:])
        size += step
    return out


def occurrence_labelled(shingles: np.ndarray) -> np.ndarray:
    """Makes repeated hashes distinct by mixing in how often each occurred before."""
    order = np.argsort(shingles, kind="stable")
    ordered = shingles[order]
    new = np.ones(len(ordered), dtype=bool)
    new[1:] = ordered[1:] != ordered[:-1]
    if new.all():
        return shingles
    at = np.arange(len(ordered))
    seen = at - np.maximum.accumulate(np.where(new, at, 0))
    out = shingles.copy()
    out[order] = np.where(seen > 0, mix(ordered + seen.astype(np.uint64) * _JOIN), ordered)
    return out
