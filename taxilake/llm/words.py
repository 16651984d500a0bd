"""Hashes of the words of many texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

SPACES = bytes([32, *range(9, 14)])
BYTES_AT_ONCE = 1 << 20
_STEP = 0x9E3779B97F4A7C15 | 1

_IN_WORD = np.array([b not in SPACES for b in range(256)])
# A random value for each byte; A-Z count as a-z.
_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64)
_VALUES[65:91] = _VALUES[97:123]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors, dtype=np.uint64)


def _segments(data: bytes) -> Iterator[tuple[int, int]]:
    """Cuts of at most about ``BYTES_AT_ONCE`` bytes that fall on white space."""
    at = 0
    while at < len(data):
        end = min(at + BYTES_AT_ONCE, len(data))
        while end < len(data) and data[end] not in SPACES:
            end += 1
        yield at, end
        at = end


def word_hashes(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hash and byte position of every word (white space is ASCII), A-Z lower-cased.

    A word's hash is a polynomial of its bytes, taken from running sums over the
    data, so the work is a few array steps for any number of words.
    """
    hashes, places = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    powers = inverses = np.ones(0, np.uint64)
    for at, end in _segments(data):
        part = np.frombuffer(data, np.uint8, end - at, at)
        if len(powers) < len(part) + 1:
            powers, inverses = _powers(_STEP, len(part) + 1), _powers(pow(_STEP, -1, 1 << 64), len(part) + 1)
        inside = np.concatenate([[False], _IN_WORD[part], [False]])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        starts, ends = edges[::2], edges[1::2]
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_VALUES[part] * powers[:len(part)], dtype=np.uint64)])
        hashes.append(mix((sums[ends] - sums[starts]) * inverses[starts]))
        places.append(starts + at)
    return np.concatenate(hashes), np.concatenate(places)
