"""Hashes of many spans of one text at once."""

from __future__ import annotations

import functools

import numpy as np

BASE = 0x9E3779B97F4A7C15
# A random value for each byte; the seed is part of what a stored hash means.
BYTE_VALUES = np.random.default_rng(7).integers(0, 2**64, 256, dtype=np.uint64)


@functools.lru_cache(maxsize=4)
def powers(base: int, bits: int) -> np.ndarray:
    """``base`` to the powers 0 to 2**bits, modulo 2**64."""
    return np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(1 << bits, base, np.uint64), dtype=np.uint64)])


def mixed(values: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit values over all others; one to one."""
    values = (values ^ values >> np.uint64(31)) * np.uint64(0x7FB5D329728EA185)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x81DADEF4BC2DD44D)
    return values ^ values >> np.uint64(33)


class RollingHash:
    """Polynomial hashes of any spans of ``data`` from running sums."""

    def __init__(self, data: np.ndarray):
        bits = max(16, int(len(data)).bit_length())
        self.up, down = powers(BASE, bits), powers(pow(BASE, -1, 1 << 64), bits)
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(BYTE_VALUES[data] * down[:len(data)], dtype=np.uint64)])

    def spans(self, starts: np.ndarray, ends: np.ndarray, kind: np.ndarray | int = 0) -> np.ndarray:
        """Hashes of the bytes from ``starts`` to ``ends``, apart for each ``kind``."""
        return mixed((self.sums[ends] - self.sums[starts]) * self.up[starts] + np.asarray(kind).astype(np.uint64))


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbouring values."""
    rows = np.pad(values, (0, -len(values) % width), constant_values=np.iinfo(values.dtype).max).reshape(-1, width)
    ahead = np.minimum.accumulate(rows[:, ::-1], 1)[:, ::-1].ravel()
    behind = np.minimum.accumulate(rows, 1).ravel()
    return np.minimum(ahead[:len(values) - width + 1], behind[width - 1:len(values)])
