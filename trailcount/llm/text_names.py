"""Words and fixed 64-bit names of byte strings, computed for a whole text at once.

A string's name is a polynomial hash of its bytes, read off prefix sums, so the
names of all words or all substrings of one length cost a few array operations.
Names depend on the bytes alone: every task gives a string the same name.
"""

from __future__ import annotations

import numpy as np

U = np.uint64
_BASE = 0x9E3779B97F4A7C15
_STEP = 1 << 16


def mix(x: np.ndarray) -> np.ndarray:
    """Spread a 64-bit value over all its bits (the finalizer of splitmix64)."""
    x = (x ^ (x >> U(30))) * U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U(27))) * U(0x94D049BB133111EB)
    return x ^ (x >> U(31))


#: One fixed random value for each byte; ``_FOLDED`` gives A-Z the values of a-z.
_BYTE_VALUES = mix(np.arange(1, 257, dtype=U) * U(_BASE))
_FOLDED = _BYTE_VALUES.copy()
_FOLDED[65:91] = _BYTE_VALUES[97:123]
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


class _Powers:
    """Powers of the base and of its inverse, grown to the longest text seen."""

    up = np.ones(1, U)
    down = np.ones(1, U)

    @classmethod
    def of(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) <= n:
            size = (n // _STEP + 1) * _STEP + 1
            for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
                p = np.full(size, base, U)
                p[0] = 1
                setattr(cls, name, np.cumprod(p, dtype=U))
        return cls.up, cls.down


class Names:
    """Names of any substrings of one text."""

    def __init__(self, text: bytes, fold_case: bool = False):
        raw = np.frombuffer(text, np.uint8)
        up, self._down = _Powers.of(len(raw))
        self._sums = np.zeros(len(raw) + 1, U)
        np.cumsum((_FOLDED if fold_case else _BYTE_VALUES)[raw] * up[: len(raw)], out=self._sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._sums[end] - self._sums[start]) * self._down[start])

    def all_of_length(self, length: int) -> np.ndarray:
        """Names of the substrings of ``length`` bytes, by their start."""
        n = len(self._sums) - length
        if n <= 0:
            return np.empty(0, U)
        return mix((self._sums[length:] - self._sums[:n]) * self._down[:n])


def word_bounds(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the words: runs of bytes other than ASCII white space."""
    gap = np.ones(len(text) + 2, bool)
    gap[1:-1] = _SPACE[np.frombuffer(text, np.uint8)]
    edges = np.flatnonzero(gap[1:] != gap[:-1])
    return edges[::2], edges[1::2]


def word_names(text: bytes) -> np.ndarray:
    """Names of a text's words in order, A-Z taken as a-z."""
    if not text:
        return np.empty(0, U)
    return Names(text, fold_case=True).of(*word_bounds(text))
