"""Hashes of all words of a text at once."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

BASE, INVERSE = 0x100000001B3, pow(0x100000001B3, -1, 2 ** 64)
# ASCII letters and digits, and all bytes of other characters, belong to words.
IN_WORD = np.array([c > 127 or chr(c).isalnum() for c in range(256)])


@lru_cache(maxsize=4)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """2^bits powers each of BASE and of its inverse modulo 2^64."""
    def of(factor: int) -> np.ndarray:
        factors = np.full(2 ** bits, factor, np.uint64)
        factors[0] = 1
        return np.multiply.accumulate(factors)
    return of(BASE), of(INVERSE)


def mixed(values: np.ndarray) -> np.ndarray:
    """Every bit of the result depends on all bits of the 64-bit value."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(29))


class Words:
    """Word boundaries (byte offsets) of a UTF-8 text, and hashes of any of its byte ranges."""

    def __init__(self, text: bytes):
        codes = np.frombuffer(text, np.uint8)
        inside = np.zeros(len(codes) + 2, bool)
        inside[1:-1] = IN_WORD[codes]
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        self.codes, self.start, self.stop = codes, edges[::2], edges[1::2]
        power, self._inverse = _powers(max(12, len(codes).bit_length()))
        self._sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum((codes + np.uint64(1)) * power[:len(codes)], out=self._sums[1:])

    def hashes(self, start: np.ndarray | None = None, stop: np.ndarray | None = None) -> np.ndarray:
        """64-bit hashes of the given ranges, or of the words."""
        start, stop = (self.start, self.stop) if start is None else (start, stop)
        return mixed((self._sums[stop] - self._sums[start]) * self._inverse[start])
