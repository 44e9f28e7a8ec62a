"""Hashes of words and of spans of words, computed for a whole text at once."""

from __future__ import annotations

import numpy as np

#: Odd multiplier of the rolling hash, and its inverse modulo 2**64.
STEP = 0x9E3779B97F4A7C15
UNSTEP = pow(STEP, -1, 1 << 64)
#: Powers of STEP and UNSTEP, made once per worker and grown when a longer text comes.
POWERS: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    if len(POWERS.get(base, ())) <= n:
        factors = np.full(1 << n.bit_length(), base, np.uint64)
        factors[0] = 1
        POWERS[base] = np.multiply.accumulate(factors)
    return POWERS[base][:n]


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(29))


#: One random-looking number for each byte value, and which bytes part words.
BYTE_CODES = _mixed(_mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(STEP)))
IS_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


class Rolling:
    """Hashes of any span of a sequence of 64-bit numbers, each in constant time."""

    def __init__(self, values: np.ndarray):
        self.back = _powers(UNSTEP, len(values) + 1)
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * _powers(STEP, len(values)), out=self.sums[1:])

    def between(self, start: np.ndarray | slice, end: np.ndarray | slice, length: np.ndarray | int) -> np.ndarray:
        return _mixed((self.sums[end] - self.sums[start]) * self.back[start] + np.asarray(length).astype(np.uint64))


def text_bytes(text: str | None) -> np.ndarray:
    """The text's UTF-8 bytes; none for null."""
    return np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)


def word_hashes(data: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word of a text's bytes; words are parted by ASCII white space."""
    edges = np.flatnonzero(np.diff(IS_SPACE[data], prepend=True, append=True))
    start, end = edges[::2], edges[1::2]
    return Rolling(BYTE_CODES[data]).between(start, end, end - start)
