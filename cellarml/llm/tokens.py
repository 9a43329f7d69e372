"""Split whole text columns into runs of characters, vectorised over bytes.

A run is a maximal sequence of word characters (ASCII letters and digits and
everything beyond ASCII) or of marks (other visible ASCII).  White space and
control characters separate runs.  Runs are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

WORD, MARK = 1, 2
_BASE = 0x9E3779B97F4A7C15
_KINDS = np.zeros(256, np.uint8)
_KINDS[33:127] = MARK
_KINDS[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = WORD
_POWERS = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers(n: int) -> list[np.ndarray]:
    """Powers of the odd hash base and of its inverse modulo 2**64."""
    if len(_POWERS[0]) <= n:
        size = 1 << int(n).bit_length()
        for i, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _POWERS[i] = np.cumprod(steps, dtype=np.uint64)
    return _POWERS


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


@dataclass
class Runs:
    """Runs of `n` consecutive texts, the first of which is number `first`."""

    first: int
    n: int
    data: np.ndarray  # bytes of all texts
    doc: np.ndarray  # text of each run, from 0
    start: np.ndarray
    end: np.ndarray
    kind: np.ndarray
    _sums: np.ndarray

    def hashes(self, length: int | None = None) -> np.ndarray:
        """A hash of each run, or of its first `length` bytes (if it is longer)."""
        end = self.end if length is None else np.minimum(self.end, self.start + length)
        return mix((self._sums[end] - self._sums[self.start]) * _POWERS[1][self.start])


def text_runs(texts: pa.Array, most: int = 1 << 19) -> Iterator[Runs]:
    """Runs of a string column in slices of up to `most` bytes, or of one text.
    Null texts have none."""
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1)
        own = data[offsets[first] : offsets[last]]
        bounds = offsets[first : last + 1] - offsets[first]
        kinds = np.zeros(len(own) + 2, np.uint8)
        kinds[1:-1] = _KINDS[own]
        change = kinds[1:] != kinds[:-1]
        change[bounds] = True
        at = np.flatnonzero(change)
        kind = kinds[1:][at[:-1]]
        seen = kind > 0
        start, end = at[:-1][seen], at[1:][seen]
        sums = np.zeros(len(own) + 1, np.uint64)
        np.cumsum((own + np.uint64(1)) * _powers(len(own) + 1)[0][: len(own)], out=sums[1:])
        doc = np.searchsorted(bounds, start, "right") - 1
        yield Runs(first, last - first, own, doc, start, end, kind[seen], sums)
        first = last
