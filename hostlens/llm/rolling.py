"""Vectorised words and hashes over the bytes of many texts at once.

The texts of an Arrow batch lie behind each other in one buffer. These helpers
cut that buffer into words and hash any stretch of it with numpy, so the cost of
a text is a few array passes, whatever its length. A stretch is hashed as a
polynomial over random 64-bit byte values, taken modulo 2**64 and then mixed;
equal bytes give equal hashes in every process.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa

#: Texts are hashed in slices of about this many bytes, to bound a task's memory.
SLICE_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C55)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BLANK = np.zeros(256, dtype=bool)
_BLANK[[0x20, *range(0x09, 0x0E)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly; distinct inputs stay distinct."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)


@cache
def _powers(doublings: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, up to 2**doublings of them."""
    out = []
    for base in (int(_BASE), pow(int(_BASE), -1, 1 << 64)):
        table = np.ones(1 << doublings, dtype=np.uint64)
        for k in range(doublings):
            table[1 << k : 2 << k] = table[: 1 << k] * np.uint64(pow(base, 1 << k, 1 << 64))
        out.append(table)
    return out[0], out[1]


class Texts:
    """The bytes of several texts, one behind the other; null counts as empty."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray) -> None:
        self.data, self.offsets = data, offsets
        self._sums: np.ndarray | None = None

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def lowered(self) -> Texts:
        """The same texts with A-Z in lower case and every other byte unchanged."""
        return Texts(_LOWER[self.data], self.offsets)

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """64-bit hash of the bytes from each start to before each end."""
        powers, inverse = _powers(max(16, int(len(self.data)).bit_length()))
        if self._sums is None:
            self._sums = np.zeros(len(self.data) + 1, dtype=np.uint64)
            terms = _VALUES[self.data]
            terms *= powers[: len(terms)]
            np.cumsum(terms, out=self._sums[1:])
        return mix((self._sums[ends] - self._sums[starts]) * inverse[starts])

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts and ends of the words, and the index of each text's first word.

        Words are runs without blanks (space and the control characters from
        tab to carriage return). The last array has one entry more than there
        are texts.
        """
        if not len(self.data):
            none = np.zeros(0, dtype=np.int64)
            return none, none, np.zeros(len(self.offsets), dtype=np.int64)
        inside = ~_BLANK[self.data]
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        edges = self.offsets[1:-1]
        edges = edges[edges < len(inside)]
        begins[edges] = inside[edges]
        closes = inside.copy()
        closes[:-1] &= ~inside[1:]
        before = edges[edges > 0] - 1
        closes[before] = inside[before]
        starts = np.flatnonzero(begins)
        return starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, self.offsets)


def slices(column: pa.Array, most_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int, Texts]]:
    """Cut a string or binary column into (first row, end row, Texts).

    A slice holds whole texts: as many as fit in ``most_bytes``, and one at least.
    """
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    whole = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + most_bytes, side="right")) - 1)
        end = min(end, len(column))
        yield row, end, Texts(whole[bounds[row] : bounds[end]], bounds[row : end + 1] - bounds[row])
        row = end


def shingles(words: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's runs of ``size`` words, and the text each belongs to.

    ``words`` are word hashes, ``first`` the index of each text's first word, as
    from :meth:`Texts.words`. A text with fewer words gives its whole sequence as
    one run; a text without words gives none. Runs repeat if the text repeats them.
    """
    counts = np.diff(first)
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    owner = np.repeat(np.arange(len(counts)), runs)
    at = np.arange(len(owner)) - np.repeat(np.cumsum(runs) - runs, runs) + first[owner]
    value = np.zeros(len(owner), dtype=np.uint64)
    left = np.minimum(counts, size)[owner]
    for k in range(size):
        here = left > k
        step = words[np.minimum(at + k, max(len(words) - 1, 0))] if len(words) else value
        value = np.where(here, mix(value * _BASE + step + np.uint64(k + 1)), value)
    return value, owner


def distinct(values: np.ndarray, owner: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct values in ascending order, and where each text's begin.

    ``owner`` ascends, as :func:`shingles` returns it.
    """
    bounds = np.searchsorted(owner, np.arange(texts + 1))
    values = values.copy()
    for begin, end in zip(bounds[:-1], bounds[1:]):
        values[begin:end].sort()
    new = np.ones(len(values), dtype=bool)
    new[1:] = (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])
    kept = np.zeros(len(values) + 1, dtype=np.int64)
    np.cumsum(new, out=kept[1:])
    return values[new], kept[bounds]
