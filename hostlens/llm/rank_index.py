"""A learned index from rank to position over ascending offsets.

Straight lines predict the offset at each rank to within a fixed error, and a
signed byte per offset stores what the prediction missed. Any offset can thus be
had exactly at an eighth of the memory that the offsets take.
"""

from __future__ import annotations

import numpy as np

#: Residuals fit a signed byte.
MOST_ERROR = 127


class RankIndex:
    """``index[ranks]`` are the ascending ``offsets`` at those ranks."""

    def __init__(self, offsets: np.ndarray, error: int = 63) -> None:
        if not 0 <= error <= MOST_ERROR:
            raise ValueError(f"the error has to lie between 0 and {MOST_ERROR}")
        starts = np.zeros(min(len(offsets), 1), dtype=np.int64)
        self.residuals = np.zeros(len(offsets), dtype=np.int8)
        # Halve the segments whose line misses an offset by more than the error, until none is left.
        # A segment of one offset has a flat line that meets it.
        todo, ends = starts, np.full(len(starts), len(offsets))
        fitted = []
        while len(todo):
            sizes = ends - todo
            slopes = (offsets[ends - 1] - offsets[todo]) / np.maximum(sizes - 1, 1)
            first = np.cumsum(sizes) - sizes
            inside = np.arange(int(sizes.sum())) - np.repeat(first, sizes)
            ranks = inside + np.repeat(todo, sizes)
            missed = offsets[ranks] - self._line(np.repeat(offsets[todo], sizes), np.repeat(slopes, sizes), inside)
            good = np.maximum.reduceat(np.abs(missed), first) <= error
            kept = np.repeat(good, sizes)
            self.residuals[ranks[kept]] = missed[kept]
            fitted.append((todo[good], offsets[todo[good]], slopes[good]))
            middle = todo[~good] + sizes[~good] // 2
            todo, ends = np.concatenate([todo[~good], middle]), np.concatenate([middle, ends[~good]])
        starts, bases, slopes = (np.concatenate(x) for x in zip(*fitted)) if fitted else (starts, starts, np.zeros(0))
        order = np.argsort(starts)
        self.starts, self.bases, self.slopes = starts[order], bases[order], slopes[order]

    @staticmethod
    def _line(bases: np.ndarray, slopes: np.ndarray, steps: np.ndarray) -> np.ndarray:
        return bases + np.rint(slopes * steps).astype(np.int64)

    def __len__(self) -> int:
        return len(self.residuals)

    def __getitem__(self, ranks: np.ndarray) -> np.ndarray:
        segment = np.searchsorted(self.starts, ranks, side="right") - 1
        return self._line(self.bases[segment], self.slopes[segment], ranks - self.starts[segment]) + self.residuals[ranks]
