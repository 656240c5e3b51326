"""SetSketch registers: exponentially spaced, truncated minima of a set.

Every element of a set throws one exponential value into each register, seeded by
its hash, and a register keeps the smallest. Stored is only the step on an
exponential scale, so a register is two bytes, the sketch of a union is the larger
of both registers, and two registers are equal about as often as the sets overlap.
"""

from __future__ import annotations

import numpy as np

from hostlens.llm.rolling import mix

REGISTERS = 128
#: Neighbouring register values stand for minima that differ by this factor. It is close to 1, so
#: that unrelated sets of one size rarely have equal registers.
BASE = 1.001
#: The scale ends here, and starts at the largest minimum that occurs.
_LARGEST = 65_534
#: A register stays empty with a likelihood of exp(-6) / REGISTERS.
_MARGIN = 6.0
_STEP = np.uint64(0x9E3779B97F4A7C15)


def registers(values: np.ndarray, bounds: np.ndarray, count: int = REGISTERS) -> np.ndarray:
    """The sketch of each set: a row of ``count`` numbers, all 0 for an empty set.

    Set k holds ``values[bounds[k]:bounds[k + 1]]``, 64-bit hashes without repeats.
    An element's values arrive in rising order, each in a register of its own
    choice, and stop once they are too large to be the minimum of any register in a
    set of that size. So a set costs the same few throws a register, large or small.
    """
    sizes = np.diff(bounds)
    least = np.full(len(sizes) * count, np.inf)
    limit = (np.log(count) + _MARGIN) / np.maximum(sizes, 1)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    element, time = mix(values + _STEP), np.zeros(len(values))
    stop = limit[owner]
    while len(element):
        element = mix(element + _STEP)
        time = time - np.log(((element >> np.uint64(12)).astype(np.float64) + 0.5) / 2.0**52) / count
        live = np.flatnonzero(time < stop)
        element, time, owner, stop = element[live], time[live], owner[live], stop[live]
        chosen = (mix(element) % np.uint64(count)).astype(np.int64)
        np.minimum.at(least, owner * count + chosen, time)
    with np.errstate(divide="ignore"):
        steps = np.floor(1 + (np.log(np.log(count) + _MARGIN) - np.log(least)) / np.log(BASE))
    return np.clip(steps, 0, _LARGEST).astype(np.uint16).reshape(len(sizes), count)


def bands(sketches: np.ndarray, rows: int) -> np.ndarray:
    """One 64-bit key for each run of ``rows`` registers; sets that share a key are candidates."""
    groups = sketches.reshape(len(sketches), -1, rows)
    keys = np.broadcast_to(np.arange(1, groups.shape[1] + 1, dtype=np.uint64) * _STEP, groups.shape[:2]).copy()
    for k in range(rows):
        keys = mix(keys + groups[:, :, k].astype(np.uint64) + np.uint64(1))
    return keys


def _unequal(x: np.ndarray) -> np.ndarray:
    """How likely one register exceeds the other when a share x of the union is only in its set."""
    return -np.log(1 - np.clip(x, 0, 1) * (BASE - 1) / BASE) / np.log(BASE)


def likelihoods(above: np.ndarray, below: np.ndarray, equal: np.ndarray, size_a: np.ndarray,
                size_b: np.ndarray, similarity: np.ndarray) -> np.ndarray:
    """Log-likelihood of a similarity, given how many registers of a exceed, undercut and equal those of b."""
    shared = similarity / (1 + similarity)
    share_a = size_a / (size_a + size_b)
    union = 1 - shared
    more_a = _unequal(np.maximum(share_a - shared, 0) / union)
    more_b = _unequal(np.maximum(1 - share_a - shared, 0) / union)
    tiny = 1e-9
    return (above * np.log(more_a + tiny) + below * np.log(more_b + tiny)
            + equal * np.log(np.maximum(1 - more_a - more_b, 0) + tiny))


#: Similarities tried for the most likely one.
_GRID = np.linspace(0.0, 1.0, 11)


def plausible(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray,
              similarity: float, doubt: float = 18.0) -> np.ndarray:
    """Whether two sketched sets may be as similar as asked.

    Above, below and equal registers are judged jointly: a pair is ruled out only
    if its most likely similarity is smaller and exceeds the asked one by ``doubt``
    in log-likelihood (18 is six standard deviations).
    """
    above, below = (a > b).sum(axis=1), (a < b).sum(axis=1)
    counts = (above, below, a.shape[1] - above - below, size_a.astype(float), size_b.astype(float))
    tried = np.stack([likelihoods(*counts, s) for s in _GRID])
    asked = likelihoods(*counts, similarity)
    return (_GRID[tried.argmax(axis=0)] >= similarity) | (tried.max(axis=0) - asked <= doubt)
