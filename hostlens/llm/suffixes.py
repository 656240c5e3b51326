"""Suffix arrays by two-stage sorting, with numpy.

Only suffixes that are smaller than their successor are sorted directly. All others
follow from them: scanning the buckets of first bytes in order, each suffix puts its
predecessor next in that one's bucket. The scan handles a whole bucket at a time.
"""

from __future__ import annotations

import numpy as np


def _ranked(data: np.ndarray, chosen: np.ndarray, depth: int) -> np.ndarray:
    """``chosen`` positions in the order of their first ``depth`` bytes; beyond the end counts as smallest."""
    padded = np.concatenate([data.astype(np.uint16) + 1, np.zeros(depth + 8, dtype=np.uint16)]).astype(np.uint64)
    n = len(data) + depth
    # Seven bytes of at most 257 values fit in a key; ranks of doubled lengths follow from those.
    key = np.zeros(n, dtype=np.uint64)
    for k in range(7):
        key = key * np.uint64(257) + padded[k : k + n]
    rank = np.unique(key, return_inverse=True)[1].astype(np.int64)
    length = 7
    while length < depth:
        step = min(length, depth - length)
        after = np.concatenate([rank[step:], np.zeros(step, dtype=np.int64)])
        new = np.unique(rank * (rank.max() + 1) + after, return_inverse=True)[1].astype(np.int64)
        length += step
        if new.max() == rank.max() and length >= depth:
            rank = new
            break
        rank = new
    return chosen[np.argsort(rank[chosen], kind="stable")]


def suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Positions of ``data`` (bytes) in the order of the suffixes that begin there, as far as ``depth`` bytes tell."""
    n = len(data)
    if not n:
        return np.zeros(0, dtype=np.int64)
    # A suffix is smaller than its successor if its first byte is smaller than the next different one.
    differs = np.flatnonzero(np.append(data[1:] != data[:-1], True))
    next_change = differs[np.searchsorted(differs, np.arange(n))]
    following = np.append(data, 0)[np.minimum(next_change + 1, n)]
    smaller = (data < following) & (next_change < n - 1)
    direct = _ranked(data, np.flatnonzero(smaller), depth)
    first = np.searchsorted(data[direct], np.arange(257))
    induced: list[list[np.ndarray]] = [[] for _ in range(256)]
    induced[data[-1]].append(np.array([n - 1]))
    out = []
    for byte in range(256):
        # In a bucket the induced suffixes, larger than their successors, come before the direct ones.
        bucket = induced[byte]
        done = 0
        while done < len(bucket):
            _induce(data, smaller, bucket[done], induced)
            done += 1
        own = direct[first[byte] : first[byte + 1]]
        _induce(data, smaller, own, induced)
        out += [*bucket, own]
    return np.concatenate(out)


def _induce(data: np.ndarray, smaller: np.ndarray, group: np.ndarray, induced: list[list[np.ndarray]]) -> None:
    """Append the larger predecessors of ``group``, in its order, to their buckets."""
    before = group[group > 0] - 1
    before = before[~smaller[before]]
    if len(before):
        before = before[np.argsort(data[before], kind="stable")]
        edges = np.flatnonzero(np.diff(data[before])) + 1
        for part in np.split(before, edges):
            induced[data[part[0]]].append(part)


def common_prefixes(data: np.ndarray, order: np.ndarray, most: int) -> np.ndarray:
    """How many bytes each suffix of ``order`` shares with the one before it, up to ``most``; 0 for the first."""
    shared = np.zeros(len(order), dtype=np.int64)
    padded = np.concatenate([data, np.zeros(most, dtype=data.dtype)])
    equal = np.arange(1, len(order))
    for k in range(most):
        equal = equal[padded[order[equal] + k] == padded[order[equal - 1] + k]]
        shared[equal] += 1
        if not len(equal):
            break
    return shared
