"""Random forests of fully grown trees, for many rows and many trees.

A node with many rows is split by all tasks together: each counts labels per feature
and value range in its own rows, and the sums tell the best split. Once a node is small
enough, its rows are shuffled to one task, which grows the whole subtree below it. The
subtrees stay a distributed table, and rows to predict are shuffled to them.

Tree k depends on the seed and on k only, so the first n trees of a forest are the
forest of n trees.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostlens.sources.tables import written

#: Nodes with more rows than this are split by all tasks together.
NODE_ROWS = 50_000
#: Value ranges of a feature, half of them with about equal numbers of rows, half with equal numbers of distinct values.
RANGES = 256
#: A leaf has feature -1. Rows whose value range is above ``cut`` go to ``left`` + 1, others to ``left``.
NODE = np.dtype([("feature", "i2"), ("cut", "u1"), ("vote", "u1"), ("left", "i4")])


def value_ranges(rows: DataFrame) -> list[np.ndarray]:
    """For each feature of ``rows.x``, the values that end its ranges, in ascending order."""
    shares = [k * 2 / RANGES for k in range(1, RANGES // 2)]
    values = rows.select(F.posexplode("x").alias("feature", "value"))
    ends = [of.groupBy("feature").agg(F.percentile_approx("value", shares, 10 * RANGES).alias("ends")).collect()
            for of in (values, values.distinct())]
    found = [{r.feature: r.ends for r in part} for part in ends]
    return [np.unique(found[0][k] + found[1][k]) for k in sorted(found[0])]


def _blocks(rows: DataFrame, ranges: list[np.ndarray]) -> DataFrame:
    """``rows`` (row, y, x) in blocks of some thousand, with a byte for each feature's value range."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = batch.column(2).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
            codes = np.stack([np.searchsorted(ends, x[:, k]) for k, ends in enumerate(ranges)], axis=1).astype(np.uint8)
            row, y = (batch.column(k).to_numpy(zero_copy_only=False) for k in (0, 1))
            yield pa.RecordBatch.from_pydict({"row": [row.astype("i8").tobytes()], "y": [y.astype("u1").tobytes()],
                                              "codes": [codes.tobytes()]})

    return rows.select("row", "y", "x").mapInArrow(pack, "row binary, y binary, codes binary")


def _unpacked(row: bytes, y: bytes, codes: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    row = np.frombuffer(row, "i8")
    return row, np.frombuffer(y, "u1"), np.frombuffer(codes, "u1").reshape(len(row), -1)


def _drawn(seed: int, tree: int, row: np.ndarray) -> np.ndarray:
    """How often the bootstrap sample of ``tree`` holds each row of a block."""
    return np.random.default_rng([seed, tree, int(row[0])]).poisson(1.0, len(row)).astype(np.uint8)


def _reach(nodes: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """The leaf in which each row ends."""
    at = np.zeros(len(codes), dtype=np.int64)
    moving = np.arange(len(codes))
    while len(moving := moving[nodes["feature"][at[moving]] >= 0]):
        node = nodes[at[moving]]
        at[moving] = node["left"] + (codes[moving, node["feature"]] > node["cut"])
    return at


def _best_splits(cell: np.ndarray, weight: np.ndarray, ones: np.ndarray, tried: int) -> tuple[np.ndarray, ...]:
    """Nodes that can be split, and for each which of its ``tried`` features, the cut and the decrease of Gini impurity.

    ``cell`` is (node * tried + feature) * RANGES + value range, ascending; ``weight`` and
    ``ones`` say how many rows, and rows with label 1, each entry stands for.
    """
    group = cell // RANGES
    new = np.flatnonzero(np.diff(group, prepend=-1))
    length = np.diff(np.append(new, len(cell)))
    weight, ones = (np.concatenate([[0.0], np.cumsum(part, dtype=float)]) for part in (weight, ones))
    at = np.flatnonzero((cell[1:] != cell[:-1]) & (group[1:] == group[:-1]))
    if not len(at):
        return (at,) * 4
    of = np.repeat(np.arange(len(new)), length)[at]
    start, end = new[of], new[of] + length[of]

    def purity(n, n1):
        return (n1**2 + (n - n1) ** 2) / n

    score = (purity(weight[at + 1] - weight[start], ones[at + 1] - ones[start])
             + purity(weight[end] - weight[at + 1], ones[end] - ones[at + 1])
             - purity(weight[end] - weight[start], ones[end] - ones[start]))
    node = group[at] // tried
    first = np.flatnonzero(np.diff(node, prepend=-1))
    best = np.flatnonzero(score == np.repeat(np.maximum.reduceat(score, first), np.diff(np.append(first, len(at)))))
    best = best[np.flatnonzero(np.diff(node[best], prepend=-1))]
    return node[best], group[at[best]] % tried, cell[at[best]] % RANGES, np.maximum(score[best], 0)


def grow(codes: np.ndarray, y: np.ndarray, weight: np.ndarray, tried: int, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """A tree grown until no leaf can be split, and by how much each feature decreases impurity.

    Each split is the best of ``tried`` features drawn at random. Where none of them
    varies, the next ones are tried.
    """
    levels, gains, size = [], np.zeros(codes.shape[1]), 0
    row, node, width = np.arange(len(codes)), np.zeros(len(codes), dtype=np.int64), 1
    y, weight = y.astype(np.int64), weight.astype(np.int64)
    while width:
        level = np.zeros(width, dtype=NODE)
        level["feature"] = -1
        total, ones = np.bincount(node, weight[row], width), np.bincount(node, (weight * y)[row], width)
        level["vote"] = 2 * ones > total
        mixed = np.flatnonzero((ones > 0) & (ones < total))
        order = rng.random((len(mixed), codes.shape[1])).argsort(axis=1)
        place = np.full(width, -1)
        place[mixed] = np.arange(len(mixed))
        for k in range(0, codes.shape[1], tried):
            left = np.flatnonzero(place[node] >= 0)
            if not len(left):
                break
            features, at, rows = order[:, k : k + tried], place[node[left]], row[left]
            n = features.shape[1]
            cell = (at[:, None] * n + np.arange(n)) * RANGES + codes[rows[:, None], features[at]]
            # Label and weight ride along in the lowest bits, so that one plain sort does.
            entries = np.sort((cell * 512 + (y[rows] * 256 + weight[rows])[:, None]).ravel())
            times = entries % 256
            split, which, cut, gain = _best_splits(entries // 512, times, times * (entries // 256 % 2), n)
            feature, split = features[split, which], mixed[split]
            level["feature"][split], level["cut"][split] = feature, cut
            np.add.at(gains, feature, gain)
            place[split] = -1
        size += width
        split = np.flatnonzero(level["feature"] >= 0)
        width = 2 * len(split)
        level["left"][split] = size + np.arange(0, width, 2)
        levels.append(level)
        going = level["feature"][node] >= 0
        row, parent = row[going], level[node[going]]
        node = parent["left"] - size + (codes[row, parent["feature"]] > parent["cut"])
    return np.concatenate(levels), gains


def _split_large_nodes(blocks: DataFrame, n_rows: int, n_features: int, num_trees: int, tried: int,
                       seed: int) -> tuple[list[np.ndarray], np.ndarray, set[tuple[int, int]]]:
    """The upper part of each tree, the impurity decreases there, and which leaves are to be grown on.

    Only splits reach the Spark driver, one for about every NODE_ROWS rows of a tree.
    """
    tops, gains = [np.array([(-1, 0, 0, 0)], dtype=NODE) for _ in range(num_trees)], np.zeros((num_trees, n_features))
    small = {(tree, 0) for tree in range(num_trees)} if n_rows <= NODE_ROWS else set()
    # Large nodes, and how many features were tried there without finding one that varies.
    large = {} if small else {(tree, 0): 0 for tree in range(num_trees)}
    while large:
        features = {key: np.random.default_rng([seed, *key]).permutation(n_features)[k : k + tried] for key, k in large.items()}

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            counts = {key: np.zeros(len(of) * RANGES * 2) for key, of in features.items()}
            for batch in batches:
                for row, y, codes in (_unpacked(*block.values()) for block in batch.to_pylist()):
                    for tree in {tree for tree, _ in features}:
                        weight, at = _drawn(seed, tree, row), _reach(tops[tree], codes)
                        for node in np.unique(at).tolist():
                            if (of := features.get((tree, node))) is not None:
                                here = np.flatnonzero(at == node)
                                cell = (np.arange(len(of)) * RANGES + codes[here[:, None], of]) * 2 + y[here, None]
                                counts[tree, node] += np.bincount(cell.ravel(), np.repeat(weight[here], len(of)), len(of) * RANGES * 2)
            for (tree, node), found in counts.items():
                yield pa.RecordBatch.from_pydict({"tree": pa.array([tree], pa.int32()), "node": pa.array([node], pa.int32()),
                                                  "counts": [found.tobytes()]})

        def choose(key: tuple, parts: pd.DataFrame) -> pd.DataFrame:
            of = features[key]
            zeros, ones = np.sum([np.frombuffer(part) for part in parts["counts"]], axis=0).reshape(-1, 2).T
            cell = np.flatnonzero(zeros + ones)
            split, which, cut, gain = _best_splits(cell, (zeros + ones)[cell], ones[cell], len(of))
            if not len(split):
                return pd.DataFrame([(*key, -1, 0, 0.0, *[0.0] * 2, zeros[:RANGES].sum(), ones[:RANGES].sum())])
            mine = slice(which[0] * RANGES, (which[0] + 1) * RANGES)
            below = [part[mine][: cut[0] + 1].sum() for part in (zeros, ones)]
            above = [part[mine][cut[0] + 1 :].sum() for part in (zeros, ones)]
            return pd.DataFrame([(*key, of[which[0]], cut[0], gain[0], *below, *above)])

        splits = blocks.mapInArrow(count, "tree int, node int, counts binary").groupBy("tree", "node").applyInPandas(
            choose, "tree int, node int, feature int, cut int, gain double, zeros0 double, ones0 double, zeros1 double, ones1 double").collect()
        before, large = large, {}
        for s in splits:
            key, top = (s.tree, s.node), tops[s.tree]
            if s.feature < 0:
                if before[key] + tried < n_features:
                    large[key] = before[key] + tried
                continue
            children = ((s.zeros0, s.ones0), (s.zeros1, s.ones1))
            top[s.node] = (s.feature, s.cut, 0, len(top))
            gains[s.tree, s.feature] += s.gain
            for k, (zeros, ones) in enumerate(children):
                if zeros and ones:
                    if zeros + ones > NODE_ROWS:
                        large[s.tree, len(top) + k] = 0
                    else:
                        small.add((s.tree, len(top) + k))
            tops[s.tree] = np.append(top, np.array([(-1, 0, ones > zeros, 0) for zeros, ones in children], dtype=NODE))
    return tops, gains, small


@dataclass
class Forest:
    """Upper parts of the trees, and a table of the subtrees below them (tree, node, nodes, gains)."""

    ranges: list[np.ndarray]
    tops: list[np.ndarray]
    top_gains: np.ndarray
    subtrees: DataFrame

    def votes(self, data: DataFrame) -> tuple[DataFrame, DataFrame]:
        """``data`` with a number ``row`` added, and a row (row, tree) for each tree that votes 1."""
        tops = self.tops
        rows = written(data.withColumn("row", F.monotonically_increasing_id()), "forest-rows")

        def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row, _, codes in (_unpacked(*block.values()) for block in batch.to_pylist()):
                    for tree, top in enumerate(tops):
                        at = _reach(top, codes)
                        yield pa.RecordBatch.from_pylist([
                            {"tree": tree, "node": node, "vote": int(top["vote"][node]), "row": row[at == node].tobytes(),
                             "codes": codes[at == node].tobytes()} for node in np.unique(at).tolist()], schema=dealt)

        def vote(key: tuple, parts: pd.DataFrame, subtree: pd.DataFrame) -> pd.DataFrame:
            row = np.frombuffer(b"".join(parts["row"]), "i8")
            if len(row) and len(subtree):
                nodes = np.frombuffer(subtree["nodes"][0], NODE)
                row = row[nodes["vote"][_reach(nodes, np.frombuffer(b"".join(parts["codes"]), "u1").reshape(len(row), -1))] == 1]
            elif len(row) and not parts["vote"][0]:
                row = row[:0]
            return pd.DataFrame({"row": row, "tree": np.full(len(row), key[0])})

        dealt = pa.schema([("tree", pa.int32()), ("node", pa.int32()), ("vote", pa.int32()), ("row", pa.binary()), ("codes", pa.binary())])
        parts = _blocks(rows.select("row", F.lit(0).alias("y"), vector_to_array("features").alias("x")), self.ranges).mapInArrow(
            deal, "tree int, node int, vote int, row binary, codes binary")
        return rows, parts.groupBy("tree", "node").cogroup(self.subtrees.select("tree", "node", "nodes").groupBy("tree", "node")).applyInPandas(
            vote, "row long, tree int")

    def predict(self, data: DataFrame) -> DataFrame:
        """``data`` with ``probability``, the share of trees that vote 1."""
        rows, votes = self.votes(data)
        share = F.coalesce("n", F.lit(0)) / F.lit(len(self.tops))
        return rows.join(votes.groupBy("row").agg(F.count("tree").alias("n")), "row", "left").select(
            *data.columns, share.alias("probability"))

    def importances(self) -> np.ndarray:
        """Each feature's share of the decrease of impurity, averaged over the trees; they sum to 1."""
        gains = self.top_gains.copy()
        for r in self.subtrees.select("tree", F.posexplode("gains").alias("feature", "gain")).groupBy("tree", "feature").agg(
                F.sum("gain").alias("gain")).collect():
            gains[r.tree, r.feature] += r.gain
        total = gains.sum(axis=1, keepdims=True)
        shares = (gains / np.where(total > 0, total, 1)).sum(axis=0)
        return shares / (shares.sum() or 1)


def fit(data: DataFrame, num_trees: int, seed: int = 0) -> Forest:
    """Grow ``num_trees`` trees on the rows of ``data`` (features, y), each on a bootstrap sample of them.

    Each split tries sqrt(features) of them, rounded down.
    """
    rows = written(data.select(F.monotonically_increasing_id().alias("row"), F.col("y").cast("int").alias("y"),
                               vector_to_array("features").alias("x")), "forest-rows")
    ranges = value_ranges(rows)
    n_features, tried = len(ranges), max(1, math.isqrt(len(ranges)))
    blocks = written(_blocks(rows, ranges), "forest-blocks")
    tops, gains, small = _split_large_nodes(blocks, rows.count(), n_features, num_trees, tried, seed)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, y, codes in (_unpacked(*block.values()) for block in batch.to_pylist()):
                for tree, top in enumerate(tops):
                    weight = _drawn(seed, tree, row)
                    at = np.where(weight > 0, _reach(top, codes), -1)
                    found = [(node, at == node) for node in np.unique(at).tolist() if (tree, node) in small]
                    yield pa.RecordBatch.from_pylist([
                        {"tree": tree, "node": node, "y": y[here].tobytes(), "weight": weight[here].tobytes(), "codes": codes[here].tobytes()}
                        for node, here in found], schema=dealt)

    def finish(key: tuple, parts: pd.DataFrame) -> pd.DataFrame:
        y, weight, codes = (np.frombuffer(b"".join(parts[name]), "u1") for name in ("y", "weight", "codes"))
        nodes, gains = grow(codes.reshape(len(y), -1), y, weight, tried, np.random.default_rng([seed, *key, 1]))
        return pd.DataFrame({"tree": [key[0]], "node": [key[1]], "nodes": [nodes.tobytes()], "gains": [gains.tolist()]})

    dealt = pa.schema([("tree", pa.int32()), ("node", pa.int32()), ("y", pa.binary()), ("weight", pa.binary()), ("codes", pa.binary())])
    subtrees = blocks.mapInArrow(deal, "tree int, node int, y binary, weight binary, codes binary").groupBy("tree", "node").applyInPandas(
        finish, "tree int, node int, nodes binary, gains array<double>")
    return Forest(ranges, tops, gains, written(subtrees, "forest-subtrees"))
