"""Nearest-neighbour voting without materialising query-train pairs.

Queries and train rows are cut into blocks of bounded size. Each
(query block, train block) pair -- inside one search bucket -- is one cogroup,
where numpy computes the distances and keeps only the ``k`` closest train rows
per query. The per-query candidates are then merged to the overall ``k``
nearest (ties to the smaller train id) and vote. Exact search uses a single
bucket; approximate search has a bucket per cluster of train rows, so each query
only meets the clusters around it. No task ever holds more than one query block
and one train block, whatever the data size or bucket skew.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hostlens.operators.lookup import bounded_rows

BLOCK_OUT = "query_id long, d double, id long, label int"
#: Distances that a task holds at once, and how many of them are reduced to their smallest.
DISTANCES, TOGETHER = 8_000_000, 32


def _close(queries: np.ndarray, train: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query row, train row) that hold the ``k`` nearest of each query, and few others.

    Distances come from one matrix product in single precision. The k-th smallest of
    the minima of runs of train rows is at least the k-th distance; what lies above it by
    more than the rounding can explain is left out.
    """
    if len(train) <= k * TOGETHER:
        return tuple(np.indices((len(queries), len(train))).reshape(2, -1))
    sizes, own = (train ** 2).sum(axis=1), (queries ** 2).sum(axis=1)
    apart = queries.astype(np.float32) @ (-2 * train.T).astype(np.float32)
    apart += sizes.astype(np.float32)
    whole = len(train) // TOGETHER * TOGETHER
    least = apart[:, :whole].reshape(len(queries), TOGETHER, -1).min(axis=1)
    limit = np.partition(least, k - 1, axis=1)[:, k - 1] + 1e-5 * (own + sizes.max())
    # Values that are no numbers, or too large for single precision, rule nothing out.
    limit = np.where(np.isfinite(limit), limit, np.inf).astype(np.float32)
    return np.nonzero(~(apart > limit[:, None]))


def _top_k(k: int):
    def fn(q: pd.DataFrame, t: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"query_id": [], "d": [], "id": [], "label": []})]
        if len(q) and len(t):
            queries, train = np.stack(q["x"].to_numpy()), np.stack(t["x"].to_numpy())
            query_id, ids, labels = q["id"].to_numpy(), t["id"].to_numpy(), t["label"].to_numpy()
            step = max(1, DISTANCES // len(train))
            for start in range(0, len(queries), step):
                row, near = _close(queries[start : start + step], train, k)
                row = row + start
                d = np.zeros(len(row))
                for j in range(queries.shape[1]):  # feature by feature, the same summation order as SQL
                    d += (queries[row, j] - train[near, j]) ** 2
                order = np.lexsort((ids[near], d, row))
                row, near, d = row[order], near[order], d[order]
                nearest = np.arange(len(row)) - np.searchsorted(row, row) < k
                found.append(pd.DataFrame({"query_id": query_id[row[nearest]], "d": d[nearest],
                                           "id": ids[near[nearest]], "label": labels[near[nearest]]}))
        return pd.concat(found[1:] or found)

    return fn


def _blocked_candidates(queries: DataFrame, train: DataFrame, k: int, block_rows: int) -> DataFrame:
    """The ``k`` nearest (query_id, d, id, label) in each (bucket, query block, train block); both inputs carry id, x, bucket."""
    counts_t = train.groupBy("bucket").agg(F.count(F.lit(1)).alias("nt"))
    counts_q = queries.groupBy("bucket").agg(F.count(F.lit(1)).alias("nq"))
    blocks = counts_t.join(counts_q, "bucket").select(
        "bucket",
        F.greatest(F.lit(1), F.ceil(F.col("nt") / block_rows)).cast("int").alias("tb"),
        F.greatest(F.lit(1), F.ceil(F.col("nq") / block_rows)).cast("int").alias("qb"),
    )
    small = bounded_rows(blocks)
    if small is not None:
        blocks = train.sparkSession.createDataFrame(small, blocks.schema)
        blocks = F.broadcast(blocks)
    t2 = train.join(blocks, "bucket").select(
        "bucket", "id", "x", "label",
        F.pmod(F.xxhash64("id"), F.col("tb")).cast("int").alias("tblock"),
        F.explode(F.sequence(F.lit(0), F.col("qb") - 1)).alias("qblock"),
    )
    q2 = queries.join(blocks, "bucket").select(
        "bucket", "id", "x",
        F.pmod(F.xxhash64("id"), F.col("qb")).cast("int").alias("qblock"),
        F.explode(F.sequence(F.lit(0), F.col("tb") - 1)).alias("tblock"),
    )
    keys = ["bucket", "qblock", "tblock"]
    # Few bytes make much work here, so partitions are not to be merged by their size.
    partitions = int(train.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    q2, t2 = (side.repartition(partitions, *keys) for side in (q2, t2))
    return q2.groupBy(*keys).cogroup(t2.groupBy(*keys)).applyInPandas(_top_k(k), BLOCK_OUT)


def _vote(cands: DataFrame, k: int) -> DataFrame:
    """Merge candidate lists per query, keep the ``k`` nearest (ties: smaller id), majority vote."""
    merged = cands.groupBy("query_id").agg(F.collect_set(F.struct("d", "id", "label")).alias("c"))
    nearest = F.slice(F.array_sort("c"), 1, k)
    votes = F.aggregate(nearest, F.lit(0), lambda a, x: a + x["label"])
    return merged.select(
        "query_id", F.when(votes * 2 > F.size(nearest), 1).otherwise(0).alias("prediction"),
        F.size(nearest).alias("neighbours"),
    )


def _vec(features):
    return F.array(*[F.col(c).cast("double") for c in features])


def knn_classify(scaled: DataFrame, features, k: int = 5, block_rows: int = 50_000) -> DataFrame:
    """Exact k-nearest-neighbour vote for validation and test rows against all train rows."""
    data = scaled
    train = data.where(F.col("split") == "train").select(F.col("listing_id").alias("id"), _vec(features).alias("x"),
                                                          "label", F.lit(0).alias("bucket"))
    queries = data.where(F.col("split") != "train").select(F.col("listing_id").alias("id"), _vec(features).alias("x"),
                                                           F.lit(0).alias("bucket"))
    votes = _vote(_blocked_candidates(queries, train, k, block_rows), k)
    out = data.where(F.col("split") != "train").select("listing_id", "split", "label")
    return out.join(votes, out["listing_id"] == votes["query_id"], "left").select(
        "listing_id", "split", "label", F.col("prediction").cast("int"))


def _nearest_centres(data: DataFrame, centres: np.ndarray, n: int) -> DataFrame:
    """``data`` (with a vector ``x``) once per each of its ``n`` nearest ``centres``, as ``bucket``."""
    sizes = (centres ** 2).sum(axis=1)
    step = max(1, 4_000_000 // len(centres))

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = np.stack(batch["x"].to_numpy()) if len(batch) else np.zeros((0, centres.shape[1]))
            found = []
            for begin in range(0, len(x), step):
                # Squared distances without what is the same for all centres.
                apart = sizes - 2 * x[begin : begin + step] @ centres.T
                found += list(np.argpartition(apart, n - 1, axis=1)[:, :n].astype(np.int32))
            yield batch.assign(buckets=found)

    schema = T.StructType([*data.schema.fields, T.StructField("buckets", T.ArrayType(T.IntegerType()))])
    return data.mapInPandas(assign, schema).withColumn("bucket", F.explode("buckets")).drop("buckets")


def knn_classify_approx(scaled: DataFrame, features, k: int = 5, probes: int = 6, fit_rows: int = 200_000,
                        seed: int = 11, block_rows: int = 50_000) -> DataFrame:
    """Approximate k-nearest-neighbour vote that searches only clusters of train rows around each query.

    Train rows fall into about as many clusters as the root of their number, each to the
    nearest centre; a query meets those of the ``probes`` centres nearest to it. The centres are fitted on ``fit_rows`` train rows, drawn at random where there are more. A
    query with fewer than ``k`` candidates votes among those it has.
    """
    rows = scaled.select(F.col("listing_id").alias("id"), "split", "label", _vec(features).alias("x"))
    train, queries = rows.where("split = 'train'").drop("split"), rows.where("split <> 'train'")
    n = train.count()
    out = queries.select(F.col("id").alias("listing_id"), "split", "label")
    if not n:
        return out.withColumn("prediction", F.lit(0))
    sample = train.select(array_to_vector("x").alias("features"))
    if n > fit_rows:
        sample = sample.sample(fit_rows / n, seed)
    clusters = max(1, math.isqrt(n))
    centres = np.array(KMeans(k=clusters, maxIter=10, seed=seed).fit(sample).clusterCenters()) if clusters > 1 else np.zeros((1, len(features)))
    votes = _vote(_blocked_candidates(_nearest_centres(queries.select("id", "x"), centres, min(probes, len(centres))),
                                      _nearest_centres(train, centres, 1), k, block_rows), k)
    majority = train.agg(F.when(F.avg("label") > 0.5, 1).otherwise(0)).first()[0]
    return out.join(votes, out["listing_id"] == votes["query_id"], "left").select(
        "listing_id", "split", "label", F.coalesce("prediction", F.lit(majority)).cast("int").alias("prediction"))
