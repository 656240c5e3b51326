"""Nearest-neighbour search against brute force, and the salted join against a plain join."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from hostlens.ml import knn
from hostlens.ml.knn import knn_classify, knn_classify_approx
from hostlens.operators.joins import skew_join

FEATS = ["a", "b", "c"]


def _points(spark, n_train=60, n_query=25, seed=3):
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n_train + n_query):
        x = rng.random(3).round(2)  # coarse values make distance ties likely
        label = int(x.sum() > 1.5)
        rows.append((i, "train" if i < n_train else ("validation" if i % 2 else "test"), label, *map(float, x)))
    # a duplicated train point with the opposite label exercises tie-breaking by id
    rows.append((1000, "train", 1 - rows[0][2], *rows[0][3:]))
    return spark.createDataFrame(rows, "listing_id long, split string, label int, a double, b double, c double"), rows


def _brute(rows, k=5):
    train = [r for r in rows if r[1] == "train"]
    out = {}
    for q in rows:
        if q[1] == "train":
            continue
        d = sorted(((sum((q[3 + j] - t[3 + j]) ** 2 for j in range(3)), t[0], t[2]) for t in train))
        votes = sum(lab for _, _, lab in d[:k])
        out[q[0]] = int(votes * 2 > k)
    return out


def test_knn_matches_brute_force(spark):
    df, rows = _points(spark)
    want = _brute(rows)
    got = {r["listing_id"]: r["prediction"] for r in knn_classify(df, FEATS, block_rows=7).collect()}
    assert got == want


def test_knn_blocks_do_not_change_result(spark):
    df, _ = _points(spark, seed=5)
    a = {r[0]: r[3] for r in knn_classify(df, FEATS, block_rows=1000).collect()}
    b = {r[0]: r[3] for r in knn_classify(df, FEATS, block_rows=3).collect()}
    assert a == b


def test_knn_looks_closely_at_few_pairs_and_misses_none():
    rng = np.random.default_rng(4)
    # Far from the origin, where single precision is poor, and with copies at equal distances.
    train, queries = 20 + rng.random((5000, 8)), 20 + rng.random((300, 8))
    train[4000:] = train[:1000]
    row, near = knn._close(queries, train, 5)
    exact = ((queries[:, None] - train[None]) ** 2).sum(axis=2)
    wanted = np.argwhere(exact <= np.sort(exact, axis=1)[:, 4:5])
    assert set(map(tuple, wanted)) <= set(zip(row, near)) and len(row) < 0.05 * exact.size


def test_knn_approx_agrees_and_compares_fewer_pairs(spark, monkeypatch):
    df, rows = _points(spark, n_train=900, n_query=200, seed=9)
    want, pairs, blocked = _brute(rows), [], knn._blocked_candidates

    def counted(queries, train, *more):
        both = queries.groupBy("bucket").count().join(train.groupBy("bucket").agg(F.count("id").alias("n")), "bucket")
        pairs.append(both.agg(F.sum(F.col("count") * F.col("n"))).first()[0])
        return blocked(queries, train, *more)

    monkeypatch.setattr(knn, "_blocked_candidates", counted)
    got = {r["listing_id"]: r["prediction"] for r in knn_classify_approx(df, FEATS).collect()}
    assert set(got) == set(want)
    assert sum(got[i] == want[i] for i in want) / len(want) >= 0.95
    assert pairs[0] < 0.4 * 901 * 200


@pytest.mark.parametrize("n_train", [0, 1, 3])
def test_knn_approx_covers_every_query_of_few_train_rows(spark, n_train):
    df, _ = _points(spark, n_train=5, n_query=8)
    few = df.where(f"split <> 'train' OR listing_id < {n_train}")
    assert knn_classify_approx(few, FEATS).where("prediction IN (0, 1)").count() == 8


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_equals_plain_join(spark, how):
    big = spark.range(0, 2000).select(F.col("id").alias("rid"),
                                      F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise(F.col("id") % 50).alias("k"))
    small = spark.range(0, 40).select(F.col("id").alias("k2"), (F.col("id") * 10).alias("v"))
    plain = big.join(small, big.k == small.k2, how)
    salted = skew_join(big, small, "k", "k2", how, salt_from=["rid"], rows_per_task=100)
    assert sorted(map(tuple, plain.collect())) == sorted(map(tuple, salted.select(*plain.columns).collect()))
