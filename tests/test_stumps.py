"""Boosted stumps against a search of every threshold, and host ratings that do not see the host."""

import math

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from hostlens.ml import stumps as B
from hostlens.ml.models import host_candidates


def _rows(seed, n):
    rng = np.random.default_rng(seed)
    x = np.column_stack([rng.integers(0, 4, n), rng.random(n).round(2), rng.random(n), np.ones(n)]).astype(float)
    return x, ((x[:, 0] > 1) ^ (x[:, 1] > 0.7) ^ (rng.random(n) < 0.1)).astype(int)


def _search(x, y, w):
    """(error, feature, threshold, above) of the best stump."""
    found = []
    for feature in range(x.shape[1]):
        values = np.unique(x[:, feature])
        for threshold in (values[1:] + values[:-1]) / 2:
            for above in (0, 1):
                wrong = np.where(x[:, feature] > threshold, above, 1 - above) != y
                found.append((round(w[wrong].sum() / w.sum(), 12), feature, threshold, above))
    return min(found)


@pytest.mark.parametrize("seed", [1, 2])
def test_boosting_finds_the_best_stump_each_round(spark, seed):
    x, y = _rows(seed, 240)
    data = spark.createDataFrame([(k, "train" if k < 180 else "test", int(b), a.tolist()) for k, (a, b) in enumerate(zip(x, y))],
                                 "listing_id long, split string, label int, x array<double>").withColumn("features", array_to_vector("x"))
    stumps, predictions = B.adaboost(data.drop("x"), 6)
    w, score = np.ones(180), np.zeros(60)
    for stump, vote in stumps:
        error, *best = _search(x[:180], y[:180], w)
        assert list(stump) == pytest.approx(best) and vote == pytest.approx(math.log((1 - error) / error))
        predicted = np.where(x[:, stump.feature] > stump.threshold, stump.above, 1 - stump.above)
        w = np.where(predicted[:180] != y[:180], w * math.exp(vote), w)
        score += vote * (2 * predicted[180:] - 1)
    assert len(stumps) == 6
    assert [r.prediction for r in predictions.orderBy("listing_id").collect()] == (score > 0).astype(int).tolist()


def test_features_that_never_vary_give_no_stump(spark):
    rows = spark.createDataFrame([([1.0], 0, 1.0), ([1.0], 1, 1.0)], "x array<double>, y int, w double")
    assert B.best_stump(rows, B.value_bins(rows)) is None


def test_a_hosts_labels_leave_its_own_rating_alone(spark):
    x, y = _rows(3, 300)
    features = spark.createDataFrame([(k // 2, int(b), *a.tolist()) for k, (a, b) in enumerate(zip(x, y))],
                                     "host_id long, label int, a double, b double, c double, d double").coalesce(1)
    changed = features.withColumn("label", F.when(F.col("host_id") == 7, 1 - F.col("label")).otherwise(F.col("label")))
    before, after = ({r.host_id: r for r in host_candidates(f, ["a", "b", "c", "d"], num_trees=15).collect()} for f in (features, changed))
    assert len(before) == 150 and all(r.listings == 2 and 0 <= r.probability <= 1 for r in before.values())
    assert before[7].probability == after[7].probability
    assert any(before[k].probability != after[k].probability for k in before)
    assert all(r.candidate == (r.label == 0 and r.probability > 0.5) for r in before.values())
