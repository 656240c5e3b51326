"""Forests: fully grown trees, large nodes split by all tasks together, and smaller forests within larger ones."""

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from hostlens.ml import evaluation as E
from hostlens.ml import forest
from hostlens.ml.models import random_forest


@pytest.fixture(scope="module")
def data(spark):
    rng = np.random.default_rng(5)
    x = np.column_stack([rng.random((3000, 4)), np.ones((3000, 5))])
    y = (x[:, 0] > 0.6) ^ (x[:, 1] > 0.7) ^ (rng.random(3000) < 0.05)
    split = np.array(["train", "validation", "test"])[rng.choice(3, 3000, p=[0.7, 0.2, 0.1])]
    rows = [(k, str(split[k]), int(y[k]), float(y[k]), x[k].tolist()) for k in range(3000)]
    return spark.createDataFrame(rows, "listing_id long, split string, label int, y double, x array<double>").withColumn(
        "features", array_to_vector("x")).drop("x").cache()


def test_a_tree_grows_until_its_rows_are_told_apart():
    rng = np.random.default_rng(1)
    codes, y = rng.integers(0, 200, (500, 6)).astype("u1"), rng.integers(0, 2, 500)
    codes[:, 2:] = 7  # most draws find no feature that varies
    codes, first = np.unique(codes, axis=0, return_index=True)
    nodes, gains = forest.grow(codes, y[first], np.ones(len(codes), "u1"), 2, rng)
    assert (nodes["vote"][forest._reach(nodes, codes)] == y[first]).all()
    share = y[first].mean()
    assert gains.sum() == pytest.approx(len(codes) * 2 * share * (1 - share)) and not gains[2:].any()


@pytest.mark.parametrize("node_rows", [50_000, 300])
def test_large_nodes_are_split_together(data, monkeypatch, node_rows):
    monkeypatch.setattr(forest, "NODE_ROWS", node_rows)
    model, predictions = random_forest(data, 12)
    subtrees = model.subtrees.count()
    assert subtrees == 12 if node_rows > 3000 else subtrees > 12 * 6
    assert predictions.count() == data.where("split <> 'train'").count()
    assert predictions.where("label = prediction").count() > 0.88 * predictions.count()
    shares = model.importances()
    assert shares.sum() == pytest.approx(1) and set(np.argsort(-shares)[:2]) == {0, 1} and not shares[4:].any()


def test_the_sweep_scores_what_separate_forests_predict(spark, data):
    swept = {r.num_trees: r.accuracy for r in E.sweep_trees(spark, data, [3, 8]).collect()}
    for n, accuracy in swept.items():
        right = F.avg((F.col("label") == F.col("prediction")).cast("double"))
        assert accuracy == pytest.approx(random_forest(data, n)[1].where("split = 'validation'").agg(right).first()[0])
