"""The five classifiers, each fitted on train rows and applied to validation and test.

Logistic regression is an MLlib estimator, and the kernel approximation is one
Arrow-batched map before another. Forests are grown in ``forest``, boosted stumps in
``stumps``, nearest neighbours in ``knn``. Only model parameters and per-round metrics
reach the Spark driver.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.ml.classification import LinearSVC, LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hostlens.ml import forest
from hostlens.ml.features import hash_bucket


def assemble(scaled: DataFrame, features) -> DataFrame:
    return VectorAssembler(inputCols=list(features), outputCol="features").transform(scaled).select(
        "listing_id", "split", F.col("label").cast("int").alias("label"), F.col("label").cast("double").alias("y"),
        "features")


def random_forest(data: DataFrame, num_trees: int = 10, seed: int = 0):
    """Fit on train rows; return (model, predictions for validation and test with probability)."""
    model = forest.fit(data.where(F.col("split") == "train"), num_trees, seed)
    pred = model.predict(data.where(F.col("split") != "train").select("listing_id", "split", "label", "features"))
    return model, pred.select("listing_id", "split", "label", (F.col("probability") > 0.5).cast("int").alias("prediction"), "probability")


def host_candidates(features: DataFrame, names, num_trees: int = 130, groups: int = 5, seed: int = 0) -> DataFrame:
    """Rate every host by a forest that was fitted without its listings.

    Hosts fall into ``groups`` by a hash; each group is scored by a forest of the
    others. Returns per host: listings, label, mean probability of being top-rated, and
    whether it looks so without the label.
    """
    data = VectorAssembler(inputCols=list(names), outputCol="features").transform(features).select(
        "host_id", "label", F.col("label").cast("double").alias("y"), "features",
        (hash_bucket("host_id") % groups).alias("fold")).cache()
    scored = None
    for fold in range(groups):
        own, others = data.where(F.col("fold") == fold), data.where(F.col("fold") != fold)
        if own.isEmpty() or others.isEmpty():
            part = own.withColumn("probability", F.lit(None).cast("double"))
        else:
            part = forest.fit(others, num_trees, seed).predict(own)
        part = part.select("host_id", "label", "probability")
        scored = part if scored is None else scored.unionByName(part)
    hosts = scored.groupBy("host_id").agg(F.count(F.lit(1)).alias("listings"), F.max("label").alias("label"),
                                          F.avg("probability").alias("probability"))
    return hosts.withColumn("candidate", (F.col("label") == 0) & (F.coalesce("probability", F.lit(0.0)) > 0.5))


def logistic_regression(data: DataFrame, c: float = 1.0):
    """L2 logistic regression; sum-of-losses penalty C maps to regParam = 1 / (C * n)."""
    n = data.where(F.col("split") == "train").count()
    lr = LogisticRegression(featuresCol="features", labelCol="y", regParam=1.0 / (c * max(n, 1)),
                            elasticNetParam=0.0, standardization=False, fitIntercept=True, maxIter=200, tol=1e-8)
    model = lr.fit(data.where(F.col("split") == "train"))
    prob = vector_to_array(F.col("probability"))[1]
    pred = model.transform(data.where(F.col("split") != "train"))
    return model, pred.select("listing_id", "split", "label", F.when(prob >= 0.5, 1).otherwise(0).alias("prediction"),
                              prob.alias("probability"))


def _rff_map(weights: np.ndarray, offsets: np.ndarray):
    scale = math.sqrt(2.0 / weights.shape[1])

    def fn(batches):
        for pdf in batches:
            x = np.stack(pdf["x"].to_numpy()) if len(pdf) else np.zeros((0, weights.shape[0]))
            z = scale * np.cos(x @ weights + offsets)
            out = pdf.drop(columns=["x"]).copy()
            out["z"] = list(z)
            yield out
    return fn


def svm_rbf(data: DataFrame, features, c: float = 1.0, components: int = 400, seed: int = 0):
    """RBF-kernel soft-margin classifier, approximated with random Fourier features.

    gamma = 1 / (n_features * v), v the population variance of all train
    feature cells. Features map to sqrt(2/D) cos(xW + b), W ~ N(0, 2 gamma),
    b ~ U[0, 2 pi), in an Arrow-batched map; a linear SVM with
    regParam = 1 / (C * n) is fitted on the mapped train rows.
    """
    train = data.where(F.col("split") == "train")
    cells = F.explode(vector_to_array("features"))
    stats = train.select(cells.alias("v")).agg(F.count("v").alias("n"), F.avg("v").alias("m"),
                                               F.avg(F.col("v") * F.col("v")).alias("m2")).first()
    var = max(stats["m2"] - stats["m"] ** 2, 1e-12)
    gamma = 1.0 / (len(features) * var)
    rng = np.random.default_rng(seed)
    weights = rng.normal(0.0, math.sqrt(2.0 * gamma), size=(len(features), components))
    offsets = rng.uniform(0.0, 2.0 * math.pi, size=components)
    base = data.select("listing_id", "split", "label", "y", vector_to_array("features").alias("x"))
    schema = T.StructType([f for f in base.schema.fields if f.name != "x"] +
                          [T.StructField("z", T.ArrayType(T.DoubleType()))])
    mapped = base.mapInPandas(_rff_map(weights, offsets), schema).withColumn("zf", array_to_vector("z"))
    n = stats["n"] // max(len(features), 1)
    svc = LinearSVC(featuresCol="zf", labelCol="y", regParam=1.0 / (c * max(n, 1)), standardization=False,
                    maxIter=200, tol=1e-6)
    model = svc.fit(mapped.where(F.col("split") == "train"))
    pred = model.transform(mapped.where(F.col("split") != "train"))
    return model, pred.select("listing_id", "split", "label", F.col("prediction").cast("int").alias("prediction"))


