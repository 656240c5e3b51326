"""Accuracy tables, tree-count tuning and feature importances."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hostlens.ml import forest


def accuracy(predictions: DataFrame, by=("split",)) -> DataFrame:
    """Share of rows whose prediction equals the label, per group."""
    return predictions.groupBy(*by).agg(
        F.avg((F.col("label") == F.col("prediction")).cast("double")).alias("accuracy"))


def compare_models(predictions: dict) -> DataFrame:
    """One row per model and split from ``{model_name: predictions}``."""
    frames = [accuracy(p).select(F.lit(name).alias("model"), "split", "accuracy") for name, p in predictions.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def best_param(scores: DataFrame, param: str = "num_trees", metric: str = "accuracy") -> DataFrame:
    """Mark the best row: highest metric, smallest parameter among ties."""
    w = Window.orderBy(F.col(metric).desc(), F.col(param).asc())
    return scores.withColumn("is_best", F.row_number().over(w) == 1)


def sweep_trees(spark: SparkSession, data: DataFrame, grid=range(10, 250, 10), seed: int = 0) -> DataFrame:
    """Validation accuracy of the forest of each tree count, fitted on train rows; the best is marked.

    A forest consists of the first trees of any larger one with its seed. So the largest
    is grown, and each smaller one is judged by the votes of its own trees.
    """
    rows, votes = forest.fit(data.where(F.col("split") == "train"), max(grid), seed).votes(
        data.where(F.col("split") == "validation").select("y", "features"))
    ones = votes.groupBy("row").agg(*(F.count_if(F.col("tree") < n).alias(f"n{n}") for n in grid))
    found = rows.join(ones, "row", "left").agg(*(
        F.avg(((2 * F.coalesce(f"n{n}", F.lit(0)) > n) == (F.col("y") == 1)).cast("double")) for n in grid)).first()
    schema = T.StructType([T.StructField("num_trees", T.IntegerType()), T.StructField("accuracy", T.DoubleType())])
    # The sweep is a small table of metrics, one row per grid point.
    return best_param(spark.createDataFrame(list(zip(grid, found)), schema)).select("num_trees", "accuracy", "is_best")


def feature_importances(spark: SparkSession, model, names) -> DataFrame:
    """Impurity importance per feature (summing to 1), ranked descending, ties by name."""
    imp = model.importances().tolist()
    schema = T.StructType([T.StructField("feature", T.StringType()), T.StructField("importance", T.DoubleType())])
    df = spark.createDataFrame(list(zip(names, [float(v) for v in imp])), schema)
    w = Window.orderBy(F.col("importance").desc(), F.col("feature").asc())
    return df.withColumn("rank", F.row_number().over(w).cast("int"))
