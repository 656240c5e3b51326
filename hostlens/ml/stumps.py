"""Boosted decision stumps, each with the least weighted error of all.

Rows are reduced to one weight per label for every feature and distinct value, so
a value that many rows share costs one row. Running sums over a feature's values
then give the error of every threshold. A feature's values are dealt over bins,
whose totals are few, so that no task has to take all values of one feature.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Bins over which a feature's values are dealt.
BINS = 64


class Stump(NamedTuple):
    """Predicts ``above`` for values of ``feature`` over ``threshold``, and the other label for the rest."""

    feature: int
    threshold: float
    above: int

    def predict(self, x: Column) -> Column:
        return F.when(x[self.feature] > self.threshold, self.above).otherwise(1 - self.above)


def value_bins(rows: DataFrame, bins: int = BINS) -> DataFrame:
    """feature and cuts: values that part each feature of ``rows.x`` into about equal numbers of rows."""
    shares = [k / bins for k in range(1, bins)]
    return rows.select(F.posexplode("x").alias("feature", "value")).groupBy("feature").agg(
        F.array_distinct(F.percentile_approx("value", shares, 100 * bins)).alias("cuts"))


def best_stump(rows: DataFrame, cuts: DataFrame) -> tuple[Stump, float] | None:
    """The stump with the least weighted error on ``rows`` (x, y, w), and that error; None if no feature varies.

    Thresholds lie halfway between neighbouring values. Equal errors go to the first
    feature, then the lowest threshold, then label 0 above it.
    """
    weights = rows.select(F.posexplode("x").alias("feature", "value"), "y", "w").groupBy("feature", "value").agg(
        F.sum(F.when(F.col("y") == 1, F.col("w")).otherwise(0.0)).alias("ones"),
        F.sum(F.when(F.col("y") == 0, F.col("w")).otherwise(0.0)).alias("zeros"))
    # One row per feature with fewer than BINS cuts: always small enough to send to the rows.
    dealt = weights.join(F.broadcast(cuts), "feature").withColumn("bin", F.size(F.filter("cuts", lambda c: c < F.col("value"))))
    feature = Window.partitionBy("feature")
    earlier = feature.orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    bins = dealt.groupBy("feature", "bin").agg(F.sum("ones").alias("ones"), F.sum("zeros").alias("zeros"), F.min("value").alias("least")).select(
        "feature", "bin", F.coalesce(F.sum("ones").over(earlier), F.lit(0.0)).alias("ones_before"),
        F.coalesce(F.sum("zeros").over(earlier), F.lit(0.0)).alias("zeros_before"),
        F.sum("zeros").over(feature).alias("all_zeros"), F.sum(F.col("ones") + F.col("zeros")).over(feature).alias("total"),
        F.lead("least").over(feature.orderBy("bin")).alias("next_bin"))
    inside = Window.partitionBy("feature", "bin").orderBy("value")
    steps = dealt.join(bins, ["feature", "bin"]).select(
        "feature", "value", "total", F.coalesce(F.lead("value").over(inside), "next_bin").alias("next"),
        # Weight that a 1 above the threshold gets wrong: ones up to it and zeros beyond.
        (F.col("ones_before") + F.sum("ones").over(inside) + F.col("all_zeros") - F.col("zeros_before")
         - F.sum("zeros").over(inside)).alias("wrong")).where("next IS NOT NULL")
    errors = F.array(*(F.struct(wrong.alias("wrong"), F.lit(above).alias("above")) for above, wrong in (
        (0, F.col("total") - F.col("wrong")), (1, F.col("wrong")))))
    found = steps.select("feature", ((F.col("value") + F.col("next")) / 2).alias("threshold"), "total", F.inline(errors)).agg(
        F.min(F.struct(F.round(F.col("wrong") / F.col("total"), 12).alias("error"), "feature", "threshold", "above"))).first()[0]
    return found and (Stump(found.feature, found.threshold, found.above), found.error)


def adaboost(data: DataFrame, rounds: int = 10) -> tuple[list[tuple[Stump, float]], DataFrame]:
    """Discrete boosting on the train rows of ``data`` (listing_id, split, label, features).

    Returns the stumps with their votes, and predictions for all other rows. Each round
    fits the best stump on the weighted rows, stops when its error is 0 or at least
    0.5, and multiplies the weights of the rows it gets wrong. The weighted rows are
    checkpointed each round, so the lineage stays one round deep.
    """
    x = vector_to_array("features")
    train = data.where("split = 'train'").select(x.alias("x"), F.col("label").alias("y"), F.lit(1.0).alias("w")).checkpoint()
    cuts = value_bins(train).checkpoint()
    stumps = []
    for _ in range(rounds):
        found = best_stump(train, cuts)
        if found is None or found[1] >= 0.5:
            break
        stump, error = found
        if error <= 0:
            stumps.append((stump, 1.0))
            break
        vote = math.log((1 - error) / error)
        stumps.append((stump, vote))
        # Half of the new weights lies on the rows the stump gets wrong; together they stay as they are.
        missed = stump.predict(F.col("x")) != F.col("y")
        train = train.withColumn("w", F.col("w") / F.when(missed, 2 * error).otherwise(2 * (1 - error))).checkpoint()
    score = F.lit(0.0)
    for stump, vote in stumps:
        score += F.lit(vote) * (2 * stump.predict(F.col("x")) - 1)
    held = data.where("split <> 'train'").withColumn("x", x)
    return stumps, held.select("listing_id", "split", "label", F.when(score > 0, 1).otherwise(0).alias("prediction"))
