"""Feature rows, the host-hash split, and min-max scaling fitted on train rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostlens.schemas import FEATURE_COLUMNS

SPLIT_SALT = "1"


def training_features(by_listing: DataFrame, features=FEATURE_COLUMNS) -> DataFrame:
    """One labelled row per reviewed listing; every feature as a double, values unchanged."""
    return by_listing.select(
        F.col("id").alias("listing_id"), "host_id", F.col("host_is_superhost").cast("int").alias("label"),
        *[F.col(c).cast("double").alias(c) for c in features],
    )


def hash_bucket(key, salt: str = SPLIT_SALT, n: int = 100):
    """First eight hex digits of md5('<salt>:<key>') as an integer, modulo ``n``."""
    h = F.substring(F.md5(F.concat(F.lit(f"{salt}:"), F.col(key).cast("string"))), 1, 8)
    return F.pmod(F.conv(h, 16, 10).cast("bigint"), F.lit(n)).cast("int")


def host_split(features: DataFrame, key: str = "host_id") -> DataFrame:
    """train (< 64), validation (< 80) or test by a hash of the host: no host spans two splits."""
    b = hash_bucket(key)
    return features.select(
        "listing_id", "host_id", b.alias("bucket"),
        F.when(b < 64, "train").when(b < 80, "validation").otherwise("test").alias("split"),
    )


def with_split(features: DataFrame) -> DataFrame:
    b = hash_bucket("host_id")
    return features.withColumn("split", F.when(b < 64, "train").when(b < 80, "validation").otherwise("test"))


def feature_ranges(split_features: DataFrame, features=FEATURE_COLUMNS) -> DataFrame:
    """Minimum and maximum of each feature over the train split, one row per feature (one pass)."""
    train = split_features.where(F.col("split") == "train")
    aggs = []
    for c in features:
        aggs += [F.min(c).alias(f"min__{c}"), F.max(c).alias(f"max__{c}")]
    wide = train.agg(*aggs)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(f"min__{c}").alias("min"), F.col(f"max__{c}").alias("max"))
        for c in features
    ]))
    return wide.select(stacked.alias("s")).select("s.feature", "s.min", "s.max")


def fit_ranges(split_features: DataFrame, features=FEATURE_COLUMNS) -> dict:
    """``feature -> (min, max)`` over train rows: 2 numbers per feature reach the driver."""
    return {r["feature"]: (r["min"], r["max"]) for r in feature_ranges(split_features, features).collect()}


def scale(split_features: DataFrame, ranges: dict, features=FEATURE_COLUMNS) -> DataFrame:
    """(x - min) / (max - min) with the train ranges; 0.5 when max equals min."""
    cols = []
    for c in features:
        lo, hi = ranges[c]
        if lo is None or hi is None:
            cols.append(F.lit(None).cast("double").alias(c))
        elif hi == lo:
            cols.append(F.lit(0.5).alias(c))
        else:
            cols.append(((F.col(c) - F.lit(lo)) / F.lit(hi - lo)).alias(c))
    return split_features.select("listing_id", "split", "label", *cols)


def label_balance(split_features: DataFrame) -> DataFrame:
    """Per split: rows, positive labels and the majority-class rate."""
    g = split_features.groupBy("split").agg(F.count(F.lit(1)).alias("rows"), F.sum("label").cast("bigint").alias("positives"))
    return g.withColumn("majority_rate", F.greatest("positives", F.col("rows") - F.col("positives")) / F.col("rows"))
