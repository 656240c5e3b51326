"""Joins that stay balanced when one key holds a large share of the rows.

A single listing can carry a tenth of all reviews. In a plain sort-merge join
every row of that key lands in one task. ``skew_join`` finds the heavy keys
with one partially aggregated count, spreads each heavy key of the large side
over several salt values derived from a hash of the row, and copies the
matching rows of the small side once per salt. Light keys keep salt 0 and are
not copied, so the extra work is proportional to the heavy keys only. The
result is identical to the plain join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key counts as heavy once it holds more rows than one task should join.
DEFAULT_ROWS_PER_TASK = 2_000_000


def heavy_keys(df: DataFrame, key: str, rows_per_task: int = DEFAULT_ROWS_PER_TASK) -> DataFrame:
    """heavy_key and salts (over which to spread it) of each key with more than ``rows_per_task`` rows."""
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(F.col(key).alias("heavy_key")).agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > rows_per_task)
        .select("heavy_key", F.ceil(F.col("n") / rows_per_task).cast("int").alias("salts"))
    )


def skew_join(big: DataFrame, small: DataFrame, big_key: str, small_key: str, how: str = "inner",
              salt_from: list[str] | None = None, rows_per_task: int = DEFAULT_ROWS_PER_TASK,
              heavy: DataFrame | None = None, hint: str | None = None) -> DataFrame:
    """Equi-join ``big.big_key = small.small_key`` with heavy keys of ``big`` salted.

    ``how`` is one of inner, left, left_semi, left_anti (the big side is the left
    side). ``salt_from`` names big-side columns hashed to pick a salt; by default
    every column. ``heavy`` may be a result of :func:`heavy_keys`. ``hint``
    is a join hint for the small side, such as "merge" where it may outgrow a broadcast.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"unsupported join type {how}")
    if heavy is None:
        heavy = heavy_keys(big, big_key, rows_per_task)
    # At most one key in rows_per_task rows is heavy, so this table stays small beside either side.
    big_salts, small_salts = (heavy.select(F.col("heavy_key").alias(name), "salts") for name in ("__bk", "__sk"))
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in salt_from or big.columns]), F.col("salts")).cast("int")
    big_s = (big.join(big_salts, big[big_key] == F.col("__bk"), "left")
             .withColumn("__salt", F.coalesce(salt, F.lit(0))).drop("__bk", "salts"))
    small_s = (small.join(small_salts, small[small_key] == F.col("__sk"), "left")
               .withColumn("__salt", F.explode(F.sequence(F.lit(0), F.coalesce(F.col("salts"), F.lit(1)) - 1)))
               .drop("__sk", "salts"))
    if hint:
        small_s = small_s.hint(hint)
    cond = F.col(f"__b.{big_key}") == F.col(f"__s.{small_key}")
    cond = cond & (F.col("__b.__salt") == F.col("__s.__salt"))
    joined = big_s.alias("__b").join(small_s.alias("__s"), cond, how).drop(F.col("__b.__salt"))
    if how not in ("left_semi", "left_anti"):
        joined = joined.drop(F.col("__s.__salt"))
        if small_key == big_key:
            joined = joined.drop(F.col(f"__s.{small_key}"))
    return joined
