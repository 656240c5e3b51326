"""Mixing document sources to tempered weights.

Left alone, a corpus is dominated by its largest source. Raising each source's
share of tokens to an exponent below one and normalising moves weight to the
small sources. The exponent is found by bisection, so that the mixture reaches a
wanted entropy or repeats no source more often than allowed. The weights are then
realised on whole documents: every document stays once, and small sources are
repeated. Documents are dealt into blocks by hash; each block is permuted anew for
each repetition and gives the part of its last one that its token budget allows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hostlens.llm.native import words, written
from hostlens.sources.tables import table

MAX_REPEATS = 2.0
BLOCK_ROWS = 20_000
#: Exponents tried per pass over the source totals, and passes.
STEPS, PASSES = 15, 6


def source_totals(docs: DataFrame) -> DataFrame:
    """Rows and tokens (words) of each source; documents without a source form one of their own."""
    return docs.groupBy("source").agg(F.count(F.lit(1)).alias("n_rows"),
                                      F.sum(F.size(words(F.col("text")))).alias("n_tokens"))


def find_exponent(totals: DataFrame, max_repeats: float | None = MAX_REPEATS,
                  target_entropy: float | None = None) -> float:
    """The exponent in [0, 1] that meets the goal; 1 leaves the shares as they are.

    With ``target_entropy`` (in nats) it is the largest exponent whose weights
    reach it, or 0 if none does. Otherwise it is the smallest one for which no
    source is repeated more than ``max_repeats`` times as often as another.
    """
    sized = totals.where(F.col("n_tokens") > 0)
    total = sized.agg(F.sum("n_tokens")).first()[0]
    if not total:
        return 1.0
    log_share = F.log(F.col("n_tokens") / F.lit(total))

    def measured(exponents: list[float]) -> list[bool]:
        """For each exponent, whether it is too large (entropy) or large enough (repeats)."""
        if target_entropy is None:
            asked = [F.max((a - 1) * log_share) - F.min((a - 1) * log_share) for a in exponents]
            return [x <= math.log(max_repeats) for x in sized.agg(*asked).first()]
        asked = [x for a in exponents for x in (F.sum(F.exp(a * log_share)), F.sum(F.exp(a * log_share) * log_share))]
        sums = list(sized.agg(*asked).first())
        entropies = [math.log(z) - a * s / z for a, z, s in zip(exponents, sums[::2], sums[1::2])]
        return [h < target_entropy for h in entropies]

    low, high = 0.0, 1.0
    if measured([0.0])[0]:
        return 0.0
    for _ in range(PASSES):
        tried = [low + (high - low) * k / (STEPS + 1) for k in range(1, STEPS + 1)]
        beyond = [a for a, over in zip(tried, measured(tried)) if over]
        below = [a for a in tried if a not in beyond]
        low, high = max(below, default=low), min(beyond, default=high)
    return low if target_entropy is not None else high


def _uniform(value: Column) -> Column:
    """A hash as a number from 0 to 1."""
    return (value.cast("double") + F.lit(2.0**63)) / F.lit(2.0**64)


def mix(docs: DataFrame, max_repeats: float | None = MAX_REPEATS, target_entropy: float | None = None,
        block_rows: int = BLOCK_ROWS, seed: int = 0) -> DataFrame:
    """``docs`` with the columns __copies, __copy and __position, one row per copy.

    Every document occurs at least once, so nothing is lost; copies of a document
    differ in __copy (from 1). Sorted by __position (0 to 1), the rows form the
    mixture, and each long stretch of it has the wanted weights. Sources without
    words stay as they are. Equal rows are treated alike. An empty table stays empty.
    """
    totals = written(source_totals(docs), "source-totals")
    exponent = find_exponent(totals, max_repeats, target_entropy)
    most = totals.agg(F.max("n_tokens")).first()[0] or 0
    plan = totals.select(
        F.col("source").alias("__plan_source"),
        F.when(F.col("n_tokens") > 0, F.pow(F.lit(float(most)) / F.col("n_tokens"), F.lit(1 - exponent)))
        .otherwise(1.0).alias("__epochs"),
        F.ceil(F.col("n_rows") / block_rows).alias("__blocks"))
    order = F.xxhash64(F.lit(seed), "doc_id", "text")
    dealt = (docs.withColumn("__order", order)
             .join(plan, F.col("source").eqNullSafe(F.col("__plan_source")))
             .withColumn("__block", F.pmod(F.xxhash64("__order"), "__blocks")))
    part = F.col("__epochs") - F.floor("__epochs")
    in_order = Window.partitionBy("__plan_source", "__block").orderBy("__order")
    whole = Window.partitionBy("__plan_source", "__block")
    size = F.size(words(F.col("text")))
    cuts = written(
        dealt.where(part > 0).select("__plan_source", "__block", "__order", size.alias("tokens"), part.alias("part"))
        .withColumn("middle", F.sum("tokens").over(in_order) - F.col("tokens") / 2)
        .withColumn("budget", F.col("part") * F.sum("tokens").over(whole))
        .where(F.col("middle") <= F.col("budget"))
        .groupBy(F.col("__plan_source").alias("__cut_source"), F.col("__block").alias("__cut_block"))
        .agg(F.max("__order").alias("__cut")), "mixture-cuts")
    copies = (F.floor("__epochs") + F.coalesce((F.col("__order") <= F.col("__cut")).cast("int"), F.lit(0))).cast("int")
    turn = _uniform(F.xxhash64(F.col("__order"), F.col("__copy")))
    return (
        dealt.join(cuts, F.col("__plan_source").eqNullSafe(F.col("__cut_source"))
                   & (F.col("__block") == F.col("__cut_block")), "left")
        .withColumn("__copies", copies)
        .withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__copies"))))
        .withColumn("__position", F.least(F.lit(1.0), (F.col("__copy") - 1 + turn * F.least(
            F.lit(1.0), F.col("__epochs") - F.col("__copy") + 1)) / F.col("__epochs")))
        .select(*docs.columns, "__copies", "__copy", "__position")
    )


def source_mixture_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents table as a tempered mixture: doc_id, source, copies, copy and position in the mixture."""
    return mix(table(spark, data_dir, "documents")).select(
        "doc_id", "source", F.col("__copies").alias("copies"), F.col("__copy").alias("copy"),
        F.col("__position").alias("position"))
