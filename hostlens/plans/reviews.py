"""Review cleaning, scoring and review-level reports.

Cleaning validates each raw row in one projection, then keeps one row per
review id (the latest export wins) with a single shuffle on the id. Scoring
is a projection over the clean rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostlens import schemas as S
from hostlens.functions import parsing as P
from hostlens.operators.relational import latest_per_key
from hostlens.operators.sentiment import Lexicon, add_sentiment, score_texts
from hostlens.plans.listings import with_city
from hostlens.sources.tables import table

REQUIRED = ["listing_id", "id", "date", "reviewer_id", "reviewer_name", "comments"]
#: Why a raw review is rejected; the first that applies counts.
REJECT_REASONS = ["missing_listing", "missing_id", "bad_date", "missing_reviewer", "missing_comments"]


def reject_reason():
    """The first reason a raw review (with ``review_date`` parsed) is rejected, NULL when valid."""
    checks = [
        F.col("listing_id").isNull(),
        F.col("id").isNull(),
        F.col("review_date").isNull(),
        F.col("reviewer_id").isNull() | F.col("reviewer_name").isNull(),
        F.col("comments").isNull(),
    ]
    return F.coalesce(*[F.when(failed, F.lit(name)) for name, failed in zip(REJECT_REASONS, checks)])


def validated_reviews(raw: DataFrame, cities: DataFrame) -> DataFrame:
    """Raw rows with ``review_date`` (strict yyyy-MM-dd), ``city`` and ``reason`` (NULL when valid)."""
    tagged = with_city(raw.withColumn("review_date", P.strict_date("date")), cities, "city")
    return tagged.withColumn("reason", reject_reason())


def qualifying_reviews(raw: DataFrame, cities: DataFrame) -> DataFrame:
    """Valid raw rows (repeats kept), with ``review_date`` and ``city``."""
    return validated_reviews(raw, cities).where(F.col("reason").isNull())


def dedupe_reviews(valid: DataFrame) -> DataFrame:
    """One row per review id: latest ``scraped_at``, then greatest ``source_file``."""
    return latest_per_key(valid, ["id"], [F.col("scraped_at").desc(), F.col("source_file").desc()])


def as_clean(rows: DataFrame) -> DataFrame:
    return rows.select(
        "id", "listing_id", F.col("review_date").alias("date"), "reviewer_id", "reviewer_name", "comments", "city"
    )


def clean_reviews(raw: DataFrame, cities: DataFrame) -> DataFrame:
    """Complete reviews, one row per review id, tagged with the city of their export."""
    return as_clean(dedupe_reviews(qualifying_reviews(raw, cities)))


def review_polarity(clean: DataFrame, lexicon: DataFrame) -> DataFrame:
    """One sentiment score per clean review."""
    scored = add_sentiment(clean, "id", "comments", lexicon)
    return scored.select(F.col("id").alias("review_id"), "listing_id", "sentiment_score")


def scored_reviews(raw: DataFrame, cities: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Clean reviews with their ``sentiment_score``."""
    return add_sentiment(clean_reviews(raw, cities), "id", "comments", lexicon)


def listing_sentiment(polarity: DataFrame) -> DataFrame:
    """Mean sentiment and review count per listing id (partial aggregation absorbs hot listings)."""
    return polarity.groupBy("listing_id").agg(
        F.avg("sentiment_score").alias("avg_sentiment"), F.count(F.lit(1)).alias("reviews")
    )


def reviews_quarantine(raw: DataFrame) -> DataFrame:
    """Every rejected raw row with the first reason that applies; repeats kept."""
    v = raw.withColumn("review_date", P.strict_date("date"))
    return v.select("id", "listing_id", "source_file", "scraped_at", reject_reason().alias("reason")).where(
        F.col("reason").isNotNull()
    )


def reviewer_activity(clean: DataFrame) -> DataFrame:
    """Per reviewer: reviews, distinct listings and cities, first and last review date."""
    return clean.groupBy("reviewer_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.countDistinct("listing_id").alias("listings"),
        F.countDistinct("city").alias("cities"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def sentiment_coverage(clean: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Per city: clean reviews, those with no polarity token, and their share."""
    lex = Lexicon.from_table(lexicon)
    if lex is not None:
        scored = score_texts(clean.select("city", "comments"), "comments", lex, "__s", hits="__hits")
        flagged = scored.select("city", (F.col("__hits") == 0).alias("unscored"))
    else:
        from hostlens.operators.sentiment import tokens

        words = lexicon.where((F.col("kind") == "polarity") & F.col("value").isNotNull()).select(F.col("word").alias("tok"))
        toks = clean.select(F.col("id").alias("__k"), F.explode(tokens("comments")).alias("tok"))
        hit_ids = toks.join(words, "tok", "left_semi").select("__k").distinct().withColumn("__hit", F.lit(True))
        flagged = clean.join(hit_ids, clean["id"] == hit_ids["__k"], "left").select(
            "city", F.col("__hit").isNull().alias("unscored"))
    return flagged.groupBy("city").agg(
        F.count(F.lit(1)).alias("reviews"), F.sum(F.col("unscored").cast("long")).alias("unscored")
    ).withColumn("unscored_share", F.col("unscored") / F.col("reviews"))


def review_export_lag(raw: DataFrame, cities: DataFrame) -> DataFrame:
    """Per city: clean reviews, reviews exported more than 30 days late, and the largest lag."""
    from pyspark.sql import Window

    valid = qualifying_reviews(raw, cities)
    # The earliest export and the winning row come from the same partitioning by id: one shuffle.
    with_first = valid.withColumn("first_scraped", F.min("scraped_at").over(Window.partitionBy("id")))
    kept = dedupe_reviews(with_first)
    lag = F.datediff(P.utc_date("first_scraped"), F.col("review_date"))
    return (
        kept
        .groupBy("city")
        .agg(
            F.count(F.lit(1)).alias("reviews"),
            F.sum((lag > 30).cast("long")).alias("late_reviews"),
            F.max(lag).cast("int").alias("max_lag_days"),
        )
    )


def review_volume_by_month(scored: DataFrame) -> DataFrame:
    """Clean reviews and their mean sentiment per city and month of the review date."""
    return scored.groupBy("city", F.trunc("date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("reviews"), F.avg("sentiment_score").alias("avg_sentiment")
    )


def approx_reviewer_counts(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per city: exact review count and a HyperLogLog++ estimate of distinct reviewers."""
    return clean.groupBy("city").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.approx_count_distinct("reviewer_id", rsd).cast("bigint").alias("reviewers"),
    )


def duplicate_export_report(raw: DataFrame) -> DataFrame:
    """Per export file: rows, distinct reviews, and reviews some earlier export of its region carried.

    Distinct (review, file) pairs are ranked against the earliest export date of
    the review in its region with one window on (region, id); per-file counts
    then come from partially aggregated sums.
    """
    from pyspark.sql import Window

    rows = raw.groupBy("source_file").agg(F.count(F.lit(1)).alias("rows"))
    ids = raw.where(F.col("id").isNotNull()).select(
        "id", "source_file",
        P.path_segment("source_file", 0).alias("region"),
        P.path_segment("source_file", 1).alias("export_date"),
    ).distinct()
    first = F.min("export_date").over(Window.partitionBy("region", "id"))
    per_file = ids.withColumn("first_date", first).groupBy("source_file").agg(
        F.count(F.lit(1)).alias("distinct_reviews"),
        F.sum((F.col("export_date") > F.col("first_date")).cast("long")).alias("seen_before"),
    )
    return rows.join(per_file, "source_file", "left").select(
        "source_file", "rows", F.coalesce("distinct_reviews", F.lit(0)).cast("bigint").alias("distinct_reviews"),
        F.coalesce("seen_before", F.lit(0)).cast("bigint").alias("seen_before"),
    )


# ---- jobs -----------------------------------------------------------------

def _raw(spark, data_dir):
    return table(spark, data_dir, "raw_reviews"), table(spark, data_dir, "cities")


def clean_reviews_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_reviews(*_raw(spark, data_dir))


def polarity_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return review_polarity(clean_reviews_frame(spark, data_dir), table(spark, data_dir, "sentiment_lexicon"))


def clean_reviews_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write clean reviews partitioned by city, with a header row, and return the written table."""
    from hostlens.sources.csv import partitioned_scan, partitioned_sink
    from hostlens.sources.tables import run_folder

    out = run_folder(spark, "clean_reviews")
    partitioned_sink(clean_reviews_frame(spark, data_dir), out, ["city"])
    return partitioned_scan(spark, out, S.CLEAN_REVIEWS_SCHEMA).select(*S.CLEAN_REVIEW_COLUMNS)


def review_polarity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score reviews, export listing_id and score as one headed CSV file, return the scores."""
    from hostlens.sources.csv import csv_export
    from hostlens.sources.tables import run_folder

    out = run_folder(spark, "review_polarity")
    polarity_frame(spark, data_dir).write.mode("errorifexists").parquet(out)
    polarity = spark.read.parquet(out)
    csv_export(polarity.select("listing_id", "sentiment_score"), out + "-csv", num_files=1)
    return polarity


def listing_sentiment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return listing_sentiment(polarity_frame(spark, data_dir))


def reviews_quarantine_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from hostlens.sources.tables import run_folder

    out = run_folder(spark, "reviews_quarantine")
    reviews_quarantine(table(spark, data_dir, "raw_reviews")).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def reviewer_activity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reviewer_activity(clean_reviews_frame(spark, data_dir))


def sentiment_coverage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sentiment_coverage(clean_reviews_frame(spark, data_dir), table(spark, data_dir, "sentiment_lexicon"))


def review_export_lag_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return review_export_lag(*_raw(spark, data_dir))


def review_volume_by_month_job(spark: SparkSession, data_dir: str) -> DataFrame:
    raw, cities = _raw(spark, data_dir)
    return review_volume_by_month(scored_reviews(raw, cities, table(spark, data_dir, "sentiment_lexicon")))


def approx_reviewer_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_reviewer_counts(clean_reviews_frame(spark, data_dir))


def duplicate_export_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicate_export_report(table(spark, data_dir, "raw_reviews"))
