"""What reviews tell about bookings and about top-rated hosts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostlens.operators.joins import heavy_keys, skew_join
from hostlens.operators.sentiment import tokens
from hostlens.plans.listings import current_listings
from hostlens.plans.reviews import clean_reviews
from hostlens.sources.tables import table


def occupancy_estimate(listings: DataFrame, reviews: DataFrame, review_rate: float = 0.5, stay_nights: int = 3,
                       max_occupancy: float = 0.7) -> DataFrame:
    """Booked nights and income of each current listing over the year up to its snapshot, guessed from its reviews.

    ``review_rate`` reviews are written per booking, of ``stay_nights`` nights or the
    listing's minimum. Reviews are counted per day first, so a listing brings at most a
    row per day to the join. Without a readable price there is no income.
    """
    days = reviews.groupBy("listing_id", "date").agg(F.count(F.lit(1)).alias("n"))
    in_year = (F.col("listing_id") == F.col("id")) & (F.col("date") <= F.col("snapshot_date")) & (
        F.col("date") > F.date_sub("snapshot_date", 365))
    kept = ["id", "host_id", "city", "price", "minimum_nights"]
    counted = listings.select(*kept, "snapshot_date").join(days, in_year, "left").groupBy(*kept).agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("reviews"))
    nights = F.least(F.col("reviews") / review_rate * F.greatest("minimum_nights", F.lit(stay_nights)), F.lit(max_occupancy * 365))
    return counted.withColumn("nights", nights).select(
        "id", "host_id", "city", "reviews", "nights",
        F.when(F.col("price") != 0, F.col("nights") * F.col("price").cast("double")).alias("income"))


def superhost_review_words(listings: DataFrame, reviews: DataFrame, heavy: DataFrame | None = None) -> DataFrame:
    """For every word, how much likelier it is in reviews of top-rated hosts than in others, as a log odds ratio.

    A review counts once per word. ``heavy`` may be a result of ``heavy_keys`` over the listings of ``reviews``.
    """
    flags = listings.select(F.col("id").alias("flag_id"), (F.col("host_is_superhost") == 1).alias("top"))
    labelled = skew_join(reviews.select("id", "listing_id", "comments"), flags, "listing_id", "flag_id", salt_from=["id"], heavy=heavy)
    top, other = F.count_if("top"), F.count_if(~F.col("top"))
    totals = labelled.agg(top.alias("all_top"), other.alias("all_other"))
    words = labelled.select("top", F.explode(F.array_distinct(tokens("comments"))).alias("word")).groupBy("word").agg(
        top.alias("top_reviews"), other.alias("other_reviews"))

    def log_odds(n, total):
        return F.ln((F.col(n) + 0.5) / (F.col(total) - F.col(n) + 0.5))

    # The totals are a single row.
    return words.join(F.broadcast(totals)).select(
        "word", "top_reviews", "other_reviews",
        (log_odds("top_reviews", "all_top") - log_odds("other_reviews", "all_other")).alias("log_odds"))


def _tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    listings, reviews, cities = (table(spark, data_dir, name) for name in ("raw_listings", "raw_reviews", "cities"))
    return current_listings(listings, cities), clean_reviews(reviews, cities)


def occupancy_estimate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much was each current listing booked over the past year, and what did it earn?"""
    return occupancy_estimate(*_tables(spark, data_dir))


def superhost_review_words_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which words set reviews of top-rated hosts apart?"""
    return superhost_review_words(*_tables(spark, data_dir), heavy_keys(table(spark, data_dir, "raw_reviews"), "listing_id"))
