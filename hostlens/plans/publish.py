"""Joining scored reviews to current listings, and the published reports.

Review-grain joins go through ``skew_join`` because one listing can hold a
tenth of all reviews. Listing-grain results aggregate reviews per listing
first (partial aggregation absorbs the hot listing) and then join one-to-one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hostlens import schemas as S
from hostlens.operators.joins import heavy_keys, skew_join
from hostlens.plans import listings as L
from hostlens.plans import reviews as R
from hostlens.sources.tables import run_folder, table


def join_reviews(polarity: DataFrame, listings: DataFrame, heavy: DataFrame | None = None) -> DataFrame:
    """Each scored review with its listing's 39 columns; orphans and unreviewed listings vanish.

    ``heavy`` (from heavy_keys) may come from a cheap count over the raw
    export rows, which bounds the clean counts from above; otherwise it is
    measured on ``polarity``.
    """
    lst = listings.select(*S.CLEAN_LISTING_COLUMNS)
    joined = skew_join(polarity, lst, "listing_id", "id", "inner", salt_from=["review_id"], heavy=heavy)
    return joined.select("review_id", "sentiment_score", *[F.col(f"__s.{c}") for c in S.CLEAN_LISTING_COLUMNS])


def final_listings_by_listing(polarity: DataFrame, listings: DataFrame) -> DataFrame:
    """One row per reviewed current listing with mean sentiment and review count."""
    per_listing = polarity.groupBy("listing_id").agg(
        F.avg("sentiment_score").alias("sentiment_score"), F.count(F.lit(1)).alias("review_count")
    )
    lst = listings.select(*S.CLEAN_LISTING_COLUMNS)
    return lst.join(per_listing, lst["id"] == per_listing["listing_id"]).select(
        *S.CLEAN_LISTING_COLUMNS, "sentiment_score", "review_count"
    )


def market_summary(by_listing: DataFrame, by=("city", "host_is_superhost")) -> DataFrame:
    """Listings, reviews, mean price and mean listing sentiment per group."""
    return by_listing.groupBy(*by).agg(
        F.count(F.lit(1)).alias("listings"),
        F.sum("review_count").cast("bigint").alias("reviews"),
        F.avg(F.col("price").cast("double")).alias("avg_price"),
        F.avg("sentiment_score").alias("avg_sentiment"),
    )


def room_type_summary(by_listing: DataFrame) -> DataFrame:
    """Market summary by city and room type, with the share of top-rated hosts."""
    return by_listing.groupBy("city", "room_type").agg(
        F.count(F.lit(1)).alias("listings"),
        F.sum("review_count").cast("bigint").alias("reviews"),
        F.avg(F.col("price").cast("double")).alias("avg_price"),
        F.avg("sentiment_score").alias("avg_sentiment"),
        F.avg(F.col("host_is_superhost").cast("double")).alias("superhost_share"),
    )


def host_portfolio(listings: DataFrame, polarity: DataFrame) -> DataFrame:
    """Per host: current listings, cities, label, scored reviews and review-weighted sentiment."""
    per_listing = polarity.groupBy("listing_id").agg(
        F.sum("sentiment_score").alias("score_sum"), F.count(F.lit(1)).alias("n")
    )
    lst = listings.select("id", "host_id", "city", "host_is_superhost")
    joined = lst.join(per_listing, lst["id"] == per_listing["listing_id"], "left")
    return joined.groupBy("host_id").agg(
        F.count(F.lit(1)).alias("listings"),
        F.countDistinct("city").alias("cities"),
        F.max("host_is_superhost").alias("superhost"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("reviews"),
        (F.sum("score_sum") / F.sum("n")).alias("avg_sentiment"),
    )


def top_listings_by_sentiment(by_listing: DataFrame, k: int = 10, min_reviews: int = 5) -> DataFrame:
    """Each city's ``k`` best listings by mean sentiment among those with ``min_reviews`` reviews.

    The window keeps only the top ``k`` per city during the sort (Spark plans a
    group limit before the shuffle), so each city's task holds few rows.
    """
    w = Window.partitionBy("city").orderBy(
        F.round("sentiment_score", 9).desc(), F.col("review_count").desc(), F.col("id").asc()
    )
    return (
        by_listing.where(F.col("review_count") >= min_reviews)
        .select("city", "id", "name", "sentiment_score", "review_count", F.row_number().over(w).alias("rank"))
        .where(F.col("rank") <= k)
        .select("city", "rank", "id", "name", "sentiment_score", "review_count")
    )


def orphan_reviews(clean: DataFrame, raw_listings: DataFrame, heavy: DataFrame | None = None) -> DataFrame:
    """Clean reviews whose listing id appears in no listing export."""
    ids = raw_listings.select(F.col("id").alias("lid")).where(F.col("lid").isNotNull()).distinct()
    return skew_join(clean.select("id", "listing_id", "city"), ids, "listing_id", "lid", "left_anti",
                     salt_from=["id"], heavy=heavy).select("id", "listing_id", "city")


def unreviewed_listings(listings: DataFrame, polarity: DataFrame) -> DataFrame:
    """Current listings without a scored review, with the review count their export claims."""
    reviewed = polarity.select(F.col("listing_id")).distinct()
    return listings.join(reviewed, listings["id"] == reviewed["listing_id"], "left_anti").select(
        "id", "host_id", "city", "number_of_reviews"
    )


def price_quantiles_by_city(listings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per city: listings with a real price and approximate price quartiles.

    ``percentile_approx`` keeps a bounded summary per city and partition, so a
    large city never gathers its prices in one task. Its rank error is at most
    ``1 / accuracy`` of the count.
    """
    priced = listings.where(F.col("price") > 0).select("city", F.col("price").cast("double").alias("p"))
    q = F.percentile_approx("p", [0.25, 0.5, 0.75], accuracy)
    return priced.groupBy("city").agg(F.count(F.lit(1)).alias("listings"), q.alias("q")).select(
        "city", "listings", F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p75")
    )


# ---- inputs shared by the jobs ---------------------------------------------

def _current(spark, data_dir):
    raw, cities = table(spark, data_dir, "raw_listings"), table(spark, data_dir, "cities")
    return L.current_listings(raw, cities)


def _polarity(spark, data_dir):
    return R.polarity_frame(spark, data_dir)


def by_listing_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return final_listings_by_listing(_polarity(spark, data_dir), _current(spark, data_dir))


def final_listings_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    # Heavy listings are found on one pruned column of the raw exports: no dedup shuffle is repeated.
    heavy = heavy_keys(table(spark, data_dir, "raw_reviews"), "listing_id")
    return join_reviews(_polarity(spark, data_dir), _current(spark, data_dir), heavy)


# ---- jobs -----------------------------------------------------------------

def clean_listings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write clean listings partitioned by city with a header (never overwriting) and return them."""
    from hostlens.sources.csv import partitioned_scan, partitioned_sink

    out = run_folder(spark, "clean_listings")
    clean = L.clean_listings(table(spark, data_dir, "raw_listings"), table(spark, data_dir, "cities"))
    partitioned_sink(clean, out, ["city"], mode="errorifexists")
    return partitioned_scan(spark, out, S.CLEAN_LISTINGS_SCHEMA).select(*S.CLEAN_LISTING_COLUMNS)


def listing_snapshot_upsert_job(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Merge every export not yet applied into the listings table kept in the folder ``store`` and return it.

    Without a folder, a new table is made.
    """
    from hostlens.sources.versioned import VersionedTable

    raw, cities = table(spark, data_dir, "raw_listings"), table(spark, data_dir, "cities")
    kept = VersionedTable(spark, store or run_folder(spark, "current_listings"))
    kept.merge_exports(L.clean_snapshots(raw, cities), L.upsert_listings, files=raw)
    return kept.current().select(*S.CLEAN_LISTING_COLUMNS, "snapshot_date")


def final_listings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the review-grain table as headed CSV and return the published rows."""
    from hostlens.sources.csv import csv_scan, csv_sink
    from pyspark.sql import types as T

    out = run_folder(spark, "final_listings")
    csv_sink(final_listings_frame(spark, data_dir), out)
    schema = T.StructType([T.StructField("review_id", T.LongType()), T.StructField("sentiment_score", T.DoubleType())]
                          + S.CLEAN_LISTINGS_SCHEMA.fields)
    return csv_scan(spark, out, schema)


def final_listings_by_listing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return by_listing_frame(spark, data_dir)


def market_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return market_summary(by_listing_frame(spark, data_dir))


def room_type_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return room_type_summary(by_listing_frame(spark, data_dir))


def host_portfolio_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return host_portfolio(_current(spark, data_dir), _polarity(spark, data_dir))


def top_listings_by_sentiment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_listings_by_sentiment(by_listing_frame(spark, data_dir))


def orphan_reviews_job(spark: SparkSession, data_dir: str) -> DataFrame:
    heavy = heavy_keys(table(spark, data_dir, "raw_reviews"), "listing_id")
    return orphan_reviews(R.clean_reviews_frame(spark, data_dir), table(spark, data_dir, "raw_listings"), heavy)


def unreviewed_listings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return unreviewed_listings(_current(spark, data_dir), _polarity(spark, data_dir))


def price_quantiles_by_city_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return price_quantiles_by_city(_current(spark, data_dir))
