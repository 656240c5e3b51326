"""How exports and hosts change over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hostlens.operators.relational import latest_per_key
from hostlens.plans.listings import clean_snapshots, snapshot_date, with_city
from hostlens.plans.reviews import REJECT_REASONS, scored_reviews, validated_reviews
from hostlens.sources.tables import table


def review_quarantine_trend(raw: DataFrame, cities: DataFrame) -> DataFrame:
    """Per city, export month and reason: rejected review rows and their share of all rows.

    Every reason has a row for each month with exports, also when it rejected nothing.
    """
    rejected = F.array(*[F.struct(F.lit(reason).alias("reason"), F.count_if(F.col("reason") == reason).alias("rejected"))
                         for reason in REJECT_REASONS])
    months = validated_reviews(raw, cities).groupBy("city", F.trunc(snapshot_date(), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("rows"), rejected.alias("reasons"))
    return months.select("city", "month", "rows", F.inline("reasons")).select(
        "city", "month", "reason", "rejected", "rows", (F.col("rejected") / F.col("rows")).alias("rejected_share"))


def host_superhost_drift(*exports: DataFrame) -> DataFrame:
    """Each change of a host's top-rated flag between export dates.

    A host is top-rated on a date if any of its listings says so then; dates on
    which none states the flag are skipped, so a missing flag is no change.
    """
    flag = F.when(F.col("host_is_superhost") == "t", 1).when(F.col("host_is_superhost") == "f", 0)
    stated = [e.select("host_id", snapshot_date().alias("to_date"), flag.alias("superhost")) for e in exports]
    rows = stated[0]
    for more in stated[1:]:
        rows = rows.unionByName(more)
    by_date = Window.partitionBy("host_id").orderBy("to_date")
    return (
        rows.where("host_id IS NOT NULL AND to_date IS NOT NULL AND superhost IS NOT NULL")
        .groupBy("host_id", "to_date").agg(F.max("superhost").alias("superhost"))
        .withColumns({"from_date": F.lag("to_date").over(by_date), "before": F.lag("superhost").over(by_date)})
        .where("superhost <> before").select("host_id", "from_date", "to_date", "superhost")
    )


def listing_panel(snapshots: DataFrame, reviews: DataFrame, recent_days: int = 365) -> DataFrame:
    """Each listing snapshot with what its reviews said up to that day, free of hindsight.

    ``snapshots`` are clean listing rows with snapshot_date and source_file, ``reviews``
    have listing_id, date and sentiment_score. Reviews are first summed per listing and
    day, then running sums over a listing's days reach its snapshots; no snapshot is
    joined with single reviews, and a listing has at most one row per day.
    """
    kept = latest_per_key(snapshots.where("snapshot_date IS NOT NULL"), ["id", "snapshot_date"], [F.col("source_file").desc()])
    days = reviews.groupBy(F.col("listing_id").alias("id"), F.col("date").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("sentiment_score").alias("total"))
    rows = kept.select("id", F.col("snapshot_date").alias("day"), "host_id", "host_is_superhost", "price",
                       F.lit(True).alias("is_snapshot")).unionByName(days, allowMissingColumns=True)
    by_day = Window.partitionBy("id").orderBy(F.unix_date("day"))
    so_far = by_day.rangeBetween(Window.unboundedPreceding, 0)
    recent = by_day.rangeBetween(1 - recent_days, 0)
    return rows.select(
        "id", F.col("day").alias("snapshot_date"), "host_id", "host_is_superhost", "price", "is_snapshot",
        F.coalesce(F.sum("n").over(so_far), F.lit(0)).alias("reviews"),
        (F.sum("total").over(so_far) / F.sum("n").over(so_far)).alias("avg_sentiment"),
        F.coalesce(F.sum("n").over(recent), F.lit(0)).alias("recent_reviews"),
        (F.sum("total").over(recent) / F.sum("n").over(recent)).alias("recent_sentiment"),
    ).where("is_snapshot").drop("is_snapshot")


def listing_turnover(cities: DataFrame, *exports: DataFrame) -> DataFrame:
    """Per city and export date: listings present, new, back after a gap, and gone since the export before.

    A listing's own previous export, beside the city's, tells which of these it is; so
    exports are never compared pair by pair.
    """
    rows = exports[0].select("id", "source_file")
    for more in exports[1:]:
        rows = rows.unionByName(more.select("id", "source_file"))
    present = with_city(rows, cities).select("city", snapshot_date().alias("export_date"), "id").where(
        "city IS NOT NULL AND export_date IS NOT NULL AND id IS NOT NULL").distinct()
    in_order = Window.partitionBy("city").orderBy("export_date")
    # One row per export of a city.
    dates = present.select("city", "export_date").distinct().select(
        "city", "export_date", F.lag("export_date").over(in_order).alias("date_before"),
        F.lead("export_date").over(in_order).alias("date_after"))
    own = Window.partitionBy("city", "id").orderBy("export_date")
    seen = present.withColumns({"own_before": F.lag("export_date").over(own), "own_after": F.lead("export_date").over(own)}).join(
        dates, ["city", "export_date"])
    counts = seen.groupBy("city", "export_date", "date_after").agg(
        F.count(F.lit(1)).alias("listings"), F.count_if(F.col("own_before").isNull()).alias("new_listings"),
        F.count_if(F.col("own_before") < F.col("date_before")).alias("returned_listings"),
        F.count_if(F.col("own_after").isNull() | (F.col("own_after") > F.col("date_after"))).alias("leaving"))
    return counts.select("city", "export_date", "listings", "new_listings", "returned_listings",
                         F.coalesce(F.lag("leaving").over(in_order), F.lit(0)).alias("gone_listings"))


def review_quarantine_trend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Is an export source degrading? Rejected review rows per city, month and reason."""
    return review_quarantine_trend(table(spark, data_dir, "raw_reviews"), table(spark, data_dir, "cities"))


def host_superhost_drift_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which hosts gained or lost the top-rated flag, and between which exports?"""
    return host_superhost_drift(table(spark, data_dir, "listing_history"), table(spark, data_dir, "raw_listings"))


def listing_panel_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What was known about each listing, and about its reviews, on the day of every snapshot?"""
    listings, reviews, cities, lexicon = (
        table(spark, data_dir, name) for name in ("raw_listings", "raw_reviews", "cities", "sentiment_lexicon"))
    return listing_panel(clean_snapshots(listings, cities), scored_reviews(reviews, cities, lexicon))


def listing_turnover_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How does each city's supply of listings change from export to export?"""
    return listing_turnover(*(table(spark, data_dir, name) for name in ("cities", "listing_history", "raw_listings")))
