"""Stored listings, reviews and the table published from them, kept current month by month.

Each refresh adds one version to the store: the clean rows of the exports that
arrived, the published table, and a line of the log per month with the files it
came from. All of it becomes visible at once, so a stopped run leaves the former
state and can be repeated. Earlier rows are never rewritten; readers keep the
latest row per id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hostlens import schemas as S
from hostlens.operators.sentiment import add_sentiment
from hostlens.plans import listings as L
from hostlens.plans import reviews as R
from hostlens.plans.publish import final_listings_by_listing
from hostlens.sources.tables import run_folder, table
from hostlens.sources.versioned import VersionedTable

COUNTS = ["new_listings", "updated_listings", "new_reviews", "repeated_reviews"]


def _month() -> Column:
    return F.trunc(L.snapshot_date(), "month").alias("month")


def _counts(rows: DataFrame, earlier: DataFrame | None, new: str, repeated: str) -> DataFrame:
    """Per month of ``rows``: distinct ids that neither an earlier month nor ``earlier`` has, and the others."""
    known = (rows.limit(0) if earlier is None else earlier).select("id").distinct().withColumn("known", F.lit(True))
    ids = rows.select("id", _month()).distinct().join(known, "id", "left")
    first = F.col("known").isNull() & (F.col("month") == F.min("month").over(Window.partitionBy("id")))
    return ids.select("month", first.alias("first")).groupBy("month").agg(
        F.count_if("first").alias(new), F.count_if(~F.col("first")).alias(repeated))


class RentalStore:
    """The tables kept in the folder ``path``, which is made by the first refresh."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path
        self._versions = VersionedTable(spark, path)

    def listings(self) -> DataFrame:
        """Current listings: one row per id, from its latest snapshot."""
        return L.upsert_listings(None, self._versions.all_of("listings")).select(*S.CLEAN_LISTING_COLUMNS, "snapshot_date")

    def reviews(self) -> DataFrame:
        """Clean reviews, one row per id."""
        return R.as_clean(R.dedupe_reviews(self._versions.all_of("reviews")))

    def published(self) -> DataFrame:
        """Reviewed listings with their mean sentiment and review count."""
        return self._versions._part(self._versions.latest(), "published")

    def log(self) -> DataFrame:
        """Per month: new and updated listings, new and repeated reviews."""
        return self._versions.all_of("log").groupBy("month").agg(*(F.sum(c).alias(c) for c in COUNTS))

    def refresh(self, listings: DataFrame, reviews: DataFrame, cities: DataFrame, lexicon: DataFrame) -> int:
        """Apply the raw exports that were not applied before; returns how many months they are of.

        An export is a ``source_file``, dated by its second path segment. Exports without
        a date there are left out.
        """
        log, old_listings, old_reviews = (self._versions.all_of(part) for part in ("log", "listings", "reviews"))
        if log is not None:
            applied = log.select(F.explode("files").alias("source_file")).distinct()
            listings, reviews = (raw.join(applied, "source_file", "left_anti") for raw in (listings, reviews))
        listings, reviews = (raw.where(L.snapshot_date().isNotNull()) for raw in (listings, reviews))
        files = listings.select("source_file").union(reviews.select("source_file")).groupBy(_month()).agg(
            F.collect_set("source_file").alias("files"))
        if files.isEmpty():
            return 0
        attempt = self._versions.begin((self._versions.latest() or 0) + 1)
        clean, valid = L.clean_snapshots(listings, cities), R.qualifying_reviews(reviews, cities)
        new_listings = attempt.write("listings", clean)
        new_reviews = attempt.write("reviews", add_sentiment(R.dedupe_reviews(valid), "id", "comments", lexicon))
        months = attempt.write("log", files.join(_counts(new_listings, old_listings, *COUNTS[:2]), "month", "left").join(
            _counts(valid, old_reviews, *COUNTS[2:]), "month", "left").fillna(0, COUNTS))
        all_listings, all_reviews = (new if old is None else old.unionByName(new) for old, new in (
            (old_listings, new_listings), (old_reviews, new_reviews)))
        scores = R.dedupe_reviews(all_reviews.select("id", "listing_id", "sentiment_score", "scraped_at", "source_file"))
        attempt.write("published", final_listings_by_listing(scores, L.upsert_listings(None, all_listings)))
        attempt.commit()
        return months.count()


def monthly_refresh_job(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Bring the tables stored in the folder ``store`` (by default a new one) up to date, and return the log of all months.

    Earlier months are caught up on together; the latest one is merged into what they left.
    """
    listings, reviews, cities, lexicon = (
        table(spark, data_dir, name) for name in ("raw_listings", "raw_reviews", "cities", "sentiment_lexicon"))
    kept = RentalStore(spark, store or run_folder(spark, "rentals"))
    latest = listings.select(_month()).union(reviews.select(_month())).agg(F.max("month")).first()[0]
    if latest is not None:
        before = _month() < F.lit(latest)
        kept.refresh(listings.where(before), reviews.where(before), cities, lexicon)
    kept.refresh(listings, reviews, cities, lexicon)
    return kept.log()
