"""Review exports ingested as a stream and upserted by review id.

Exports arrive as files in a folder. A file stream reads them, each micro-batch
is validated like the batch cleaning job, and ``foreachBatch`` adds its rows to a
store as a version of their own; earlier rows are not rewritten. Readers keep, for
every review id, the row with the latest ``scraped_at`` (then the greatest
``source_file``), whatever the arrival order, and its earliest valid ``scraped_at``
as ``first_scraped``. Now and then a version also holds all rows merged, so that
readers need only what came after it.

Version ``batch_id + 1`` is always derived from the versions below it, so a
micro-batch replayed after a restart writes the same rows again; the stream's
checkpoint records which files were consumed. Late rows are applied like any
other: nothing is dropped by a watermark.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hostlens import schemas as S
from hostlens.functions.parsing import utc_date
from hostlens.operators.sentiment import add_sentiment
from hostlens.plans.reviews import qualifying_reviews
from hostlens.sources.versioned import VersionedTable

STORE_COLUMNS = ["id", "listing_id", "review_date", "reviewer_id", "reviewer_name", "comments", "city",
                 "scraped_at", "source_file", "first_scraped"]


def latest_reviews(rows: DataFrame) -> DataFrame:
    """One row per review id, the latest, with the earliest ``first_scraped`` of all its rows."""
    by_id = Window.partitionBy("id")
    ranked = rows.withColumns({
        "first_scraped": F.min("first_scraped").over(by_id),
        "__r": F.row_number().over(by_id.orderBy(F.col("scraped_at").desc(), F.col("source_file").desc())),
    })
    return ranked.where("__r = 1").drop("__r")


class ReviewStore:
    """Streamed reviews in the folder ``path``; every ``merge_every``-th version holds all rows merged."""

    def __init__(self, spark: SparkSession, path: str, merge_every: int = 20) -> None:
        self.versions, self.merge_every = VersionedTable(spark, path), merge_every

    def _rows(self, below: int | None = None) -> DataFrame | None:
        """Rows whose latest per id are the reviews: the last merged ones and all batches since."""
        latest = self.versions.latest(below) or 0
        merged = latest // self.merge_every * self.merge_every
        parts = [self.versions.all_of("merged", merged - 1, merged + 1) if merged else None,
                 self.versions.all_of("batch", merged, below)]
        parts = [part for part in parts if part is not None]
        return parts[0].unionByName(parts[-1]) if len(parts) == 2 else parts[0] if parts else None

    def reviews(self) -> DataFrame:
        """The current reviews, one row per id."""
        return latest_reviews(self._rows())

    def listing_sentiment(self) -> DataFrame:
        """Mean sentiment and review count per listing, added up from what each batch changed."""
        return self.versions.all_of("listings").groupBy("listing_id").agg(
            (F.sum("total") / F.sum("n")).alias("avg_sentiment"), F.sum("n").alias("reviews")).where("reviews > 0")

    def add(self, version: int, valid: DataFrame, lexicon: DataFrame | None = None) -> None:
        """Add validated rows as ``version``; with a ``lexicon``, score them and note what changes per listing."""
        earlier, attempt = self._rows(below=version), self.versions.begin(version)
        rows = valid.withColumn("first_scraped", F.col("scraped_at")).select(*STORE_COLUMNS)
        # Readers pick the latest row per id anyway; only scores need one row per id now.
        added = attempt.write("batch", rows if lexicon is None else add_sentiment(latest_reviews(rows), "id", "comments", lexicon))
        if lexicon is not None:
            attempt.write("listings", _listing_changes(earlier, added))
        if version % self.merge_every == 0:
            attempt.write("merged", latest_reviews(added if earlier is None else earlier.unionByName(added)))
        attempt.commit()


def _listing_changes(earlier: DataFrame | None, added: DataFrame) -> DataFrame:
    """Per listing, how much ``added`` changes the sum (total) and number (n) of its scores."""
    columns = ["id", "listing_id", "sentiment_score", "scraped_at", "source_file", "first_scraped"]
    added = added.select(*columns)
    before = added.limit(0) if earlier is None else earlier.select(*columns).join(added.select("id"), "id", "left_semi")
    signed = [latest_reviews(rows).select("listing_id", "sentiment_score", F.lit(sign).alias("n"))
              for rows, sign in ((before, -1), (before.unionByName(added), 1))]
    # A review that arrives again unchanged cancels out exactly.
    changed = signed[0].unionByName(signed[1]).groupBy("listing_id", "sentiment_score").agg(F.sum("n").alias("n")).where("n <> 0")
    return changed.groupBy("listing_id").agg(F.sum(F.col("sentiment_score") * F.col("n")).alias("total"), F.sum("n").alias("n"))


def _review_stream(spark: SparkSession, source_dir: str, files_per_batch: int) -> DataFrame:
    return (spark.readStream.schema(S.RAW_REVIEWS_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
            .parquet(os.path.join(source_dir, "*", "*.parquet")))


def _run(spark, source_dir, work_dir, on_batch, files_per_batch):
    query = (_review_stream(spark, source_dir, files_per_batch).writeStream
             .foreachBatch(on_batch)
             .option("checkpointLocation", os.path.join(work_dir, "checkpoint"))
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def run_review_ingest(spark: SparkSession, source_dir: str, cities: DataFrame, work_dir: str,
                      lexicon: DataFrame | None = None, files_per_batch: int = 1) -> ReviewStore:
    """Consume every export file under ``source_dir`` that ``work_dir`` has not seen; returns the store there.

    Each batch looks up its reviews among all earlier ones. Where an export consists of many files,
    ``files_per_batch`` should be about as many.
    """
    store = ReviewStore(spark, os.path.join(work_dir, "reviews"))
    _run(spark, source_dir, work_dir,
         lambda batch, batch_id: store.add(batch_id + 1, qualifying_reviews(batch, cities), lexicon), files_per_batch)
    return store


def ingest_reviews(spark: SparkSession, source_dir: str, cities: DataFrame, work_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Stream the exports into the clean review table and return it."""
    return run_review_ingest(spark, source_dir, cities, work_dir, files_per_batch=files_per_batch).reviews().select(
        "id", "listing_id", F.col("review_date").alias("date"), "reviewer_id", "reviewer_name", "comments", "city")


def stream_city_counts(spark: SparkSession, source_dir: str, cities: DataFrame, work_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Reviews first seen per city and UTC scrape day, from the streamed review table."""
    return run_review_ingest(spark, source_dir, cities, work_dir, files_per_batch=files_per_batch).reviews().groupBy(
        "city", utc_date("first_scraped").alias("scrape_date")).agg(F.count(F.lit(1)).alias("new_reviews"))


def stream_listing_sentiment(spark: SparkSession, source_dir: str, cities: DataFrame, lexicon: DataFrame,
                             work_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Per-listing mean sentiment and review count, kept current batch by batch."""
    return run_review_ingest(spark, source_dir, cities, work_dir, lexicon, files_per_batch).listing_sentiment()
