"""Checking SQL (DuckDB dialect) stating what the jobs on bookings and top-rated hosts return."""

from hostlens.plans.listings_sql import LISTING_SNAPSHOT_UPSERT_SQL
from hostlens.plans.reviews_sql import CLEAN_REVIEWS_SQL

OCCUPANCY_ESTIMATE_SQL = f"""
WITH counted AS (
  SELECT l.id, l.host_id, l.city, l.price, l.minimum_nights, count(r.id) AS reviews
  FROM ({LISTING_SNAPSHOT_UPSERT_SQL}) l LEFT JOIN ({CLEAN_REVIEWS_SQL}) r
    ON r.listing_id = l.id AND r.date BETWEEN l.snapshot_date - 364 AND l.snapshot_date
  GROUP BY ALL
), booked AS (SELECT *, least(reviews / 0.5 * greatest(3, minimum_nights), 0.7 * 365) AS nights FROM counted)
SELECT id, host_id, city, reviews, CAST(nights AS DOUBLE) AS nights,
       CASE WHEN price <> 0 THEN CAST(nights AS DOUBLE) * CAST(price AS DOUBLE) END AS income FROM booked
"""

SUPERHOST_REVIEW_WORDS_SQL = f"""
WITH labelled AS (
  SELECT r.id, l.host_is_superhost = 1 AS top, r.comments
  FROM ({CLEAN_REVIEWS_SQL}) r JOIN ({LISTING_SNAPSHOT_UPSERT_SQL}) l ON l.id = r.listing_id
), totals AS (SELECT count(*) FILTER (top) AS t, count(*) FILTER (NOT top) AS o FROM labelled),
words AS (
  SELECT word, count(*) FILTER (top) AS n, count(*) FILTER (NOT top) AS m FROM (
    SELECT DISTINCT id, top, unnest(regexp_extract_all(replace(lower(comments), 'n''t', ' not'), '\\p{{L}}+')) AS word FROM labelled
  ) GROUP BY word
)
SELECT word, n AS top_reviews, m AS other_reviews,
       ln((n + 0.5) / (t - n + 0.5)) - ln((m + 0.5) / (o - m + 0.5)) AS log_odds FROM words, totals
"""
