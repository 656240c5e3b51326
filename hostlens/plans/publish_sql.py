"""Checking SQL (DuckDB dialect) stating what the published tables and reports return."""

from hostlens.plans.listings_sql import CLEAN_COLUMNS, LISTING_SNAPSHOT_UPSERT_SQL
from hostlens.plans.reviews_sql import CLEAN_REVIEWS_SQL, REVIEW_POLARITY_SQL

_LCOLS = ", ".join(f"l.{c}" for c in CLEAN_COLUMNS)

FINAL_LISTINGS_SQL = f"""
SELECT p.review_id, p.sentiment_score, {_LCOLS}
FROM ({REVIEW_POLARITY_SQL}) p JOIN ({LISTING_SNAPSHOT_UPSERT_SQL}) l ON l.id = p.listing_id
"""

FINAL_LISTINGS_BY_LISTING_SQL = f"""
SELECT {_LCOLS}, s.sentiment_score, s.review_count
FROM ({LISTING_SNAPSHOT_UPSERT_SQL}) l
JOIN (SELECT listing_id, avg(sentiment_score) AS sentiment_score, count(*) AS review_count
      FROM ({REVIEW_POLARITY_SQL}) p GROUP BY listing_id) s ON s.listing_id = l.id
"""

MARKET_SUMMARY_SQL = f"""
SELECT city, host_is_superhost, count(*) AS listings, CAST(sum(review_count) AS BIGINT) AS reviews,
       avg(CAST(price AS DOUBLE)) AS avg_price, avg(sentiment_score) AS avg_sentiment
FROM ({FINAL_LISTINGS_BY_LISTING_SQL}) b GROUP BY city, host_is_superhost
"""

ROOM_TYPE_SUMMARY_SQL = f"""
SELECT city, room_type, count(*) AS listings, CAST(sum(review_count) AS BIGINT) AS reviews,
       avg(CAST(price AS DOUBLE)) AS avg_price, avg(sentiment_score) AS avg_sentiment,
       avg(CAST(host_is_superhost AS DOUBLE)) AS superhost_share
FROM ({FINAL_LISTINGS_BY_LISTING_SQL}) b GROUP BY city, room_type
"""

HOST_PORTFOLIO_SQL = f"""
WITH per_listing AS (
  SELECT listing_id, sum(sentiment_score) AS score_sum, count(*) AS n FROM ({REVIEW_POLARITY_SQL}) p GROUP BY listing_id
)
SELECT l.host_id, count(*) AS listings, count(DISTINCT l.city) AS cities, max(l.host_is_superhost) AS superhost,
       CAST(coalesce(sum(n), 0) AS BIGINT) AS reviews, sum(score_sum) / sum(n) AS avg_sentiment
FROM ({LISTING_SNAPSHOT_UPSERT_SQL}) l LEFT JOIN per_listing s ON s.listing_id = l.id
GROUP BY l.host_id
"""

TOP_LISTINGS_BY_SENTIMENT_SQL = f"""
SELECT city, rank, id, name, sentiment_score, review_count FROM (
  SELECT city, id, name, sentiment_score, review_count,
         CAST(row_number() OVER (PARTITION BY city ORDER BY round(sentiment_score, 9) DESC, review_count DESC, id) AS INTEGER) AS rank
  FROM ({FINAL_LISTINGS_BY_LISTING_SQL}) b WHERE review_count >= 5
) WHERE rank <= 10
"""

ORPHAN_REVIEWS_SQL = f"""
SELECT id, listing_id, city FROM ({CLEAN_REVIEWS_SQL}) c
WHERE NOT EXISTS (SELECT 1 FROM raw_listings r WHERE r.id = c.listing_id)
"""

UNREVIEWED_LISTINGS_SQL = f"""
SELECT id, host_id, city, number_of_reviews FROM ({LISTING_SNAPSHOT_UPSERT_SQL}) l
WHERE NOT EXISTS (SELECT 1 FROM ({REVIEW_POLARITY_SQL}) p WHERE p.listing_id = l.id)
"""
