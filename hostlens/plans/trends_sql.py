"""Checking SQL (DuckDB dialect) stating what the jobs on changes over time return."""

from hostlens.plans.listings_sql import CLEAN_SNAPSHOTS_SQL
from hostlens.plans.reviews_sql import CLEAN_REVIEWS_SQL, REVIEW_POLARITY_SQL, VALIDATED_REVIEWS_SQL

REVIEW_QUARANTINE_TREND_SQL = f"""
WITH v AS (
  SELECT city, reason, CAST(date_trunc('month', CAST(split_part(source_file, '/', 2) AS DATE)) AS DATE) AS month
  FROM ({VALIDATED_REVIEWS_SQL}) x
), months AS (SELECT city, month, count(*) AS n FROM v GROUP BY ALL),
reasons AS (SELECT unnest(['missing_listing', 'missing_id', 'bad_date', 'missing_reviewer', 'missing_comments']) AS reason)
SELECT m.city, m.month, r.reason, count(v.reason) AS rejected, m.n AS "rows", count(v.reason) / m.n AS rejected_share
FROM months m CROSS JOIN reasons r LEFT JOIN v ON v.city = m.city AND v.month = m.month AND v.reason = r.reason
GROUP BY m.city, m.month, r.reason, m.n
"""

HOST_SUPERHOST_DRIFT_SQL = """
WITH exports AS (
  SELECT host_id, host_is_superhost AS f, source_file FROM listing_history
  UNION ALL SELECT host_id, host_is_superhost, source_file FROM raw_listings
), flags AS (
  SELECT host_id, CAST(split_part(source_file, '/', 2) AS DATE) AS day, CAST(max(CAST(f = 't' AS INTEGER)) AS INTEGER) AS superhost
  FROM exports WHERE f IN ('t', 'f') AND host_id IS NOT NULL GROUP BY ALL
)
SELECT host_id, from_date, day AS to_date, superhost FROM (
  SELECT *, lag(day) OVER w AS from_date, lag(superhost) OVER w AS before FROM flags WINDOW w AS (PARTITION BY host_id ORDER BY day)
) WHERE superhost <> before
"""

LISTING_PANEL_SQL = f"""
WITH snaps AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id, snapshot_date ORDER BY source_file DESC) AS rn
                 FROM ({CLEAN_SNAPSHOTS_SQL}) c WHERE snapshot_date IS NOT NULL) WHERE rn = 1
), scored AS (
  SELECT c.listing_id, c.date AS day, p.sentiment_score AS score
  FROM ({CLEAN_REVIEWS_SQL}) c JOIN ({REVIEW_POLARITY_SQL}) p ON p.review_id = c.id
)
SELECT s.id, s.snapshot_date, s.host_id, s.host_is_superhost, s.price, count(r.day) AS reviews, avg(r.score) AS avg_sentiment,
       count(r.day) FILTER (r.day > s.snapshot_date - 365) AS recent_reviews,
       avg(r.score) FILTER (r.day > s.snapshot_date - 365) AS recent_sentiment
FROM snaps s LEFT JOIN scored r ON r.listing_id = s.id AND r.day <= s.snapshot_date GROUP BY ALL
"""

LISTING_TURNOVER_SQL = """
WITH present AS (
  SELECT DISTINCT c.city, CAST(split_part(e.source_file, '/', 2) AS DATE) AS day, e.id
  FROM (SELECT id, source_file FROM listing_history UNION ALL SELECT id, source_file FROM raw_listings) e
  JOIN cities c ON c.region = split_part(e.source_file, '/', 1)
), days AS (
  SELECT city, day, lag(day) OVER (PARTITION BY city ORDER BY day) AS before FROM (SELECT DISTINCT city, day FROM present)
), compared AS (
  SELECT d.city, d.day, p.id,
         EXISTS (SELECT 1 FROM present q WHERE q.city = p.city AND q.id = p.id AND q.day = d.before) AS just_before,
         EXISTS (SELECT 1 FROM present q WHERE q.city = p.city AND q.id = p.id AND q.day < d.day) AS ever_before
  FROM days d JOIN present p ON p.city = d.city AND p.day = d.day
), gone AS (
  SELECT d.city, d.day, count(*) AS n FROM days d JOIN present q ON q.city = d.city AND q.day = d.before
  WHERE NOT EXISTS (SELECT 1 FROM present p WHERE p.city = d.city AND p.day = d.day AND p.id = q.id) GROUP BY ALL
)
SELECT c.city, c.day AS export_date, count(*) AS listings, count(*) FILTER (NOT ever_before) AS new_listings,
       count(*) FILTER (ever_before AND NOT just_before) AS returned_listings, coalesce(any_value(g.n), 0) AS gone_listings
FROM compared c LEFT JOIN gone g ON g.city = c.city AND g.day = c.day GROUP BY c.city, c.day
"""
