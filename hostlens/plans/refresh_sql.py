"""Checking SQL (DuckDB dialect) stating what the log of monthly refreshes returns."""

from hostlens.plans.listings_sql import CLEAN_SNAPSHOTS_SQL
from hostlens.plans.reviews_sql import VALIDATED_REVIEWS_SQL

_MONTH = "CAST(date_trunc('month', CAST(split_part(source_file, '/', 2) AS DATE)) AS DATE)"

MONTHLY_REFRESH_SQL = f"""
WITH months AS (
  SELECT DISTINCT {_MONTH} AS month FROM (SELECT source_file FROM raw_listings UNION ALL SELECT source_file FROM raw_reviews)
), seen AS (
  SELECT DISTINCT 'l' AS kind, id, {_MONTH} AS month FROM ({CLEAN_SNAPSHOTS_SQL}) c
  UNION ALL SELECT DISTINCT 'r', id, {_MONTH} FROM ({VALIDATED_REVIEWS_SQL}) v WHERE reason IS NULL
), firsts AS (SELECT kind, month, month = min(month) OVER (PARTITION BY kind, id) AS first FROM seen)
SELECT m.month, count(*) FILTER (kind = 'l' AND first) AS new_listings, count(*) FILTER (kind = 'l' AND NOT first) AS updated_listings,
       count(*) FILTER (kind = 'r' AND first) AS new_reviews, count(*) FILTER (kind = 'r' AND NOT first) AS repeated_reviews
FROM months m LEFT JOIN firsts f ON f.month = m.month GROUP BY m.month
"""
