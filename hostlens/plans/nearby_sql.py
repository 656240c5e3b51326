"""Checking SQL (DuckDB dialect) stating what the comparison of nearby prices returns."""

from hostlens.plans.listings_sql import LISTING_SNAPSHOT_UPSERT_SQL

NEARBY_PRICE_COMPARISON_SQL = f"""
WITH l AS MATERIALIZED (
  SELECT id, city, price, room_type, radians(latitude) AS lat, radians(longitude) AS lon
  FROM ({LISTING_SNAPSHOT_UPSERT_SQL}) c WHERE price > 0
), stats AS (
  SELECT a.id, count(*) AS n, median(CAST(b.price AS DOUBLE)) AS mid
  FROM l a JOIN l b ON a.room_type = b.room_type AND a.id <> b.id
   AND 2 * 6371 * asin(sqrt(least(1, sin((b.lat - a.lat) / 2) ** 2 + cos(a.lat) * cos(b.lat) * sin((b.lon - a.lon) / 2) ** 2))) <= 2
  GROUP BY a.id
)
SELECT l.id, l.city, l.price, coalesce(n, 0) AS comparables, mid AS median_price, CAST(l.price AS DOUBLE) / mid AS price_ratio
FROM l LEFT JOIN stats USING (id)
"""
