"""Checking SQL (DuckDB dialect) stating what the review jobs return."""

_STRICT_DATE = ("CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(date AS DATE) END")

# Raw review rows with their parsed date, city and rejection reason (NULL when valid).
VALIDATED_REVIEWS_SQL = f"""
SELECT r.*, {_STRICT_DATE} AS review_date, c.city,
  CASE WHEN r.listing_id IS NULL THEN 'missing_listing'
       WHEN r.id IS NULL THEN 'missing_id'
       WHEN {_STRICT_DATE} IS NULL THEN 'bad_date'
       WHEN r.reviewer_id IS NULL OR r.reviewer_name IS NULL THEN 'missing_reviewer'
       WHEN r.comments IS NULL THEN 'missing_comments' END AS reason
FROM raw_reviews r LEFT JOIN cities c ON c.region = split_part(r.source_file, '/', 1)
"""

CLEAN_REVIEWS_SQL = f"""
SELECT id, listing_id, review_date AS date, reviewer_id, reviewer_name, comments, city FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY scraped_at DESC, source_file DESC) AS rn
  FROM ({VALIDATED_REVIEWS_SQL}) v WHERE reason IS NULL
) WHERE rn = 1
"""

# Per clean review: the scores of its polarity tokens, one row per scoring token.
_TOKEN_SCORES_SQL = f"""
WITH toks AS (
  SELECT id, regexp_extract_all(replace(lower(comments), 'n''t', ' not'), '\\p{{L}}+') AS t FROM ({CLEAN_REVIEWS_SQL}) c
), pos AS (
  SELECT id, t, generate_subscripts(t, 1) AS i FROM toks
), hits AS (
  SELECT pos.id, p.value AS p, im.value AS m_raw, n1.word IS NOT NULL AS neg1, n2.word IS NOT NULL AS neg2
  FROM pos
  JOIN sentiment_lexicon p ON p.word = pos.t[pos.i] AND p.kind = 'polarity' AND p.value IS NOT NULL
  LEFT JOIN sentiment_lexicon im ON pos.i > 1 AND im.word = pos.t[pos.i - 1] AND im.kind = 'intensifier' AND im.value IS NOT NULL
  LEFT JOIN sentiment_lexicon n1 ON pos.i > 1 AND n1.word = pos.t[pos.i - 1] AND n1.kind = 'negator'
  LEFT JOIN sentiment_lexicon n2 ON pos.i > 2 AND n2.word = pos.t[pos.i - 2] AND n2.kind = 'negator'
)
SELECT id,
  CASE WHEN neg1 OR (m_raw IS NOT NULL AND neg2)
       THEN -0.5 * greatest(least(p / coalesce(m_raw, 1.0), 1.0), -1.0)
       ELSE greatest(least(p * coalesce(m_raw, 1.0), 1.0), -1.0) END AS s
FROM hits
"""

SCORED_REVIEWS_SQL = f"""
WITH s AS (SELECT id, avg(s) AS mean_s FROM ({_TOKEN_SCORES_SQL}) x GROUP BY id)
SELECT c.*, coalesce(s.mean_s, 0.0) AS sentiment_score, s.id IS NULL AS unscored
FROM ({CLEAN_REVIEWS_SQL}) c LEFT JOIN s ON s.id = c.id
"""

REVIEW_POLARITY_SQL = f"SELECT id AS review_id, listing_id, sentiment_score FROM ({SCORED_REVIEWS_SQL}) x"

LISTING_SENTIMENT_SQL = f"""
SELECT listing_id, avg(sentiment_score) AS avg_sentiment, count(*) AS reviews
FROM ({REVIEW_POLARITY_SQL}) p GROUP BY listing_id
"""

REVIEWS_QUARANTINE_SQL = f"SELECT id, listing_id, source_file, scraped_at, reason FROM ({VALIDATED_REVIEWS_SQL}) v WHERE reason IS NOT NULL"

REVIEWER_ACTIVITY_SQL = f"""
SELECT reviewer_id, count(*) AS reviews, count(DISTINCT listing_id) AS listings, count(DISTINCT city) AS cities,
       min(date) AS first_date, max(date) AS last_date
FROM ({CLEAN_REVIEWS_SQL}) c GROUP BY reviewer_id
"""

SENTIMENT_COVERAGE_SQL = f"""
SELECT city, count(*) AS reviews, CAST(sum(CAST(unscored AS INTEGER)) AS BIGINT) AS unscored,
       sum(CAST(unscored AS INTEGER)) / count(*) AS unscored_share
FROM ({SCORED_REVIEWS_SQL}) s GROUP BY city
"""

_UTC_DATE = "(DATE '1970-01-01' + CAST(floor(epoch_us(scraped_at) / 86400000000) AS INTEGER))"

REVIEW_EXPORT_LAG_SQL = f"""
WITH first AS (
  SELECT id, min({_UTC_DATE}) AS first_day FROM ({VALIDATED_REVIEWS_SQL}) v WHERE reason IS NULL GROUP BY id
)
SELECT c.city, count(*) AS reviews, CAST(sum(CAST(first_day - c.date > 30 AS INTEGER)) AS BIGINT) AS late_reviews,
       CAST(max(first_day - c.date) AS INTEGER) AS max_lag_days
FROM ({CLEAN_REVIEWS_SQL}) c JOIN first f ON f.id = c.id GROUP BY c.city
"""

REVIEW_VOLUME_BY_MONTH_SQL = f"""
SELECT city, CAST(date_trunc('month', date) AS DATE) AS month, count(*) AS reviews, avg(sentiment_score) AS avg_sentiment
FROM ({SCORED_REVIEWS_SQL}) s GROUP BY 1, 2
"""

DUPLICATE_EXPORT_REPORT_SQL = """
WITH ids AS (
  SELECT DISTINCT id, source_file, split_part(source_file, '/', 1) AS region, split_part(source_file, '/', 2) AS d
  FROM raw_reviews WHERE id IS NOT NULL
), seen AS (
  SELECT a.source_file, count(DISTINCT a.id) AS seen_before FROM ids a
  WHERE EXISTS (SELECT 1 FROM ids b WHERE b.region = a.region AND b.id = a.id AND b.d < a.d)
  GROUP BY a.source_file
)
SELECT f.source_file, f.rows, f.distinct_reviews, CAST(coalesce(seen.seen_before, 0) AS BIGINT) AS seen_before
FROM (SELECT source_file, count(*) AS rows, count(DISTINCT id) AS distinct_reviews FROM raw_reviews GROUP BY source_file) f
LEFT JOIN seen ON seen.source_file = f.source_file
"""

RAW_REVIEWS_SQL = "SELECT * FROM raw_reviews"

TYPED_REVIEWS_SQL = f"""
SELECT listing_id, id, {_STRICT_DATE} AS date, reviewer_id, reviewer_name, comments FROM raw_reviews
"""

POLARITY_EXPORT_SQL = f"SELECT listing_id, sentiment_score FROM ({REVIEW_POLARITY_SQL}) p"

REVIEW_STREAM_CITY_COUNTS_SQL = f"""
WITH first AS (
  SELECT id, min(scraped_at) AS first_scraped FROM ({VALIDATED_REVIEWS_SQL}) v WHERE reason IS NULL GROUP BY id
)
SELECT c.city, (DATE '1970-01-01' + CAST(floor(epoch_us(f.first_scraped) / 86400000000) AS INTEGER)) AS scrape_date,
       count(*) AS new_reviews
FROM ({CLEAN_REVIEWS_SQL}) c JOIN first f ON f.id = c.id GROUP BY 1, 2
"""
