"""Checking SQL (DuckDB dialect) stating what the listing jobs return.

Each constant is a complete query over the input tables registered as views
under their own names; the tests compare the Spark jobs with them.
"""

# Whole-number text: sign and integer digits of a plain decimal number, else NULL.
def _int(c: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({c}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN "
        f"TRY_CAST(regexp_extract({c}, '^([+-]?)', 1) || coalesce(nullif(regexp_extract({c}, '^[+-]?([0-9]*)', 1), ''), '0') AS INTEGER) END"
    )


def _double(c: str) -> str:
    return f"CASE WHEN NOT isnan(TRY_CAST({c} AS DOUBLE)) THEN TRY_CAST({c} AS DOUBLE) END"


def _money_raw(c: str) -> str:
    d = f"regexp_replace({c}, '[^0-9.]', '', 'g')"
    return f"CASE WHEN regexp_full_match({d}, '([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST({d} AS DECIMAL(12,2)) END"


def _money(c: str, default: int) -> str:
    return f"coalesce({_money_raw(c)}, CAST({default} AS DECIMAL(12,2)))"


def _percent_raw(c: str) -> str:
    h = f"substring({c}, 1, length({c}) - 1)"
    return f"CASE WHEN regexp_full_match({h}, '[+-]?[0-9]+') THEN TRY_CAST({h} AS INTEGER) / 100.0 END"


_KEYWORDS = ["tv", "kitchen", "internet", "gym", "breakfast", "washer", "extinguisher", "parking", "wheelchair", "smoke"]
_AMENITIES = "CASE WHEN amenities IS NOT NULL THEN " + " + ".join(
    f"CAST(contains(lower(amenities), '{k}') AS INTEGER)" for k in _KEYWORDS) + " END"

_INTS = ["accommodates", "bathrooms", "bedrooms", "beds", "guests_included", "minimum_nights", "maximum_nights",
         "availability_365", "number_of_reviews", "review_scores_accuracy", "review_scores_cleanliness",
         "review_scores_checkin", "review_scores_communication", "review_scores_location", "review_scores_value"]
_FLAGS = ["host_is_superhost", "host_has_profile_pic", "host_identity_verified", "is_location_exact", "requires_license",
          "instant_bookable", "require_guest_profile_picture", "require_guest_phone_verification"]
_MONEY = {"price": 0, "security_deposit": -1, "cleaning_fee": -1, "extra_people": -1}

PARSE_LISTING_NUMBERS_SQL = (
    "SELECT id, source_file, "
    + ", ".join(f"{_int(c)} AS {c}" for c in _INTS)
    + f", {_double('latitude')} AS latitude, {_double('longitude')} AS longitude"
    + f", {_int('review_scores_rating')} / 10.0 AS review_scores_rating FROM raw_listings"
)

PARSE_LISTING_MONEY_SQL = (
    "SELECT id, source_file, " + ", ".join(f"{_money(c, d)} AS {c}" for c, d in _MONEY.items()) + " FROM raw_listings"
)

_ENCODED = {
    "host_response_rate": f"coalesce({_percent_raw('host_response_rate')}, 0.0)",
    "host_verifications": "CASE WHEN host_verifications IS NOT NULL THEN len(string_split(host_verifications, ',')) END",
    "amenities": _AMENITIES,
    "cancellation_policy": "CASE WHEN cancellation_policy = 'strict_14_with_grace_period' THEN 0 "
                           "WHEN cancellation_policy = 'moderate' THEN 1 ELSE 2 END",
}
_ENCODED.update({c: f"CASE WHEN {c} = 't' THEN 1 ELSE 0 END" for c in _FLAGS})

ENCODE_LISTING_ATTRIBUTES_SQL = (
    "SELECT id, source_file, " + ", ".join(f"{e} AS {c}" for c, e in _ENCODED.items()) + " FROM raw_listings"
)

CLEAN_COLUMNS = [
    "id", "name", "host_id", "host_response_rate", "host_is_superhost", "host_verifications", "host_has_profile_pic",
    "host_identity_verified", "city", "latitude", "longitude", "is_location_exact", "room_type", "accommodates",
    "bathrooms", "bedrooms", "beds", "amenities", "price", "security_deposit", "cleaning_fee", "guests_included",
    "extra_people", "minimum_nights", "maximum_nights", "availability_365", "number_of_reviews",
    "review_scores_rating", "review_scores_accuracy", "review_scores_cleanliness", "review_scores_checkin",
    "review_scores_communication", "review_scores_location", "review_scores_value", "requires_license",
    "instant_bookable", "cancellation_policy", "require_guest_profile_picture", "require_guest_phone_verification",
]

_TYPED_EXPR = {"id": "r.id", "name": "r.name", "host_id": "r.host_id", "room_type": "r.room_type", "city": "c.city"}
_TYPED_EXPR.update({c: _int(c) for c in _INTS})
_TYPED_EXPR.update({"latitude": _double("latitude"), "longitude": _double("longitude"),
                    "review_scores_rating": f"{_int('review_scores_rating')} / 10.0"})
_TYPED_EXPR.update({c: _money(c, d) for c, d in _MONEY.items()})
_TYPED_EXPR.update(_ENCODED)

# Every raw row with its 39 clean columns (NULLs kept) and source_file.
TYPED_LISTINGS_SQL = (
    "SELECT " + ", ".join(f"{_TYPED_EXPR[c]} AS {c}" for c in CLEAN_COLUMNS) + ", r.source_file "
    "FROM raw_listings r LEFT JOIN cities c ON c.region = split_part(r.source_file, '/', 1)"
)

_COMPLETE = " AND ".join(f"{c} IS NOT NULL" for c in CLEAN_COLUMNS)

CLEAN_LISTINGS_SQL = f"SELECT {', '.join(CLEAN_COLUMNS)} FROM ({TYPED_LISTINGS_SQL}) t WHERE {_COMPLETE}"

_SNAPSHOT = ("CASE WHEN regexp_full_match(split_part(source_file, '/', 2), '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
             "THEN TRY_CAST(split_part(source_file, '/', 2) AS DATE) END")

CLEAN_SNAPSHOTS_SQL = f"SELECT *, {_SNAPSHOT} AS snapshot_date FROM ({TYPED_LISTINGS_SQL}) t WHERE {_COMPLETE}"

LISTING_SNAPSHOT_UPSERT_SQL = f"""
SELECT {', '.join(CLEAN_COLUMNS)}, snapshot_date FROM (
  SELECT *, {_SNAPSHOT} AS snapshot_date,
         row_number() OVER (PARTITION BY id ORDER BY {_SNAPSHOT} DESC NULLS LAST, source_file DESC) AS rn
  FROM ({TYPED_LISTINGS_SQL}) t WHERE {_COMPLETE}
) WHERE rn = 1
"""

LISTINGS_QUARANTINE_SQL = (
    "SELECT id, source_file, coalesce("
    + ", ".join(f"CASE WHEN {c} IS NULL THEN '{c}' END" for c in CLEAN_COLUMNS)
    + f") AS \"column\" FROM ({TYPED_LISTINGS_SQL}) t WHERE NOT ({_COMPLETE})"
)

_FALLBACK = {c: f"CAST({_money_raw(c)} IS NULL AS BIGINT)" for c in _MONEY}
_FALLBACK["host_response_rate"] = f"CAST({_percent_raw('host_response_rate')} IS NULL AS BIGINT)"

LISTING_PARSE_AUDIT_SQL = (
    "WITH t AS (SELECT " + ", ".join(f"{_TYPED_EXPR[c]} AS {c}" for c in CLEAN_COLUMNS) + ", "
    + ", ".join(f"{e} AS fb_{c}" for c, e in _FALLBACK.items())
    + " FROM raw_listings r LEFT JOIN cities c ON c.region = split_part(r.source_file, '/', 1)) "
    + " UNION ALL ".join(
        f"SELECT city, '{c}' AS \"column\", count(*) AS \"rows\", CAST(sum(CAST({c} IS NULL AS INTEGER)) AS BIGINT) AS nulls, "
        f"CAST({'sum(fb_' + c + ')' if c in _FALLBACK else '0'} AS BIGINT) AS fallbacks FROM t GROUP BY city"
        for c in CLEAN_COLUMNS
    )
)

LISTING_SNAPSHOT_CHANGES_SQL = f"""
WITH snaps AS (
  SELECT id, {_SNAPSHOT} AS d, {_money('price', 0)} AS price,
         row_number() OVER (PARTITION BY id, {_SNAPSHOT} ORDER BY source_file DESC) AS rn
  FROM raw_listings WHERE {_SNAPSHOT} IS NOT NULL
), seq AS (
  SELECT id, lag(d) OVER (PARTITION BY id ORDER BY d) AS from_date, d AS to_date,
         lag(price) OVER (PARTITION BY id ORDER BY d) AS old_price, price AS new_price
  FROM snaps WHERE rn = 1
)
SELECT * FROM seq WHERE from_date IS NOT NULL AND old_price <> new_price
"""

RAW_LISTINGS_SQL = "SELECT * FROM raw_listings"

MONTREAL_CLEAN_LISTINGS_SQL = f"SELECT * FROM ({CLEAN_LISTINGS_SQL}) c WHERE city = 'Montreal'"
