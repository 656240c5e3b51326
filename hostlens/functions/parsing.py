"""Parsers and encoders for the text fields of listing and review exports.

Every parser exists twice: ``*_sql(name)`` returns Spark SQL text, and the
Column function of the same name wraps it with ``F.expr``. Jobs build their
wide projections from the SQL text in one ``selectExpr`` call, which keeps plan
construction cheap; all of them compile to native expressions inside
whole-stage code generation. Text is read exactly as exported: no trimming and
no case folding unless stated.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits, optional fraction.
DECIMAL_TEXT = "^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$"

# Amenity words that each earn one point when they occur anywhere in the list text.
AMENITY_KEYWORDS = [
    "tv", "kitchen", "internet", "gym", "breakfast",
    "washer", "extinguisher", "parking", "wheelchair", "smoke",
]

# Cancellation policy codes; every other policy, and a missing one, gets code 2.
CANCELLATION_CODES = {"strict_14_with_grace_period": 0, "moderate": 1}
CANCELLATION_DEFAULT = 2


def _q(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _name(c: str) -> str:
    return f"`{c}`"


def _wrap(sql_fn, c, *args) -> Column:
    if isinstance(c, str):
        return F.expr(sql_fn(_name(c), *args))
    raise TypeError("pass the column name; Column inputs are built with the *_sql helpers")


def parse_int_sql(c: str) -> str:
    """Whole number from decimal text, truncated toward zero; NULL if unreadable or out of int range."""
    return (f"CASE WHEN {c} RLIKE {_q(DECIMAL_TEXT)} THEN try_cast(concat(regexp_extract({c}, '^([+-]?)', 1), "
            f"coalesce(nullif(regexp_extract({c}, '^[+-]?([0-9]*)', 1), ''), '0')) AS INT) END")


def parse_double_sql(c: str) -> str:
    """Double from text; NULL for unreadable text and for NaN."""
    return f"CASE WHEN NOT isnan(try_cast({c} AS DOUBLE)) THEN try_cast({c} AS DOUBLE) END"


def _money_raw_sql(c: str) -> str:
    d = f"regexp_replace({c}, '[^0-9.]', '')"
    return f"CASE WHEN {d} RLIKE {_q(DECIMAL_TEXT)} THEN try_cast({d} AS DECIMAL(12,2)) END"


def parse_money_sql(c: str, default) -> str:
    """Money text as decimal(12,2): keep ASCII digits and '.', read the rest; ``default`` if that fails.

    The sign is lost by design ('-$5.00' gives 5.00).
    """
    return f"coalesce({_money_raw_sql(c)}, CAST({default} AS DECIMAL(12,2)))"


def money_fell_back_sql(c: str) -> str:
    return f"({_money_raw_sql(c)}) IS NULL"


def _percent_raw_sql(c: str) -> str:
    h = f"substring({c}, 1, length({c}) - 1)"
    return f"CASE WHEN {h} RLIKE '^[+-]?[0-9]+$' THEN try_cast({h} AS INT) / 100.0D END"


def parse_percent_sql(c: str, default=0.0) -> str:
    """Drop the last character, read the rest as an integer, divide by 100; ``default`` on failure."""
    if default is None:
        return _percent_raw_sql(c)
    return f"coalesce({_percent_raw_sql(c)}, CAST({float(default)} AS DOUBLE))"


def percent_fell_back_sql(c: str) -> str:
    return f"({_percent_raw_sql(c)}) IS NULL"


def count_items_sql(c: str) -> str:
    """Number of comma-separated pieces; '[]' counts as one, NULL stays NULL."""
    return f"CASE WHEN {c} IS NOT NULL THEN size(split({c}, ',', -1)) END"


def keyword_score_sql(c: str, keywords=None) -> str:
    """How many of ``keywords`` occur as case-insensitive substrings; NULL stays NULL."""
    keywords = AMENITY_KEYWORDS if keywords is None else keywords
    terms = " + ".join(f"CAST(contains(lower({c}), {_q(k.lower())}) AS INT)" for k in keywords)
    return f"({terms})"


def encode_ordinal_sql(c: str, mapping=None, default=CANCELLATION_DEFAULT) -> str:
    """Exact-match code from ``mapping``; anything else, NULL included, gives ``default``."""
    mapping = CANCELLATION_CODES if mapping is None else mapping
    whens = " ".join(f"WHEN {c} = {_q(text)} THEN {int(code)}" for text, code in mapping.items())
    return f"CASE {whens} ELSE {int(default)} END" if whens else str(int(default))


def encode_flag_sql(c: str) -> str:
    """Exactly 't' gives 1; anything else, NULL included, gives 0."""
    return f"CASE WHEN {c} = 't' THEN 1 ELSE 0 END"


def rescale_sql(c: str, divisor=10.0) -> str:
    """Put a 0-100 rating on the 0-10 scale of the other scores."""
    return f"(CAST({c} AS DOUBLE) / {float(divisor)}D)"


def path_segment_sql(c: str, index: int) -> str:
    """The ``index``-th '/'-separated segment of a path (0-based)."""
    return f"get(split({c}, '/', -1), {int(index)})"


def strict_date_sql(c: str) -> str:
    """A date written exactly yyyy-MM-dd that exists on the calendar, else NULL."""
    return f"CASE WHEN {c} RLIKE '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$' THEN try_to_date({c}, 'yyyy-MM-dd') END"


def utc_date_sql(ts: str) -> str:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return f"date_from_unix_date(CAST(floor(unix_micros({ts}) / 86400000000) AS INT))"


def parse_int(c) -> Column:
    return _wrap(parse_int_sql, c)


def parse_double(c) -> Column:
    return _wrap(parse_double_sql, c)


def parse_money(c, default) -> Column:
    return _wrap(parse_money_sql, c, default)


def money_fell_back(c) -> Column:
    return _wrap(money_fell_back_sql, c)


def parse_percent(c, default=0.0) -> Column:
    return _wrap(parse_percent_sql, c, default)


def percent_fell_back(c) -> Column:
    return _wrap(percent_fell_back_sql, c)


def count_items(c) -> Column:
    return _wrap(count_items_sql, c)


def keyword_score(c, keywords=None) -> Column:
    return _wrap(keyword_score_sql, c, keywords)


def encode_ordinal(c, mapping=None, default=CANCELLATION_DEFAULT) -> Column:
    return _wrap(encode_ordinal_sql, c, mapping, default)


def encode_flag(c) -> Column:
    return _wrap(encode_flag_sql, c)


def rescale(c, divisor=10.0) -> Column:
    return _wrap(rescale_sql, c, divisor)


def path_segment(c, index: int) -> Column:
    return _wrap(path_segment_sql, c, index)


def strict_date(c) -> Column:
    return _wrap(strict_date_sql, c)


def utc_date(ts) -> Column:
    return _wrap(utc_date_sql, ts)
