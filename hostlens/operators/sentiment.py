"""Lexicon-based review sentiment.

Text is lower-cased, "n't" becomes " not", and maximal runs of Unicode letters
are the tokens. A token of kind ``polarity`` with value ``p`` scores
``clamp(p * m)``, where ``m`` is the previous token's value when that token is
an intensifier, else 1. When a negator comes just before the token, or just
before its intensifier, the token scores ``-0.5 * clamp(p / m)`` instead. A text
scores the mean of its token scores, 0.0 when it has none and NULL when the
text is NULL. ``clamp`` limits to [-1, 1].

Two plans compute the same scores:

* ``score_texts`` turns a small lexicon into map literals, tokenises each text
  once and scores it with higher-order array functions in narrow projections:
  no shuffle, no Python.
* ``score_by_join`` is for a lexicon too large for a literal: tokens are
  exploded with their two predecessors, joined to the lexicon and averaged
  back per key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hostlens.operators.lookup import DEFAULT_MAX_ENTRIES, bounded_rows, map_literal

TOKEN_PATTERN = r"\p{L}+"


def tokens(text) -> Column:
    """Lower-cased letter-run tokens, with "n't" expanded to " not"."""
    text = F.col(text) if isinstance(text, str) else text
    return F.regexp_extract_all(F.replace(F.lower(text), F.lit("n't"), F.lit(" not")), F.lit(TOKEN_PATTERN), 0)


def _clamp(x: Column) -> Column:
    return F.greatest(F.least(x, F.lit(1.0)), F.lit(-1.0))


class Lexicon:
    """A lexicon split by kind, small enough for map literals."""

    def __init__(self, polarity: dict, intensifiers: dict, negators: list):
        self.polarity = polarity
        self.intensifiers = intensifiers
        self.negators = negators

    @classmethod
    def from_table(cls, lexicon: DataFrame, max_entries: int = DEFAULT_MAX_ENTRIES) -> "Lexicon | None":
        """Read a ``(word, kind, value)`` table; ``None`` if it exceeds ``max_entries`` rows."""
        rows = bounded_rows(lexicon.select("word", "kind", "value"), max_entries)
        if rows is None:
            return None
        pol, inten, neg = {}, {}, []
        for word, kind, value in rows:
            if word is None:
                continue
            if kind == "polarity" and value is not None:
                pol[word] = float(value)
            elif kind == "intensifier" and value is not None:
                inten[word] = float(value)
            elif kind == "negator":
                neg.append(word)
        return cls(pol, inten, neg)


def with_context(toks: Column) -> Column:
    """Array of (t, p1, p2): each token with the one and two tokens before it (NULL at the start)."""
    n = F.size(toks)
    null = F.lit(None).cast("string")
    prev = F.concat(F.array(null), F.slice(toks, 1, F.greatest(n - 1, F.lit(0))))
    prev2 = F.concat(F.array(null, null), F.slice(toks, 1, F.greatest(n - 2, F.lit(0))))
    return F.arrays_zip(toks.alias("t"), F.slice(prev, 1, n).alias("p1"), F.slice(prev2, 1, n).alias("p2"))


def context_scores(context: Column, lex: Lexicon) -> Column:
    """Scores of the polarity tokens of a ``with_context`` array, in text order.

    The lambda reads only its own element and map literals, so each text is
    tokenised once and scored in one pass. A map is searched entry by entry, so
    tokens without a polarity, which are most, are first dropped by a hash set.
    """
    pol = map_literal(lex.polarity, "string", "double")
    inten = map_literal(lex.intensifiers, "string", "double")
    neg = F.lit(lex.negators).cast("array<string>")

    def score(e):
        p = F.try_element_at(pol, e["t"])
        m_raw = F.try_element_at(inten, e["p1"])
        m = F.coalesce(m_raw, F.lit(1.0))
        negated = F.coalesce(F.array_contains(neg, e["p1"]), F.lit(False)) | (
            m_raw.isNotNull() & F.coalesce(F.array_contains(neg, e["p2"]), F.lit(False))
        )
        return F.when(p.isNull(), F.lit(None).cast("double")).when(
            negated, F.lit(-0.5) * _clamp(F.try_divide(p, m))
        ).otherwise(_clamp(p * m))

    polar = F.filter(context, lambda e: e["t"].isin(list(lex.polarity)))
    return F.filter(F.transform(polar, score), lambda x: x.isNotNull())


def mean_of(scores: Column, text: Column) -> Column:
    """Mean of a score array; 0.0 when empty, NULL when the text is NULL."""
    total = F.aggregate(scores, F.lit(0.0), lambda acc, x: acc + x)
    return (
        F.when(text.isNull(), F.lit(None).cast("double"))
        .when(F.size(scores) == 0, F.lit(0.0))
        .otherwise(total / F.size(scores))
    )


def score_texts(df: DataFrame, text: str, lex: Lexicon, out: str = "sentiment_score",
                hits: str | None = None) -> DataFrame:
    """Add ``out`` (and optionally ``hits``, the number of polarity tokens) in narrow projections."""
    staged = df.withColumn("__toks", tokens(text))
    staged = staged.withColumn("__ctx", with_context(F.col("__toks")))
    staged = staged.withColumn("__scores", context_scores(F.col("__ctx"), lex))
    cols = {out: mean_of(F.col("__scores"), F.col(text))}
    if hits:
        cols[hits] = F.size("__scores")
    return staged.withColumns(cols).drop("__toks", "__ctx", "__scores")


def score_by_join(df: DataFrame, key: str, text: str, lexicon: DataFrame, out: str = "sentiment_score") -> DataFrame:
    """Add ``out`` to ``df`` (unique ``key``) using joins, for lexicons too large for literals."""
    toks = tokens(text)
    n = F.size(toks)
    prev = F.concat(F.array(F.lit(None).cast("string")), F.slice(toks, 1, F.greatest(n - 1, F.lit(0))))
    prev2 = F.concat(F.array(F.lit(None).cast("string"), F.lit(None).cast("string")),
                     F.slice(toks, 1, F.greatest(n - 2, F.lit(0))))
    exploded = df.select(
        F.col(key).alias("__k"),
        F.inline(F.arrays_zip(toks.alias("tok"), F.slice(prev, 1, n).alias("prev"), F.slice(prev2, 1, n).alias("prev2"))),
    )
    pol = lexicon.where(F.col("kind") == "polarity").select(F.col("word").alias("tok"), F.col("value").alias("p"))
    inten = lexicon.where(F.col("kind") == "intensifier").select(F.col("word").alias("prev"), F.col("value").alias("m_raw"))
    neg1 = lexicon.where(F.col("kind") == "negator").select(F.col("word").alias("prev"), F.lit(True).alias("neg1"))
    neg2 = lexicon.where(F.col("kind") == "negator").select(F.col("word").alias("prev2"), F.lit(True).alias("neg2"))
    hits = (
        exploded.join(pol.where(F.col("p").isNotNull()), "tok")
        .join(inten.where(F.col("m_raw").isNotNull()), "prev", "left")
        .join(neg1, "prev", "left")
        .join(neg2, "prev2", "left")
    )
    m = F.coalesce(F.col("m_raw"), F.lit(1.0))
    negated = F.coalesce(F.col("neg1"), F.lit(False)) | (F.col("m_raw").isNotNull() & F.coalesce(F.col("neg2"), F.lit(False)))
    scored = hits.select(
        "__k",
        F.when(negated, F.lit(-0.5) * _clamp(F.try_divide(F.col("p"), m))).otherwise(_clamp(F.col("p") * m)).alias("s"),
    )
    per_key = scored.groupBy("__k").agg(F.avg("s").alias("__mean"))
    joined = df.join(per_key, df[key] == per_key["__k"], "left")
    return joined.withColumn(
        out,
        F.when(F.col(text).isNull(), F.lit(None).cast("double")).otherwise(F.coalesce(F.col("__mean"), F.lit(0.0))),
    ).drop("__k", "__mean")


def add_sentiment(df: DataFrame, key: str, text: str, lexicon: DataFrame, out: str = "sentiment_score",
                  max_entries: int = DEFAULT_MAX_ENTRIES) -> DataFrame:
    """Add ``out``: map literals for a lexicon of at most ``max_entries`` rows, joins beyond."""
    lex = Lexicon.from_table(lexicon, max_entries)
    if lex is not None:
        return score_texts(df, text, lex, out)
    return score_by_join(df, key, text, lexicon, out)
