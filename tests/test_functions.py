"""Hand-written cases for the parsers, encoders, sentiment scorer and union."""

import pytest
from pyspark.sql import functions as F

from hostlens.functions import parsing as P
from hostlens.operators.relational import union_aligned
from hostlens.operators.sentiment import Lexicon, add_sentiment, score_by_join


def _one(spark, fn, values, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, c {dtype}")
    return [r[0] for r in df.orderBy("i").select(fn("c")).collect()]


def test_parse_int(spark):
    got = _one(spark, P.parse_int, ["1.5", "-1.5", "0.5", "x", "", "NaN", "3000000000", None, "7", ".5", "1."])
    assert got == [1, -1, 0, None, None, None, None, None, 7, 0, 1]


def test_parse_percent(spark):
    got = _one(spark, P.parse_percent, ["95%", "100%", "95", "95.5%", "N/A", "", None])
    assert got == [0.95, 1.0, 0.09, 0.0, 0.0, 0.0, 0.0]


def test_count_items(spark):
    got = _one(spark, P.count_items, ["['email', 'phone']", "[]", "None", "", "a,,", None])
    assert got == [2, 1, 1, 1, 3, None]


def test_keyword_score(spark):
    got = _one(spark, P.keyword_score, ['{TV,"Cable TV",Wifi,Kitchen}', '{Dishwasher,"Smoke detector"}',
                                        '{"Smoking allowed"}', "{}", None])
    assert got == [2, 2, 0, 0, None]


def test_parse_money(spark):
    got = _one(spark, lambda c: P.parse_money(c, -1),
               ["$1,250.00", "$85.50", "-$5.00", "-1", "1.2.3", "free", "", None, "$99999999999.00"])
    assert [None if g is None else float(g) for g in got] == [1250.0, 85.5, 5.0, 1.0, -1.0, -1.0, -1.0, -1.0, -1.0]


def test_encoders(spark):
    assert _one(spark, P.encode_ordinal, ["strict_14_with_grace_period", "moderate", "flexible",
                                          "super_strict_30", None]) == [0, 1, 2, 2, 2]
    assert _one(spark, P.encode_flag, ["t", "f", "T", "true", None]) == [1, 0, 0, 0, 0]
    assert _one(spark, P.rescale, ["97", None]) == [9.7, None]


def test_strict_date(spark):
    got = _one(spark, P.strict_date, ["2019-02-28", "2019-02-30", "05/07/2018", "2019-2-3", None])
    assert [str(g) if g else None for g in got] == ["2019-02-28", None, None, None, None]


LEXICON = [("great", "polarity", 0.8), ("good", "polarity", 0.6), ("clean", "polarity", 0.4),
           ("noisy", "polarity", -0.4), ("dirty", "polarity", -0.6), ("terrible", "polarity", -1.0),
           ("very", "intensifier", 1.5), ("no", "negator", None), ("not", "negator", None),
           ("never", "negator", None)]

TEXTS = [("Terrible stay, very dirty.", -0.95), ("It wasn't clean.", -0.2), ("Not very good.", -0.2),
         ("Séjour de deux nuits.", 0.0), ('Good host, "noisy" street.', 0.1), ("Never dirty.", 0.3),
         ("Great place, clean room.", 0.6), ("Very great!", 1.0), ("", 0.0), (None, None)]


@pytest.mark.parametrize("plan", ["literal", "join"])
def test_sentiment_examples(spark, plan):
    lex = spark.createDataFrame(LEXICON, "word string, kind string, value double")
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(TEXTS)], "id long, text string")
    if plan == "literal":
        out = add_sentiment(df, "id", "text", lex)
    else:
        out = score_by_join(df, "id", "text", lex)
    got = {r["id"]: r["sentiment_score"] for r in out.collect()}
    for i, (_, want) in enumerate(TEXTS):
        if want is None:
            assert got[i] is None
        else:
            assert got[i] == pytest.approx(want, abs=1e-12)


def test_sentiment_bounded_and_case_free(spark):
    lex = spark.createDataFrame(LEXICON, "word string, kind string, value double")
    texts = ["VERY VERY GREAT great", "not not terrible", "no very terrible dirty", "GREAT"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)] + [(10 + i, t.lower()) for i, t in enumerate(texts)],
                               "id long, text string")
    got = {r["id"]: r["sentiment_score"] for r in add_sentiment(df, "id", "text", lex).collect()}
    assert all(-1.0 <= v <= 1.0 for v in got.values())
    assert all(got[i] == got[10 + i] for i in range(len(texts)))
    assert Lexicon.from_table(lex).negators == ["no", "not", "never"]


def test_words_without_polarity_are_dropped_by_a_hash_set(spark):
    words = [(f"w{chr(97 + k % 26)}{chr(97 + k // 26)}", "polarity", 0.5) for k in range(60)]
    lex = spark.createDataFrame([*words, ("not", "negator", None)], "word string, kind string, value double")
    scored = add_sentiment(spark.createDataFrame([(1, "a waa, not wba")], "id long, text string"), "id", "text", lex)
    assert " INSET " in scored._jdf.queryExecution().optimizedPlan().toString()
    assert scored.first()["sentiment_score"] == pytest.approx((0.5 - 0.25) / 2)


def test_union_aligned(spark):
    a = spark.createDataFrame([(1, "x")], "id int, t string")
    b = spark.createDataFrame([("y", 2, "extra"), ("y", 2, "extra")], "t string, id int, note string")
    out = union_aligned([a, b])
    assert out.columns == ["id", "t"]
    assert sorted(out.collect()) == sorted([(1, "x"), (2, "y"), (2, "y")])
    with pytest.raises(ValueError):
        union_aligned([a, spark.createDataFrame([(1,)], "id int")])
