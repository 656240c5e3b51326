"""Looked-up values come from the table that was passed, also when its plan looks like an earlier one's."""

from pyspark.sql import functions as F

from hostlens.operators.lookup import lookup
from hostlens.operators.sentiment import add_sentiment


def test_two_tables_of_one_shape_stay_apart(spark, tmp_path):
    rows = spark.createDataFrame([(1, "a"), (2, "b"), (3, None)], "n int, k string")
    for name, value in (("first", "x"), ("second", "y")):
        path = str(tmp_path / name)
        spark.createDataFrame([("a", value)], "key string, value string").write.parquet(path)
        found = lookup(rows, F.col("k"), spark.read.parquet(path), "key", "value", "out")
        assert sorted(tuple(r) for r in found.select("n", "out").collect()) == [(1, value), (2, None), (3, None)]


def test_each_lexicon_gives_its_own_scores(spark, tmp_path):
    texts = spark.createDataFrame([(1, "good")], "id int, comments string")
    for rating in (0.6, -0.9):
        path = str(tmp_path / str(rating))
        spark.createDataFrame([("good", "polarity", rating)], "word string, kind string, value double").write.parquet(path)
        assert add_sentiment(texts, "id", "comments", spark.read.parquet(path)).first()["sentiment_score"] == rating
