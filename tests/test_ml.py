"""Classifier laws on the sf0.01 tables: disjoint host split, scaling, learnable label."""

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from hostlens.ml import jobs as J


@pytest.fixture(scope="module")
def d():
    return data_dir()


def test_no_host_spans_two_splits(spark, d):
    split = J.host_split_job(spark, d)
    assert split.groupBy("host_id").agg(F.countDistinct("split").alias("n")).where("n > 1").count() == 0
    assert split.count() == J.training_features_job(spark, d).count()


def test_scaling_uses_train_range(spark, d):
    scaled = J.scaled_features_job(spark, d).where("split = 'train'")
    row = scaled.agg(F.min("price").alias("lo"), F.max("price").alias("hi")).first()
    assert row["lo"] == pytest.approx(0.0) and row["hi"] == pytest.approx(1.0)
    assert J.feature_ranges_job(spark, d).count() == 34


def test_models_beat_majority_on_test(spark, d):
    bal = {r["split"]: r["majority_rate"] for r in J.label_balance_job(spark, d).collect()}
    for job in (J.logistic_regression_job, J.random_forest_job, J.adaboost_job, J.svm_rbf_job):
        acc = job(spark, d).where("split = 'test'").agg(
            F.avg((F.col("label") == F.col("prediction")).cast("double"))).first()[0]
        assert acc > bal["test"], job.__name__


def test_importances_sum_to_one(spark, d):
    imp = J.feature_importances_job(spark, d)
    rows = imp.collect()
    assert len(rows) == 34
    assert sum(r["importance"] for r in rows) == pytest.approx(1.0)
    top = {r["feature"] for r in rows if r["rank"] <= 3}
    assert top & {"review_scores_rating", "host_response_rate", "sentiment_score"}
