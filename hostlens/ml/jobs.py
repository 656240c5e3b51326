"""Classifier jobs over a data folder, each taking ``(spark, data_dir)``.

Within a job, the prepared frames (features, split, scaled rows) are written once
to the shared folder, and its models, sweep and final forest reuse them.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostlens.ml import evaluation as E
from hostlens.ml import features as X
from hostlens.ml import knn as K
from hostlens.ml import models as M
from hostlens.ml import stumps as B
from hostlens.plans.publish import by_listing_frame
from hostlens.schemas import FEATURE_COLUMNS
from hostlens.sources.tables import run_folder, shared_root


def _ensure_checkpoint_dir(spark):
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_root(spark))


def _materialize(spark: SparkSession, df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back, cutting its lineage."""
    path = run_folder(spark, label)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


class Prepared:
    """The frames and models of one job over a data folder, each made when first used.

    A job makes its own, so tables that changed since an earlier job are read anew.
    """

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.spark, self.data_dir = spark, data_dir

    @cached_property
    def features(self) -> DataFrame:
        return _materialize(self.spark, X.training_features(by_listing_frame(self.spark, self.data_dir)), "features")

    @cached_property
    def split(self) -> DataFrame:
        return X.with_split(self.features)

    @cached_property
    def scaled(self) -> DataFrame:
        return _materialize(self.spark, X.scale(self.split, X.fit_ranges(self.split)), "scaled_features")

    @cached_property
    def assembled(self) -> DataFrame:
        return M.assemble(self.scaled, FEATURE_COLUMNS).cache()

    @cached_property
    def sweep(self) -> DataFrame:
        return E.sweep_trees(self.spark, self.assembled, range(10, 250, 10)).cache()

    @cached_property
    def final_forest(self) -> tuple:
        """The best number of trees, and the forest and predictions it gives."""
        n = int(self.sweep.where("is_best").first()["num_trees"])
        return n, M.random_forest(self.assembled, n, seed=0)

    def predictions(self) -> dict[str, DataFrame]:
        """What each kind of model predicts for validation and test rows."""
        _ensure_checkpoint_dir(self.spark)
        return {
            "knn": K.knn_classify(self.scaled, FEATURE_COLUMNS),
            "random_forest": M.random_forest(self.assembled, 10, seed=0)[1],
            "adaboost": B.adaboost(self.assembled, 10)[1],
            "svm_rbf": M.svm_rbf(self.assembled, FEATURE_COLUMNS)[1],
            "logistic_regression": M.logistic_regression(self.assembled)[1],
        }

    def importances(self) -> DataFrame:
        return E.feature_importances(self.spark, self.final_forest[1][0], FEATURE_COLUMNS)

    def final_scores(self) -> DataFrame:
        n, (_, predictions) = self.final_forest
        return E.accuracy(predictions).select(F.lit(n).cast("int").alias("num_trees"), "split", "accuracy")


    def candidates(self) -> DataFrame:
        return M.host_candidates(self.features, FEATURE_COLUMNS)


# ---- jobs -----------------------------------------------------------------

def training_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return Prepared(spark, data_dir).features


def host_split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.host_split(Prepared(spark, data_dir).features)


def feature_ranges_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.feature_ranges(Prepared(spark, data_dir).split)


def scaled_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return Prepared(spark, data_dir).scaled


def label_balance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.label_balance(Prepared(spark, data_dir).split)


def knn_classify_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.knn_classify(Prepared(spark, data_dir).scaled, FEATURE_COLUMNS)


def knn_classify_approx_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.knn_classify_approx(Prepared(spark, data_dir).scaled, FEATURE_COLUMNS)


def random_forest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.random_forest(Prepared(spark, data_dir).assembled, 10, seed=0)[1]


def adaboost_job(spark: SparkSession, data_dir: str) -> DataFrame:
    _ensure_checkpoint_dir(spark)
    return B.adaboost(Prepared(spark, data_dir).assembled, 10)[1]


def svm_rbf_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.svm_rbf(Prepared(spark, data_dir).assembled, FEATURE_COLUMNS)[1]


def logistic_regression_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.logistic_regression(Prepared(spark, data_dir).assembled)[1]


def compare_models_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.compare_models(Prepared(spark, data_dir).predictions())


def sweep_trees_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return Prepared(spark, data_dir).sweep


def final_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return Prepared(spark, data_dir).final_scores()


def feature_importances_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return Prepared(spark, data_dir).importances()


def classify_hosts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole classifier job; write model scores, sweep scores and importances as tables."""
    out = run_folder(spark, "classify_hosts")
    prepared = Prepared(spark, data_dir)
    for name, frame in (("model_scores", E.compare_models(prepared.predictions())), ("sweep_scores", prepared.sweep),
                        ("importances", prepared.importances()), ("final_model", prepared.final_scores())):
        frame.write.mode("errorifexists").parquet(f"{out}/{name}")
    return spark.read.parquet(f"{out}/model_scores")


def superhost_candidates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which hosts look top-rated to a model that never saw them, but lack the label?"""
    return Prepared(spark, data_dir).candidates()
