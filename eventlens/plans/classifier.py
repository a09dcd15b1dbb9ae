"""Classifier jobs over sparse labelled points (``labelled_points``, LibSVM text lines)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators import ml as M
from eventlens.session import cut_lineage, read_lines
from eventlens.sources.libsvm import parse_libsvm as _parse

SEED = 11
WEIGHTS = (0.6, 0.4)
REG = 0.1
MAX_ITER = 20
TOL = 1e-4
PENALTIES = (0.0001, 0.001, 0.01, 0.1, 1.0)


def points(spark: SparkSession, base_dir: str) -> DataFrame:
    return _parse(read_lines(spark, base_dir, "labelled_points"))


def split_points(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.train_test_split(points(spark, base_dir), "point_id", WEIGHTS, SEED)


def parse_libsvm(spark: SparkSession, base_dir: str) -> DataFrame:
    return points(spark, base_dir)


def train_test_split(spark: SparkSession, base_dir: str) -> DataFrame:
    return split_points(spark, base_dir).select("point_id", "split")


def _fit(spark: SparkSession, base_dir: str):
    """The split points, stored once since several passes follow, and the classifier fitted to the training part."""
    data = cut_lineage(split_points(spark, base_dir))
    n_features = data.agg(F.max("num_features")).first()[0] or 0
    return data, M.fit_logistic(data.where(F.col("split") == "train"), n_features, REG, MAX_ITER, TOL)


def train_logistic_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit on the training split; report sizes, final objective and test ROC AUC."""
    data, fit = _fit(spark, base_dir)
    train, test = data.where(F.col("split") == "train"), data.where(F.col("split") == "test")
    return spark.createDataFrame(
        [(train.count(), test.count(), len(fit.weights) - 1, M.objective(train, fit, REG), M.roc_auc(M.score(test, fit)))],
        "n_train bigint, n_test bigint, num_features int, final_loss double, auc double")


def logistic_loss_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.loss_history(spark, _fit(spark, base_dir)[1])


def score_test_points(spark: SparkSession, base_dir: str) -> DataFrame:
    data, fit = _fit(spark, base_dir)
    return M.score(data.where(F.col("split") == "test"), fit)


def tune_logistic_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out loss and ROC AUC of five penalties in five-fold cross-validation, and which penalty to choose."""
    data = cut_lineage(points(spark, base_dir).withColumn("fold", F.pmod("point_id", F.lit(5))))
    return M.cross_validate(data, PENALTIES, 5, data.agg(F.max("num_features")).first()[0] or 0)


def feature_auc(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.feature_auc(points(spark, base_dir))
