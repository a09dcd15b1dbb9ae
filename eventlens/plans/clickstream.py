"""Clickstream jobs over ``visit_lines`` and ``purchase_lines`` (``line_id``, ``line``)."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from eventlens.operators import clickstream as C
from eventlens.operators import shopping as P
from eventlens.session import read_lines, stored, use_utc
from eventlens.sources.clickstream import parse_purchase_lines as _purchases
from eventlens.sources.clickstream import parse_visit_lines as _visits


def visits(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return _visits(read_lines(spark, base_dir, "visit_lines")).rows


def purchases(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return _purchases(read_lines(spark, base_dir, "purchase_lines")).rows


def parse_visit_lines(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed visits; they and the rejected lines are written to ``out_dir`` or a new folder."""
    use_utc(spark)
    return stored(_visits(read_lines(spark, base_dir, "visit_lines")), out_dir)


def parse_visit_lines_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return _visits(read_lines(spark, base_dir, "visit_lines")).rejects


def parse_purchase_lines(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed purchases; they and the rejected lines are written to ``out_dir`` or a new folder."""
    use_utc(spark)
    return stored(_purchases(read_lines(spark, base_dir, "purchase_lines")), out_dir)


def parse_purchase_lines_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return _purchases(read_lines(spark, base_dir, "purchase_lines")).rejects


def visits_before_purchase(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.visits_before_purchase(visits(spark, base_dir), purchases(spark, base_dir))


def prior_visit_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.prior_visit_pairs(visits(spark, base_dir), purchases(spark, base_dir))


def latest_visit_before_purchase(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.latest_visit_before_purchase(visits(spark, base_dir), purchases(spark, base_dir))


def product_conversion(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.product_conversion(visits(spark, base_dir), purchases(spark, base_dir))


def purchase_gap_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Purchases by time since the latest earlier visit of the same client and product."""
    return C.purchase_gap_histogram(visits(spark, base_dir), purchases(spark, base_dir))


def visit_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each client's visits in sessions, and whether one led to a purchase."""
    return P.visit_sessions(visits(spark, base_dir), purchases(spark, base_dir))


def products_bought_together(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each product the ten others that most of its buyers also bought."""
    return P.bought_together(purchases(spark, base_dir))


def purchase_propensity(spark: SparkSession, base_dir: str, cutoff: str = "2024-08-16T00:00:00+00:00") -> DataFrame:
    """Likelihood that each client buys a product they visited before the cutoff, next to whether they did."""
    at = int(datetime.fromisoformat(cutoff).timestamp())
    return P.purchase_propensity(visits(spark, base_dir), purchases(spark, base_dir), at)
