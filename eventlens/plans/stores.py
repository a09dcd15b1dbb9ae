"""Store jobs over ``store_addresses`` (store, address) and ``store_ratings`` (store, rating).

Store names are the join key, compared exactly; rows without a name match nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators.relational import (combine_sum_count, group_sum_count,
                                            salted_join)
from eventlens.session import read_table


def addresses(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "store_addresses").select(
        F.col("store.name").alias("store_name"), "address")


def ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "store_ratings").select(
        F.col("store.name").alias("store_name"), "rating")


def store_addresses_grouped(spark: SparkSession, base_dir: str) -> DataFrame:
    a = addresses(spark, base_dir).where(F.col("store_name").isNotNull())
    return a.groupBy("store_name").agg(F.sort_array(F.collect_list("address")).alias("addresses"),
                                       F.count(F.lit(1)).alias("rows"))


def _pairs(spark, base_dir, how):
    """Address-rating pairs by exact store name, hot stores spread over several tasks."""
    a, r = addresses(spark, base_dir), ratings(spark, base_dir)
    if how == "right":
        j = salted_join(r, a, ["store_name"], "left")
        return j.select("_l.store_name", "_r.address", "_l.rating")
    j = salted_join(a, r, ["store_name"], how)
    return j.select("_l.store_name", "_l.address", "_r.rating")


def store_join_inner(spark: SparkSession, base_dir: str) -> DataFrame:
    return _pairs(spark, base_dir, "inner")


def store_join_left(spark: SparkSession, base_dir: str) -> DataFrame:
    return _pairs(spark, base_dir, "left")


def store_join_right(spark: SparkSession, base_dir: str) -> DataFrame:
    return _pairs(spark, base_dir, "right")


def store_rating_sum_count(spark: SparkSession, base_dir: str) -> DataFrame:
    r = ratings(spark, base_dir).where(F.col("store_name").isNotNull())
    return group_sum_count(r, ["store_name"], "rating", "rating_sum", "rating_count")


def store_rating_combine(spark: SparkSession, base_dir: str) -> DataFrame:
    r = ratings(spark, base_dir).where(F.col("store_name").isNotNull())
    return combine_sum_count(r, ["store_name"], "rating", "rating_sum", "rating_count")


def rating_with_primary_address(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every rating with its store's smallest address, from a lookup that Spark broadcasts if it is small."""
    primary = (addresses(spark, base_dir)
               .where(F.col("store_name").isNotNull() & F.col("address").isNotNull())
               .groupBy("store_name").agg(F.min("address").alias("primary_address")))
    return ratings(spark, base_dir).join(primary, "store_name", "left") \
        .select("store_name", "rating", "primary_address")
