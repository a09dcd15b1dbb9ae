"""Scans of raw files (local, HDFS or object-store paths), giving the tables the parsers read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def scan_text(spark: SparkSession, path: str) -> DataFrame:
    """Text files as ``(line_id, line)``, one row per line.

    line_id is unique and increases with the position within each file split
    (Spark's monotonically increasing id), so it orders lines without a
    global numbering pass.
    """
    return spark.read.text(path).select(F.monotonically_increasing_id().alias("line_id"),
                                        F.col("value").alias("line"))


def scan_json_lines(spark: SparkSession, path: str) -> DataFrame:
    """JSON-lines files as ``(line_id, json)`` text, for the declared-schema decoders."""
    return scan_text(spark, path).withColumnRenamed("line", "json")


def scan_json(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """JSON lines read into columns; absent keys are null.  Without a schema one is inferred
    (an extra pass over the input), so pass one for large inputs."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def scan_libsvm(spark: SparkSession, path: str, num_features: int | None = None) -> DataFrame:
    """LibSVM text files as ``(label, features)`` with Spark's LibSVM source."""
    reader = spark.read.format("libsvm")
    if num_features:
        reader = reader.option("numFeatures", str(num_features))
    return reader.load(path)


def from_records(spark: SparkSession, rows, schema: T.StructType | str) -> DataFrame:
    """Local flat or nested records as a table with a declared schema."""
    return spark.createDataFrame(rows, schema)
