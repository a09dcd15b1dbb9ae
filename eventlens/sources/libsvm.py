"""LibSVM text lines: ``<label> <index>:<value> ...`` with 1-based ascending indices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def parse_libsvm(lines: DataFrame, line_col: str = "line", id_col: str = "point_id") -> DataFrame:
    """Labelled sparse points: label, 0-based indices, values and the table's feature count.

    ``num_features`` is the largest 1-based index over the whole table, computed
    as a scalar subquery (one aggregate, broadcast as a value) and repeated on
    every row.
    """
    toks = F.split(F.trim(F.col(line_col)), " +", -1)
    pairs = F.filter(F.slice(toks, 2, 1 << 30), lambda t: t != "")
    points = lines.select(
        id_col,
        F.get(toks, 0).try_cast("double").alias("label"),
        F.transform(pairs, lambda p: F.substring_index(p, ":", 1).cast("int") - 1).alias("indices"),
        F.transform(pairs, lambda p: F.substring_index(p, ":", -1).cast("double")).alias("values"))
    n = points.select((F.max(F.array_max("indices")) + 1).cast("int")).scalar()
    return points.withColumn("num_features", F.coalesce(n, F.lit(0)))
