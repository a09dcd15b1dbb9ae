"""Mean aggregates: a named reusable column, and a function callable by name from SQL."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def typed_average(col: str, name: str = "average") -> Column:
    """Mean of the non-null values as a reusable aggregate column.

    A native ``(sum, count)`` buffer merged across partitions; null, never NaN,
    when there are no values.
    """
    c = F.col(col)
    return F.try_divide(F.sum(c).cast("double"), F.count(c).cast("double")).alias(name)


def register_average(spark: SparkSession, name: str = "myAverage") -> None:
    """Make Spark's own mean callable from SQL text as ``name``.

    It skips nulls, returns null for no values, and combines partial sums on the
    executors like any built-in aggregate.  Neither SQL functions nor Python ones
    can do that, so the session's function registry gets a second name for ``avg``.
    """
    registry = spark._jsparkSession.sessionState().functionRegistry()
    mean = spark._jvm.org.apache.spark.sql.catalyst.FunctionIdentifier("avg")
    registry.createOrReplaceTempFunction(name, registry.lookupFunctionBuilder(mean).get(), "built-in")
