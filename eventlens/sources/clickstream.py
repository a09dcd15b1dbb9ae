"""Parsers for the space-separated clickstream logs.

Visit lines are ``dd.MM.yyyy HH:mm:ss <clientId> <productId>``; purchase lines
add a ``<processId>``.  Fields are split at every single space with trailing
empty fields dropped; times are read in the session zone (UTC in the jobs).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.functions import parse_local_time, split_fields
from eventlens.sources import REASON, Parsed, split_tagged


def _parse(lines: DataFrame, names: list[str], line_col: str) -> Parsed:
    f = F.col("_f")
    min_fields = 2 + len(names)
    date = parse_local_time(F.get(f, 0), F.get(f, 1))
    tagged = (lines.select("line_id", line_col, split_fields(F.col(line_col), " ").alias("_f"))
              .select("line_id", line_col, date.alias("date"),
                      *[F.get(f, 2 + i).alias(n) for i, n in enumerate(names)],
                      F.when(F.size(f) < min_fields, "too_few_fields")
                       .when(date.isNull(), "bad_time").alias(REASON)))
    return split_tagged(tagged, ["line_id", "date", *names], ["line_id", line_col])


def parse_visit_lines(lines: DataFrame, line_col: str = "line") -> Parsed:
    """Visits: line_id, date, clientId, productId (ids kept exactly as written)."""
    return _parse(lines, ["clientId", "productId"], line_col)


def parse_purchase_lines(lines: DataFrame, line_col: str = "line") -> Parsed:
    """Purchases: line_id, date, clientId, productId, processId (not checked)."""
    return _parse(lines, ["clientId", "productId", "processId"], line_col)
