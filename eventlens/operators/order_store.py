"""Order reports kept up to date from arriving log files.

The store holds what the four order reports need as partial results that merge: milestones and event
counts by order, counts by customer and by event kind.  Orders and customers are bucketed by their key,
so a run shuffles only what is new, merges it into the buckets, and the reports read them without a
shuffle by key.  Each run writes the merged tables to a folder of its own, and the record
of the run names the log files it decoded.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens import schemas as S
from eventlens.operators import orders as O
from eventlens.operators.relational import top_k
from eventlens.sources import Parsed
from eventlens.sources.commits import CommitLog

MILESTONES = ("created", "approved", "shipped", "completed")
# The key and the columns of each table.
TABLES = {"orders": ("orderId", "orderId string, created timestamp, approved timestamp, shipped timestamp, "
                                "completed timestamp, event_count bigint"),
          "customers": ("customerId", "customerId string, event_count bigint"),
          "kinds": ("eventName", "eventName string, event_count bigint")}
# Buckets of a new store.  Choose as many as keep a bucket of orders within a task's memory; it can't be changed later.
BUCKETS = 16


def partial_results(events: DataFrame) -> dict[str, DataFrame]:
    """The tables of a store over ``events`` alone."""
    dates = dict(zip(O.MILESTONES, S.DATE_FIELDS))
    n = F.count(F.lit(1)).alias("event_count")
    return {"orders": events.groupBy("orderId").agg(*[F.min(dates[m]).alias(m) for m in MILESTONES], n),
            "customers": events.where("customerId is not null").groupBy("customerId").agg(n),
            "kinds": events.groupBy("eventName").agg(n)}


def merged(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Two partial tables as one: earliest dates, added counts."""
    both = lambda c: (F.coalesce(old[c], F.lit(0)) + F.coalesce(new[c], F.lit(0)) if c == "event_count"
                      else F.least(old[c], new[c]))
    return old.join(new, old[key] == new[key], "full").select(
        F.coalesce(old[key], new[key]).alias(key), *[both(c).alias(c) for c in old.columns if c != key])


def _bucketed(spark: SparkSession, name: str, path: str, buckets: int) -> str:
    """Register the files in ``path`` as a table with buckets; returns its name in the session's catalogue."""
    key, schema = TABLES[name]
    table = f"{name}_{uuid.uuid4().hex}"
    spark.sql(f"create table {table} ({schema}) using parquet clustered by ({key}) into {buckets} buckets location '{path}'")
    return table


def add_new_files(spark: SparkSession, log_dir: str, store_dir: str, decode: Callable[[DataFrame], Parsed],
                  buckets: int = BUCKETS) -> int:
    """Decode the text files in ``log_dir`` that no finished run has decoded, and merge them into the store.

    Returns how many files were new.  Delivered files must not change.  Events and rejected lines are kept in the
    run's folder.  A run that fails leaves the store as it was, and so does one without new files.
    """
    log = CommitLog(spark, store_dir)
    done = log.records()
    known = {file for record in done for file in record["files"]}
    files = sorted(set(spark.read.text(log_dir).inputFiles()) - known)
    if not files:
        return 0
    buckets = done[-1]["buckets"] if done else buckets
    with log.run() as (name, folder):
        lines = spark.read.text(files).select(F.monotonically_increasing_id().alias("line_id"), F.col("value").alias("line"))
        decode(lines).write(f"{folder}/events", f"{folder}/rejects")
        for table, new in partial_results(spark.read.parquet(f"{folder}/events")).items():
            names = [_bucketed(spark, table, f"{folder}/{table}", buckets)]
            if done:
                names.append(_bucketed(spark, table, f"{log.folder}/{done[-1]['run']}/{table}", buckets))
                new = merged(spark.table(names[1]), new, TABLES[table][0])
            new.write.insertInto(names[0])
            for made in names:
                spark.sql(f"drop table {made}")     # forgets the name; the files stay
        log.add({"run": name, "files": files, "buckets": buckets}, len(done) + 1)
    return len(files)


def stored_reports(spark: SparkSession, store_dir: str, k: int = 10) -> DataFrame:
    """``(report, rank, subject, value)``: the four order reports over all finished runs of a store.

    1 counts events by kind, 2 lists the longest fully logged orders, 3 the slowest shipments and 4 the busiest customers.
    """
    log = CommitLog(spark, store_dir)
    done = log.records()
    read = lambda name: (spark.read.schema(TABLES[name][1]).parquet(f"{log.folder}/{done[-1]['run']}/{name}") if done
                         else spark.createDataFrame([], TABLES[name][1]))
    orders = read("orders")
    tables = [(read("kinds"), "eventName", "event_count", len(S.EVENT_NAMES)),
              (O.spans(orders, "created", "completed").where("event_count = 5"), "orderId", "days", k),
              (O.spans(orders, "approved", "shipped").where("event_count in (4, 5)"), "orderId", "days", k),
              (read("customers"), "customerId", "event_count", k)]

    def report(number: int, rows: DataFrame, subject: str, value: str, limit: int) -> DataFrame:
        ranked = top_k(rows.select(subject, value), [F.col(value).desc(), F.col(subject)], limit)
        return ranked.select(F.lit(number).alias("report"), F.col("rank").cast("int").alias("rank"),
                             F.col(subject).alias("subject"), F.col(value).cast("long").alias("value"))
    return reduce(DataFrame.union, [report(i, *table) for i, table in enumerate(tables, 1)])
