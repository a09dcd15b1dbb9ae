"""Streaming visit-before-purchase counts over two arriving line folders.

Visits and purchases may arrive in any relative order: a visit can land after
a purchase it precedes in time.  State is kept in two levels, so that a busy key's history isn't
rewritten with every batch:

* for each (clientId, productId, day), how many visits and purchases fell on each second;
* for each (clientId, productId), in a row without a day, how many fell on each day.

The first gives the pairs within a day, the second those across days.  Both are counts of distinct
values, which Spark aggregates for all keys at once.  A day has at most 86,400 seconds, however hot its
key.  Changed totals upsert into the output table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventlens.operators.clickstream import KEY, SECONDS_PER_DAY
from eventlens.sources.clickstream import parse_purchase_lines, parse_visit_lines
from eventlens.streaming.upsert import BATCH_COL, batch_writer, read_latest

LINES_SCHEMA = "line_id bigint, line string"
OUTPUT = "clientId string, productId string, visits_before bigint"
PARTS = "clientId string, productId string, day bigint, pairs bigint"
# Frequent-item counts are exact while there are no more different values than this: each second, or day, of both kinds.
VALUES = 2 * SECONDS_PER_DAY


def _pairs(counts: Column) -> Column:
    """Purchases times earlier visits, from ``(item, count)`` of 2 * time, plus 1 for visits.

    In this order the purchases of a time come before its visits, so equal times don't pair.
    """
    def step(seen, c):
        visits, pairs, count = seen["visits"], seen["pairs"], c["count"].cast("long")
        is_visit = c["item"] % 2 != 0
        return F.struct(F.when(is_visit, visits + count).otherwise(visits).alias("visits"),
                        F.when(is_visit, pairs).otherwise(pairs + count * visits).alias("pairs"))

    start = F.struct(F.lit(0).cast("long").alias("visits"), F.lit(0).cast("long").alias("pairs"))
    by_time = F.sort_array(F.transform(counts, lambda c: F.struct(c["item"].alias("item"), c["count"].alias("count"))))
    return F.aggregate(by_time, start, step, lambda seen: seen["pairs"])


def pairs_by_part(events: DataFrame) -> DataFrame:
    """``(clientId, productId, day, pairs)`` of ``events (clientId, productId, t, is_visit)``.

    Pairs within each day, and in a row without a day those across days.
    """
    day, kind = F.floor(F.col("t") / SECONDS_PER_DAY), F.col("is_visit").cast("long")
    parts = F.array(F.struct(day.alias("day"), (F.pmod("t", F.lit(SECONDS_PER_DAY)) * 2 + kind).alias("value")),
                    F.struct(F.lit(None).cast("long").alias("day"), (day * 2 + kind).alias("value")))
    return (events.select(*KEY, F.inline(parts)).groupBy(*KEY, "day")
            .agg(F.expr(f"approx_top_k(value, {VALUES}, {VALUES})").alias("counts"))
            .select(*KEY, "day", _pairs(F.col("counts")).alias("pairs")))


def _totals_writer(spark: SparkSession, parts_dir: str, out_dir: str):
    """A ``foreachBatch`` function that stores the changed parts, and then the totals of their keys."""
    write_parts, write_totals = batch_writer(parts_dir), batch_writer(out_dir)

    def write(batch: DataFrame, batch_id: int) -> None:
        write_parts(batch.where("pairs > 0"), batch_id)
        changed = spark.read.schema(PARTS).parquet(f"{parts_dir}/{BATCH_COL}={batch_id}").select(*KEY).distinct()
        parts = read_latest(spark, parts_dir, [*KEY, "day"], PARTS).join(changed, KEY, "left_semi")
        write_totals(parts.groupBy(*KEY).agg(F.sum("pairs").alias("visits_before")), batch_id)

    return write


def visits_before_purchase_stream(spark: SparkSession, visit_dir: str, purchase_dir: str,
                                  out_dir: str, checkpoint_dir: str, rejects_dir: str | None = None,
                                  files_per_batch: int | None = None,
                                  available_now: bool = True) -> list[StreamingQuery]:
    """Start the queries; pair totals upsert into ``out_dir`` by (clientId, productId)."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")

    def lines(path):
        return (spark.readStream.schema(LINES_SCHEMA)
                .options(**({"maxFilesPerTrigger": files_per_batch} if files_per_batch else {})).parquet(path))

    visits = parse_visit_lines(lines(visit_dir))
    purchases = parse_purchase_lines(lines(purchase_dir))
    sec = F.unix_seconds(F.col("date"))
    events = (visits.rows.select("clientId", "productId", sec.alias("t"), F.lit(True).alias("is_visit"))
              .unionByName(purchases.rows.select("clientId", "productId", sec.alias("t"),
                                                 F.lit(False).alias("is_visit"))))

    def trig(w):
        return w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")

    queries = [trig(pairs_by_part(events).writeStream.outputMode("update")
                    .foreachBatch(_totals_writer(spark, f"{checkpoint_dir}/pairs-by-part", out_dir))
                    .option("checkpointLocation", f"{checkpoint_dir}/pairs")).start()]
    if rejects_dir:
        for name, parsed in (("visits", visits), ("purchases", purchases)):
            queries.append(trig(parsed.rejects.writeStream.format("parquet")
                                .option("path", f"{rejects_dir}/{name}")
                                .option("checkpointLocation", f"{checkpoint_dir}/rejects-{name}")).start())
    return queries


def read_visits_before_purchase(spark: SparkSession, out_dir: str):
    return read_latest(spark, out_dir, KEY, OUTPUT)
