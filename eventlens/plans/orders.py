"""Order-lifecycle jobs over the order-event text log and the JSON-lines feed.

Inputs: ``order_log_lines`` (``line_id``, ``line``) and ``order_json_lines``
(``line_id``, ``json``).  Each job decodes its feed with the declared event
schema (rejected lines set aside, see ``decode_order_log_rejects``) and returns
one report.  The session zone is set to UTC: payload times are UTC instants.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens import schemas as S
from eventlens.operators import orders as O
from eventlens.operators import order_store, sales
from eventlens.operators.drift import payload_drift
from eventlens.session import new_run_dir, read_lines, stored, use_utc
from eventlens.sources.orderlog import decode_order_json as _decode_json
from eventlens.sources.orderlog import decode_order_log as _decode_log
from eventlens.sources.orderlog import decode_cancellations, log_payloads, raw_order_ids


# What the reports read of an event; the decoders build nothing else for them.
MILESTONE_FIELDS = ("orderId", "eventName", *S.DATE_FIELDS)
FULFILMENT_FIELDS = ("orderId", "createdDate", "completedDate")
SHIPMENT_FIELDS = ("orderId", "approvedDate", "shippedDate")


def log_events(spark: SparkSession, base_dir: str, fields=S.EVENT_COLUMNS) -> DataFrame:
    use_utc(spark)
    return _decode_log(read_lines(spark, base_dir, "order_log_lines"), fields=fields).rows


def json_events(spark: SparkSession, base_dir: str, fields=S.EVENT_COLUMNS, zone: str = "UTC") -> DataFrame:
    use_utc(spark)
    return _decode_json(read_lines(spark, base_dir, "order_json_lines"), zone=zone, fields=fields).rows


def decode_order_log(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Canonical events decoded from the text log, one per event line.

    The events and the rejected lines are written as tables to ``out_dir`` or a new shared folder.
    """
    use_utc(spark)
    return stored(_decode_log(read_lines(spark, base_dir, "order_log_lines")), out_dir)


def decode_order_log_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Event lines of the text log that could not be decoded, with the reason."""
    use_utc(spark)
    return _decode_log(read_lines(spark, base_dir, "order_log_lines")).rejects


def decode_order_json(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Canonical events decoded from the JSON-lines feed, one per kept line.

    The events and the rejected lines are written as tables to ``out_dir`` or a new shared folder.
    """
    use_utc(spark)
    return stored(_decode_json(read_lines(spark, base_dir, "order_json_lines")), out_dir)


def decode_order_json_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return _decode_json(read_lines(spark, base_dir, "order_json_lines")).rejects


def order_event_counts_text(spark: SparkSession, base_dir: str) -> DataFrame:
    return O.event_counts(log_events(spark, base_dir, ["eventName"]), ascending=False)


def order_event_counts_json(spark: SparkSession, base_dir: str) -> DataFrame:
    return O.event_counts(json_events(spark, base_dir, ["eventName"]), ascending=True)


def longest_orders_text(spark: SparkSession, base_dir: str) -> DataFrame:
    return O.longest_orders(log_events(spark, base_dir, FULFILMENT_FIELDS), gate="event_count")


def longest_orders_json(spark: SparkSession, base_dir: str) -> DataFrame:
    return O.longest_orders(json_events(spark, base_dir, FULFILMENT_FIELDS), gate="non_negative")


def longest_orders_warsaw(spark: SparkSession, base_dir: str) -> DataFrame:
    """Report 2 on the JSON feed with payload times read as Europe/Warsaw wall time."""
    return O.longest_orders(json_events(spark, base_dir, FULFILMENT_FIELDS, zone="Europe/Warsaw"), gate="non_negative")


def slowest_shipments_text(spark: SparkSession, base_dir: str) -> DataFrame:
    return O.slowest_shipments(log_events(spark, base_dir, SHIPMENT_FIELDS), gate="event_count")


def slowest_shipments_json(spark: SparkSession, base_dir: str) -> DataFrame:
    return O.slowest_shipments(json_events(spark, base_dir, SHIPMENT_FIELDS), gate="non_negative")


def top_customers_text(spark: SparkSession, base_dir: str) -> DataFrame:
    return O.top_customers(log_events(spark, base_dir, ["customerId"]))


def top_customers_json(spark: SparkSession, base_dir: str) -> DataFrame:
    return O.top_customers(json_events(spark, base_dir, ["customerId"]))


def union_order_feeds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events of both feeds in one table, tagged with their feed; every row kept."""
    text = log_events(spark, base_dir).select(F.lit("text").alias("feed"), *S.EVENT_COLUMNS)
    js = json_events(spark, base_dir).select(F.lit("json").alias("feed"), *S.EVENT_COLUMNS)
    return text.unionByName(js)


def order_lifecycle_facts(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """One row per order, written as a table to ``out_dir`` or a new shared folder."""
    facts = O.order_facts(log_events(spark, base_dir))
    out_dir = out_dir or new_run_dir(spark, "order-facts")
    facts.write.mode("overwrite").parquet(f"{out_dir}/orders")
    return spark.read.parquet(f"{out_dir}/orders")


def order_stage_durations(spark: SparkSession, base_dir: str) -> DataFrame:
    return O.order_stage_durations(log_events(spark, base_dir, MILESTONE_FIELDS))


def order_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    return O.order_funnel(log_events(spark, base_dir, ["orderId", "eventName"]))


def open_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    return O.open_orders(log_events(spark, base_dir, ["line_id", "orderId", "eventName", "customerId", "createdDate"]))


def orders_missing_created(spark: SparkSession, base_dir: str) -> DataFrame:
    return O.orders_missing_created(log_events(spark, base_dir, MILESTONE_FIELDS))


def order_sequence_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    return O.order_sequence_anomalies(log_events(spark, base_dir, MILESTONE_FIELDS))


def duplicate_order_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return O.duplicate_events(log_events(spark, base_dir))


def category_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    return O.category_revenue(log_events(spark, base_dir))


def customer_order_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return O.customer_order_summary(log_events(spark, base_dir))


def daily_event_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return O.daily_event_counts(log_events(spark, base_dir, MILESTONE_FIELDS))


def shipping_delay_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    return O.shipping_delay_histogram(log_events(spark, base_dir, SHIPMENT_FIELDS))


def approx_distinct_customers_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    return O.approx_distinct_customers_daily(log_events(spark, base_dir, ["eventName", "customerId", "createdDate"]))


def approx_fulfilment_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return O.approx_fulfilment_percentiles(log_events(spark, base_dir, MILESTONE_FIELDS))


def canonical_order_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return O.canonical_order_ids(raw_order_ids(read_lines(spark, base_dir, "order_log_lines")))


def order_log_write_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per event kind: how long after the event's own date its log line was written."""
    use_utc(spark)
    rows = _decode_log(read_lines(spark, base_dir, "order_log_lines"), header_time=True).rows
    return O.write_lag(rows)


def order_cancellations(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often each cancelled order was cancelled, and how long after its creation first."""
    use_utc(spark)
    cancelled = (decode_cancellations(read_lines(spark, base_dir, "order_log_lines")).groupBy("orderId")
                 .agg(F.count("*").alias("cancellations"), F.min("cancelled").alias("cancelled")))
    created = (log_events(spark, base_dir, ["orderId", "createdDate"])
               .groupBy("orderId").agg(F.min("createdDate").alias("created")))
    return cancelled.join(created, "orderId", "left").select(
        "orderId", "cancellations", "cancelled", "created",
        (F.unix_millis("cancelled") - F.unix_millis("created")).alias("to_cancel_ms"))


def item_sales(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every item ordered in either feed, written as a table split by day to ``out_dir`` or a new shared folder."""
    sold = sales.item_sales(union_order_feeds(spark, base_dir))
    path = f"{out_dir or new_run_dir(spark, 'item-sales')}/sales"
    by_day = sold.withColumn("day", F.to_date("ordered"))
    # A busy day is split over several tasks, quiet ones share a task.
    by_day.hint("rebalance", "day").write.mode("overwrite").partitionBy("day").parquet(path)
    return spark.read.schema(by_day.schema).parquet(path).select(sold.columns)


def customer_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    return sales.customer_retention(log_events(spark, base_dir))


def daily_order_backlog(spark: SparkSession, base_dir: str) -> DataFrame:
    return sales.daily_backlog(log_events(spark, base_dir))


def order_reports(spark: SparkSession, log_dir: str, reports=(1, 2, 3, 4), out_dir: str | None = None,
                  stored_events: bool = False) -> DataFrame:
    """Any of the four order reports over a folder of raw text logs, which is decoded once.

    1 counts events by kind, 2 lists the longest orders, 3 the slowest shipments
    and 4 the busiest customers.  Events and rejected lines are stored in
    ``out_dir`` or a new shared folder; with ``stored_events``, ``log_dir`` is such
    a folder's ``rows`` from an earlier run.
    """
    use_utc(spark)
    if stored_events:
        events = spark.read.parquet(log_dir)
    else:
        lines = spark.read.text(log_dir).select(F.monotonically_increasing_id().alias("line_id"), F.col("value").alias("line"))
        events = stored(_decode_log(lines), out_dir)
    counts = O.top_k(O.event_counts(events), [F.col("count").desc(), F.col("eventName")], len(S.EVENT_NAMES))
    tables = {1: (counts, "eventName", "count"), 2: (O.longest_orders(events), "orderId", "days"),
              3: (O.slowest_shipments(events), "orderId", "days"), 4: (O.top_customers(events), "customerId", "count")}
    chosen = [tables[n][0].select(F.lit(n).alias("report"), F.col("rank").cast("int").alias("rank"),
                                  F.col(tables[n][1]).alias("subject"), F.col(tables[n][2]).cast("long").alias("value"))
              for n in sorted(set(reports))]
    return reduce(DataFrame.union, chosen)


def update_order_reports(spark: SparkSession, log_dir: str, store_dir: str) -> DataFrame:
    """The four order reports over all text logs that have ever reached ``log_dir``; only new files are decoded.

    ``store_dir`` keeps what earlier runs found.  See ``eventlens.operators.order_store``.
    """
    use_utc(spark)
    order_store.add_new_files(spark, log_dir, store_dir, _decode_log)
    return order_store.stored_reports(spark, store_dir)


def order_payload_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fields and types in both feeds' payloads by event kind and day, and whether a field is new or seen for the last time."""
    use_utc(spark)
    text = log_payloads(read_lines(spark, base_dir, "order_log_lines")).select(F.lit("text").alias("feed"), "payload")
    feed = read_lines(spark, base_dir, "order_json_lines").select(F.lit("json").alias("feed"), F.col("json").alias("payload"))
    return payload_drift(text.union(feed))
