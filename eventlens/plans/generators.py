"""Jobs that write order events and clickstreams as text, and generate reproducible inputs.

Outputs go to a fresh folder under the session's shared checkpoint folder
(``spark.checkpoint.dir``), so every executor can reach them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.plans.orders import json_events, log_events
from eventlens.session import new_run_dir, read_table, use_utc
from eventlens.sources import sinks, synth

SEED = 42
CLICKSTREAM_START = dt.datetime(2024, 2, 26)
ORDERS_START = dt.datetime(2024, 2, 26)


def write_order_log(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Append the JSON feed's events to a folder as order-log text lines."""
    out = out_dir or new_run_dir(spark, "order-log")
    return sinks.write_order_log(json_events(spark, base_dir), out)


def write_order_json(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Append the text log's events to a folder as JSON lines."""
    out = out_dir or new_run_dir(spark, "order-json")
    return sinks.write_order_json(log_events(spark, base_dir), out)


def generate_order_events(spark: SparkSession, base_dir: str, n_orders: int | None = None,
                          seed: int = SEED, out_dir: str | None = None) -> DataFrame:
    """Generate order lifecycles for the JSON feed's customers and write them as log and JSON lines.

    Without ``n_orders``, as many orders as the feed holds.
    """
    events = json_events(spark, base_dir)
    if n_orders is None:
        n_orders = events.select(F.count_distinct("orderId")).first()[0]
    generated = synth.generate_order_events(spark, events, n_orders, seed, ORDERS_START)
    out = out_dir or new_run_dir(spark, "generated-orders")
    sinks.write_order_log(generated, f"{out}/log")
    sinks.write_order_json(generated, f"{out}/json")
    return generated


def generate_clickstream(spark: SparkSession, base_dir: str, seed: int = SEED,
                         out_dir: str | None = None) -> DataFrame:
    """A stand-in clickstream as large as ``visit_lines``, written as visit and purchase text."""
    use_utc(spark)
    n_visits = read_table(spark, base_dir, "visit_lines").count()
    rows = synth.generate_clickstream(spark, n_visits, seed, CLICKSTREAM_START)
    out = out_dir or new_run_dir(spark, "clickstream")
    sinks.write_clickstream(rows, f"{out}/visits", f"{out}/purchases")
    return rows
