"""Decoded events, field by field, against independent DuckDB and Python computations."""

import datetime as dt
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql import functions as F

from eventlens.operators.orders import basket_value
from eventlens.plans import orders as P
from eventlens.plans.oracles import JSON_EVENTS_CTE, LOG_EVENTS_CTE
from eventlens.testing import duckdb_rows, same_rows, spark_rows

DATES = ["createdDate", "validatedDate", "approvedDate", "shippedDate", "completedDate"]
FLAT_SQL = ("SELECT line_id, id, eventName, status, orderId, customerId, len(items) AS n_items, "
            "list_sum(list_transform(items, lambda x: coalesce(x.quantity * x.price, 0.0))) AS value, "
            + ", ".join(DATES) + " FROM events")


def flat(df):
    return df.select("line_id", "id", "eventName", "status", "orderId", "customerId",
                     F.size("items").alias("n_items"), basket_value(F.col("items")).alias("value"), *DATES)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_text_log_events(spark, data_root, scale):
    base = f"{data_root}/{scale}"
    ok, msg = same_rows(spark_rows(flat(P.decode_order_log(spark, base))),
                        duckdb_rows(base, f"WITH {LOG_EVENTS_CTE} {FLAT_SQL}"))
    assert ok, msg


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_json_feed_events(spark, data_root, scale):
    base = f"{data_root}/{scale}"
    ok, msg = same_rows(spark_rows(flat(P.decode_order_json(spark, base))),
                        duckdb_rows(base, f"WITH {JSON_EVENTS_CTE} {FLAT_SQL}"))
    assert ok, msg


def test_union_keeps_both_feeds(spark, data_root):
    base = f"{data_root}/sf0.01"
    u = P.union_order_feeds(spark, base)
    counts = {r["feed"]: r["count"] for r in u.groupBy("feed").count().collect()}
    assert counts == {"text": P.decode_order_log(spark, base).count(),
                      "json": P.decode_order_json(spark, base).count()}


def warsaw(utc_wall: dt.datetime) -> dt.datetime:
    """Read a wall time as Europe/Warsaw (gap: forward by its length; overlap: earlier instant)."""
    local = utc_wall.replace(tzinfo=ZoneInfo("Europe/Warsaw"), fold=0)
    return local.astimezone(dt.timezone.utc).replace(tzinfo=None)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_warsaw_report_matches_zoneinfo(spark, data_root, scale):
    base = f"{data_root}/{scale}"
    rows = P.decode_order_json(spark, base).select("orderId", "createdDate", "completedDate").collect()
    created, completed = {}, {}
    for r in rows:
        for d, store in ((r["createdDate"], created), (r["completedDate"], completed)):
            if d is not None:
                t = warsaw(d)
                store[r["orderId"]] = min(t, store.get(r["orderId"], t))
    spans = []
    for o in created.keys() & completed.keys():
        ms = (completed[o] - created[o]) // dt.timedelta(milliseconds=1)
        days = int(ms / 86_400_000) if ms >= 0 else -int(-ms / 86_400_000)
        if days >= 0:
            spans.append((-days, o))
    want = [(i + 1, o, -d) for i, (d, o) in enumerate(sorted(spans)[:10])]
    got = [tuple(r) for r in P.longest_orders_warsaw(spark, base).collect()]
    assert got == want
