"""Order-event decoding and reports on small hand-made logs.

All ids, customers and lines below are made up for the test.
"""

import datetime as dt
import json

from pyspark.sql import functions as F

from eventlens.operators import orders as O
from eventlens.sources.orderlog import decode_order_json, decode_order_log


def uid(n: int, prefix: str = "0000") -> str:
    return f"{prefix}{n:04x}-0000-4000-8000-{n:012x}"


def payload(event, n, order, date_field=None, date=None, **extra):
    body = {"id": uid(n, "e000"), "orderId": order, "eventName": event, "status": event[5:].upper()}
    if date_field:
        body[date_field] = date
    body.update(extra)
    return json.dumps(body)


def line(name, body, ts="2024-01-01 00:00:00.000", thread="thread-1"):
    return f"{ts} INFO 4711 --- [{thread}] {name}:{body}"


STAGES = [("OrderCreated", "createdDate"), ("OrderValidated", "validatedDate"),
          ("OrderApproved", "approvedDate"), ("OrderShipped", "shippedDate"),
          ("OrderCompleted", "completedDate")]


def lifecycle(order, start, end, first_id, customer=None, items=None):
    """Five events: created at ``start``, completed at ``end``, the middle ones at start."""
    out = []
    for i, (ev, field) in enumerate(STAGES):
        date = end if ev == "OrderCompleted" else start
        extra = {}
        if ev == "OrderCreated":
            extra = {"customerId": customer or uid(99, "c000"), "items": items or []}
        out.append(line(ev, payload(ev, first_id + i, order, field, date, **extra)))
    return out


def table(spark, lines):
    return spark.createDataFrame(list(enumerate(lines)), "line_id bigint, line string")


def test_decode_keeps_known_events_and_sets_aside_bad_payloads(spark):
    a = uid(1, "aaaa")
    lines = [
        line("OrderCreated", payload("OrderCreated", 1, a.upper(), "createdDate", "2024-01-01T10:00:00.000Z",
                                     customerId=uid(7, "cccc").upper(),
                                     items=[{"id": uid(5, "1111"), "quantity": 2, "price": 3.5}])),
        line("OrderValidated", payload("OrderValidated", 2, a, "validatedDate", "2024-01-01T10:05:00.000Z",
                                       createdDate="2024-01-01T09:00:00.000Z")),
        line("OrderCancelled", payload("OrderCancelled", 3, a)),                     # unknown: skipped
        line("OrderShipped", '{"id":"' + uid(4, "e000") + '","orderId":"' + a),     # cut off: rejected
        line("OrderShipped", payload("OrderShipped", 5, "ORD-1", "shippedDate", "2024-01-02T00:00:00.000Z")),
        "2024-01-01 00:00:00.000  INFO 1 --- [main] c.shop.Service : started",         # foreign: skipped
        "garbage " + line("OrderApproved", payload("OrderApproved", 6, a, "approvedDate",
                                                   "2024-01-01T11:00:00.000Z")),   # unanchored match
        "",
    ]
    parsed = decode_order_log(table(spark, lines))
    rows = {r["line_id"]: r for r in parsed.rows.collect()}
    rejects = {r["line_id"]: r["reject_reason"] for r in parsed.rejects.collect()}
    assert sorted(rows) == [0, 1, 6]
    assert rejects == {3: "not_json_object", 4: "bad_uuid"}
    created = rows[0]
    assert created["orderId"] == a and created["customerId"] == uid(7, "cccc")
    assert created["createdDate"] == dt.datetime(2024, 1, 1, 10, 0)
    assert created["items"][0]["quantity"] == 2 and created["items"][0]["price"] == 3.5
    validated = rows[1]
    # Only the event's own date survives; customerId and items only on OrderCreated.
    assert validated["createdDate"] is None and validated["validatedDate"] == dt.datetime(2024, 1, 1, 10, 5)
    assert validated["customerId"] is None and validated["items"] is None


def test_greedy_thread_group_reads_the_last_name(spark):
    a = uid(1, "aaaa")
    # The item description holds '] Note:', so the header's event name becomes 'Note'.
    body = payload("OrderCreated", 1, a, "createdDate", "2024-01-01T00:00:00.000Z",
                   items=[{"id": uid(2, "1111"), "description": "cable [2m] Note: braided"}])
    parsed = decode_order_log(table(spark, [line("OrderCreated", body)]))
    assert parsed.rows.count() == 0 and parsed.rejects.count() == 0


def test_reports_follow_their_gates(spark):
    ids = [uid(i, "bbbb") for i in range(6)]
    lines = []
    lines += lifecycle(ids[0], "2024-01-01T00:00:00.000Z", "2024-01-11T00:00:00.000Z", 100)   # 10 days
    lines += lifecycle(ids[1], "2024-01-03T00:00:00.000Z", "2024-01-01T12:00:00.000Z", 200)   # -1.5 days
    lines += lifecycle(ids[2], "2024-01-01T00:00:00.000Z", "2024-01-01T23:59:59.999Z", 300)   # 24h - 1 ms
    lines += lifecycle(ids[3], "2024-01-01T00:00:00.000Z", "2024-01-31T00:00:00.000Z", 400)[1:]  # no created
    repeated = lifecycle(ids[4], "2024-01-01T00:00:00.000Z", "2024-02-20T00:00:00.000Z", 500)
    lines += repeated + [repeated[0]]                                                            # six events
    lines += lifecycle(ids[5], "2024-01-01T00:00:00.000Z", "2024-01-01T00:00:00.000Z", 600)[:4]  # unfinished
    events = decode_order_log(table(spark, lines)).rows

    text = [(r["rank"], r["orderId"], r["days"]) for r in O.longest_orders(events, gate="event_count").collect()]
    assert text == [(1, ids[0], 10), (2, ids[2], 0), (3, ids[1], -1)]
    sql = [(r["orderId"], r["days"]) for r in O.longest_orders(events, gate="non_negative").collect()]
    assert sql == [(ids[4], 50), (ids[0], 10), (ids[2], 0)]

    ship = {r["orderId"] for r in O.slowest_shipments(events, gate="event_count").collect()}
    assert ship == {ids[0], ids[1], ids[2], ids[3], ids[5]}

    counts = [tuple(r) for r in O.event_counts(events).collect()]
    assert counts == [("OrderApproved", 6), ("OrderCreated", 6), ("OrderShipped", 6),
                      ("OrderValidated", 6), ("OrderCompleted", 5)]
    top = O.top_customers(events).collect()
    assert [(r["rank"], r["count"]) for r in top] == [(1, 6)]


def test_ties_break_on_order_id_and_rank_stops_at_ten(spark):
    lines = []
    for i in range(12):
        lines += lifecycle(uid(11 - i, "dddd"), "2024-01-01T00:00:00.000Z", "2024-01-06T00:00:00.000Z", 100 * i)
    events = decode_order_log(table(spark, lines)).rows
    got = O.longest_orders(events).collect()
    assert [r["rank"] for r in got] == list(range(1, 11))
    assert [r["orderId"] for r in got] == sorted(uid(i, "dddd") for i in range(12))[:10]


def test_order_facts_pick_the_earliest_creation(spark):
    a = uid(1, "aaaa")
    c1, c2 = uid(1, "cccc"), uid(2, "cccc")
    item = {"id": uid(3, "1111"), "quantity": 3, "price": 2.0, "category": "SOFTWARE"}
    lines = [
        line("OrderCreated", payload("OrderCreated", 1, a, "createdDate", "2024-01-02T00:00:00.000Z",
                                     customerId=c2, items=[item, item])),
        line("OrderCreated", payload("OrderCreated", 2, a, "createdDate", "2024-01-01T00:00:00.000Z",
                                     customerId=c1, items=[item])),
        line("OrderShipped", payload("OrderShipped", 3, a, "shippedDate", "2023-12-31T00:00:00.000Z")),
    ]
    events = decode_order_log(table(spark, lines)).rows
    facts = O.order_facts(events).collect()[0]
    assert facts["customerId"] == c1 and facts["item_count"] == 1 and facts["order_value"] == 6.0
    assert facts["event_count"] == 3 and facts["distinct_events"] == 3
    assert facts["last_stage"] == "OrderShipped"
    anomaly = O.order_sequence_anomalies(events).collect()[0]
    assert anomaly["bad_stage"] == "OrderShipped" and anomaly["gap_ms"] == -86_400_000
    summary = O.customer_order_summary(events).collect()
    assert sorted((r["customerId"], r["items"]) for r in summary) == [(c1, 1), (c2, 2)]


def test_json_feed_rejects_bad_dates_and_keeps_every_date(spark):
    a = uid(1, "aaaa")
    rows = [
        payload("OrderShipped", 1, a, "shippedDate", "2024-01-02T00:00:00.000Z",
                approvedDate="2024-01-01T00:00:00.000Z", replayedBy="x"),
        payload("OrderShipped", 2, a, "shippedDate", "2024-13-02T00:00:00.000Z"),
        payload("OrderCreated", 3, a, "createdDate", "2024-01-01T00:00:00.000Z", customerId=None),
        '{"id": 1',
        payload("OrderCancelled", 4, a),
    ]
    df = spark.createDataFrame(list(enumerate(rows)), "line_id bigint, json string")
    parsed = decode_order_json(df)
    got = {r["line_id"]: r for r in parsed.rows.collect()}
    assert sorted(got) == [0, 2]
    assert got[0]["approvedDate"] == dt.datetime(2024, 1, 1) and got[0]["shippedDate"] == dt.datetime(2024, 1, 2)
    assert got[2]["customerId"] is None
    assert {r["line_id"]: r["reject_reason"] for r in parsed.rejects.collect()} == {1: "bad_date", 3: "not_json_object"}


def test_warsaw_wall_time_follows_the_zone_rules(spark):
    a = uid(1, "aaaa")
    rows = [payload("OrderCreated", 1, a, "createdDate", "2024-03-31T02:30:00.000Z"),    # spring-forward gap
            payload("OrderCompleted", 2, a, "completedDate", "2024-10-27T02:30:00.000Z"),  # repeated hour
            payload("OrderApproved", 3, a, "approvedDate", "2024-07-01T12:00:00.000Z")]
    df = spark.createDataFrame(list(enumerate(rows)), "line_id bigint, json string")
    got = {r["eventName"]: r for r in decode_order_json(df, zone="Europe/Warsaw").rows.collect()}
    # Gap: 02:30 does not exist and moves forward one hour to 03:30 CEST = 01:30 UTC.
    assert got["OrderCreated"]["createdDate"] == dt.datetime(2024, 3, 31, 1, 30)
    # Repeated hour: the earlier instant, at the summer offset (+02:00).
    assert got["OrderCompleted"]["completedDate"] == dt.datetime(2024, 10, 27, 0, 30)
    assert got["OrderApproved"]["approvedDate"] == dt.datetime(2024, 7, 1, 10, 0)


def test_funnel_always_has_five_stages(spark):
    lines = lifecycle(uid(1, "aaaa"), "2024-01-01T00:00:00.000Z", "2024-01-02T00:00:00.000Z", 1)[:2]
    funnel = O.order_funnel(decode_order_log(table(spark, lines)).rows).collect()
    assert [(r["stage"], r["orders"], r["share"]) for r in funnel] == [
        (1, 1, 1.0), (2, 1, 1.0), (3, 0, 0.0), (4, 0, 0.0), (5, 0, 0.0)]
    empty = O.order_funnel(decode_order_log(table(spark, ["x"])).rows).collect()
    assert [(r["orders"], r["share"]) for r in empty] == [(0, None)] * 5


def test_duplicates_tell_replays_from_conflicts(spark):
    a = uid(1, "aaaa")
    same = line("OrderApproved", payload("OrderApproved", 1, a, "approvedDate", "2024-01-01T00:00:00.000Z"))
    other = line("OrderApproved", payload("OrderApproved", 2, a, "approvedDate", "2024-01-01T00:00:00.000Z"))
    conflict = line("OrderApproved", payload("OrderApproved", 2, a, "approvedDate", "2024-01-05T00:00:00.000Z"))
    events = decode_order_log(table(spark, [same, same, other, conflict])).rows
    got = {r["id"]: (r["occurrences"], r["order_ids"], r["identical"]) for r in O.duplicate_events(events).collect()}
    assert got == {uid(1, "e000"): (2, 1, True), uid(2, "e000"): (2, 1, False)}
    assert events.where(F.col("id").isNull()).count() == 0


def test_write_lag_compares_header_clock_with_event_date(spark):
    a = uid(1, "aaaa")
    lines = [
        line("OrderCreated", payload("OrderCreated", 1, a, "createdDate", "2024-01-01T00:00:00.000Z"),
             ts="2024-01-01 00:00:00.250"),
        line("OrderShipped", payload("OrderShipped", 2, a, "shippedDate", "2024-01-01T00:00:00.000Z"),
             ts="2024-01-03 00:00:00.000"),
        line("OrderShipped", payload("OrderShipped", 3, a, "shippedDate", "2024-01-01T00:00:01.000Z"),
             ts="2024-01-01 00:00:00.000"),
    ]
    rows = decode_order_log(table(spark, lines), header_time=True).rows
    assert rows.columns[-1] == "logged_at"
    got = {r["eventName"]: tuple(r)[1:] for r in O.write_lag(rows).collect()}
    assert got["OrderCreated"] == (1, 0, 0, 250, 250)
    assert got["OrderShipped"][:3] == (2, 1, 1) and got["OrderShipped"][4] == 2 * 86_400_000
