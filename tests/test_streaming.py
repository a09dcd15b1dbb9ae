"""Streaming jobs equal their batch counterparts after arrivals in pieces and a restart.

Lines are made up for the test.
"""

import datetime as dt
import json


from eventlens.operators import clickstream as C
from eventlens.operators import orders as O
from eventlens.sources.clickstream import parse_purchase_lines, parse_visit_lines
from eventlens.sources.orderlog import decode_order_log
from eventlens.streaming import clickstream as SC
from eventlens.streaming import orders as SO
from eventlens.streaming.upsert import compact


def uid(n):
    return f"00000000-0000-4000-8000-{n:012d}"


def order_lines():
    out = []
    names = ["OrderCreated", "OrderValidated", "OrderApproved", "OrderShipped", "OrderCompleted"]
    fields = ["createdDate", "validatedDate", "approvedDate", "shippedDate", "completedDate"]
    for o in range(30):
        for s in range(1 + o % 5):
            body = {"id": uid(1000 * o + s), "orderId": uid(o), "eventName": names[s], "status": "X",
                    fields[s]: f"2024-01-{1 + s + o % 3:02d}T0{s}:00:00.000Z"}
            if s == 0:
                body.update(customerId=uid(90 + o % 4), items=[{"id": uid(5000 + o), "quantity": 1 + o % 3,
                                                               "price": 2.5}])
            out.append(f"2024-01-01 00:00:00.000 INFO 1 --- [t] {names[s]}:{json.dumps(body)}")
    out += ["junk", out[3], "2024-01-01 00:00:00.000 INFO 1 --- [t] OrderShipped:{\"id\":"]
    # Late events: an order's completion arrives last.
    return out[::-1]


def land(spark, folder, rows, start):
    df = spark.createDataFrame([(start + i, r) for i, r in enumerate(rows)], "line_id bigint, line string")
    df.coalesce(1).write.mode("append").parquet(folder)


def test_order_streams_survive_a_restart(spark, tmp_path):
    lines = order_lines()
    src, half = f"{tmp_path}/in", len(lines) // 2
    land(spark, src, lines[:half], 0)
    for _ in range(2):
        SO.run_until_idle(SO.order_event_counts_stream(spark, src, f"{tmp_path}/counts", f"{tmp_path}/ck1",
                                                       f"{tmp_path}/rj1"))
        SO.run_until_idle(SO.order_facts_stream(spark, src, f"{tmp_path}/facts", f"{tmp_path}/ck2"))
        if half:
            land(spark, src, lines[half:], half)
            half = 0
    batch = decode_order_log(spark.createDataFrame(list(enumerate(lines)), "line_id bigint, line string")).rows
    want = sorted(tuple(r) for r in O.event_counts(batch).collect())
    assert sorted(tuple(r) for r in SO.read_event_counts(spark, f"{tmp_path}/counts").collect()) == want
    facts = SO.read_order_facts(spark, f"{tmp_path}/facts")
    expect = O.order_facts(batch)
    assert facts.exceptAll(expect.select(facts.columns)).count() == 0
    assert expect.select(facts.columns).exceptAll(facts).count() == 0
    assert spark.read.parquet(f"{tmp_path}/rj1").count() == 1
    compact(spark, f"{tmp_path}/facts", ["orderId"], f"{tmp_path}/facts-snapshot")
    snapshot = spark.read.parquet(f"{tmp_path}/facts-snapshot")
    assert snapshot.exceptAll(facts).count() == 0 and facts.exceptAll(snapshot).count() == 0


def test_visit_stream_accepts_visits_after_their_purchases(spark, tmp_path):
    t0 = dt.datetime(2024, 1, 1)
    fmt = lambda t: t.strftime("%d.%m.%Y %H:%M:%S")
    visits = [f"{fmt(t0 + dt.timedelta(seconds=3700 * i))} c{i % 3} p{i % 2}" for i in range(200)]
    purchases = [f"{fmt(t0 + dt.timedelta(seconds=5300 * i))} c{i % 3} p{i % 2} x{i}" for i in range(80)]
    purchases += ["bad line", purchases[0]]
    vdir, pdir = f"{tmp_path}/v", f"{tmp_path}/p"
    land(spark, pdir, purchases, 0)
    land(spark, vdir, visits[100:], 100)
    args = (vdir, pdir, f"{tmp_path}/out", f"{tmp_path}/ck", f"{tmp_path}/rj")
    SO.run_until_idle(SC.visits_before_purchase_stream(spark, *args))
    land(spark, vdir, visits[:100], 0)
    SO.run_until_idle(SC.visits_before_purchase_stream(spark, *args))
    got = sorted(tuple(r) for r in SC.read_visits_before_purchase(spark, f"{tmp_path}/out").collect())
    v = parse_visit_lines(spark.createDataFrame(list(enumerate(visits)), "line_id bigint, line string")).rows
    p = parse_purchase_lines(spark.createDataFrame(list(enumerate(purchases)), "line_id bigint, line string")).rows
    assert got == sorted(tuple(r) for r in C.visits_before_purchase(v, p).collect())
    assert spark.read.parquet(f"{tmp_path}/rj/purchases").count() == 1


def test_visit_stream_counts_all_keys_in_built_in_aggregates(spark, tmp_path):
    # Crowded seconds, several days, times before 1970, and batches of one file each.
    at = lambda i: (dt.datetime(1969, 12, 30) + dt.timedelta(seconds=i * 40_000 % 400_000)).strftime("%d.%m.%Y %H:%M:%S")
    visits, purchases = [f"{at(i)} c{i % 2} p" for i in range(300)], [f"{at(3 * i)} c{i % 2} p x{i}" for i in range(100)]
    vdir, pdir = f"{tmp_path}/v", f"{tmp_path}/p"
    for i in range(0, 300, 150):
        land(spark, vdir, visits[i:i + 150], i)
    land(spark, pdir, purchases, 0)
    queries = SC.visits_before_purchase_stream(spark, vdir, pdir, f"{tmp_path}/out", f"{tmp_path}/ck", files_per_batch=1)
    SO.run_until_idle(queries)
    # An operator that calls Python for each key is too slow for millions of keys.
    assert {o["operatorName"] for q in queries for o in q.lastProgress["stateOperators"]} == {"stateStoreSave"}
    v = parse_visit_lines(spark.createDataFrame(list(enumerate(visits)), "line_id bigint, line string")).rows
    p = parse_purchase_lines(spark.createDataFrame(list(enumerate(purchases)), "line_id bigint, line string")).rows
    want = sorted(tuple(r) for r in C.visits_before_purchase(v, p).collect())
    assert want and sorted(tuple(r) for r in SC.read_visits_before_purchase(spark, f"{tmp_path}/out").collect()) == want


def test_command_line_stream(spark, tmp_path):
    from eventlens import jobs
    land(spark, f"{tmp_path}/in", order_lines(), 0)
    jobs.run_stream(spark, "stream_order_event_counts", f"{tmp_path}/in", f"{tmp_path}/out", f"{tmp_path}/ck")
    got = SO.read_event_counts(spark, f"{tmp_path}/out/counts").collect()
    assert sum(r["count"] for r in got) == 30 * 3 + 1
