"""Daily exports of order events, and the fields of their payloads.  Payloads in the drift test are made up."""

import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from eventlens.operators.drift import payload_drift
from eventlens.plans.orders import union_order_feeds
from eventlens.schemas import EVENT_COLUMNS
from eventlens.sources.commits import CommitLog
from eventlens.sources.daily_export import export_days, read_export
from eventlens.sources.orderlog import decode_order_json


def test_export_replaces_whole_days_only(spark, data_root, tmp_path):
    events = union_order_feeds(spark, f"{data_root}/sf0.001").persist()
    folder = f"{tmp_path}/export"
    assert read_export(spark, folder).count() == 0
    export_days(events, folder)
    lines = read_export(spark, folder)
    assert lines.count() == events.count() == lines.select("feed", "line_id").distinct().count()
    for feed in ("text", "json"):
        back = decode_order_json(lines.where(F.col("feed") == feed)).rows
        want = events.where(F.col("feed") == feed).select(EVENT_COLUMNS)
        assert back.count() == want.count() and back.exceptAll(want).count() == 0
    days = Counter(r["day"] for r in lines.collect())
    (first, n), (second, m) = [(d, n) for d, n in days.most_common(2)]
    part = events.where("line_id % 2 = 0")
    export_days(part, folder, [first])
    again = Counter(r["day"] for r in read_export(spark, folder).collect())
    assert 0 < again[first] < n and {d: c for d, c in again.items() if d != first} == {d: c for d, c in days.items() if d != first}
    broken = events.withColumn("id", F.when(F.col("line_id") > 50, F.raise_error(F.lit("stopped"))).otherwise(F.col("id")))
    with pytest.raises(Exception, match="stopped"):
        export_days(broken, folder, [second])
    assert Counter(r["day"] for r in read_export(spark, folder).collect()) == again
    export_days(events.where("false"), folder, [second, None])
    assert not {second, None} & {r["day"] for r in read_export(spark, folder).collect()}
    assert len(CommitLog(spark, folder).records()) == 3
    events.unpersist()


def test_payload_drift(spark):
    made = lambda day, **more: json.dumps({"eventName": "OrderCreated", "createdDate": f"2024-03-{day:02d}T23:59:59.999Z", **more})
    payloads = [made(1, a=1), made(1, a=2.5, items=[{"price": 1}, {"price": None}, [True]]), made(2, a="x"), made(3, a=1),
                made(3, a=1) + " {}", '{"a": 1, "a": 2}', '{"a": NaN}', "[1]", "", None, '{"eventName": 5, "b": {"c": {}}}']
    table = spark.createDataFrame([("text", p) for p in payloads], "feed string, payload string")
    rows = {(str(r["day"]), r["path"], r["type"]): (r["events"], r["is_first"], r["is_last"]) for r in payload_drift(table).collect()}
    assert rows["2024-03-01", "a", "number"] == (2, True, False) and rows["2024-03-03", "a", "number"] == (1, False, True)
    assert rows["2024-03-02", "a", "string"] == (1, True, True)
    assert {k[1:]: v for k, v in rows.items() if "[]" in k[1]} == {
        ("items[]", "object"): (1, True, True), ("items[]", "array"): (1, True, True), ("items[][]", "boolean"): (1, True, True),
        ("items[].price", "number"): (1, True, True), ("items[].price", "null"): (1, True, True)}
    assert {k[1:]: v for k, v in rows.items() if k[0] == "None"} == {
        ("eventName", "number"): (1, False, False), ("b", "object"): (1, False, False), ("b.c", "object"): (1, False, False)}
