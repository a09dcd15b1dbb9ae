"""Lines at the edge of their formats, with results worked out by hand; all lines are made up for the tests."""

import json

import pytest
from pyspark.sql import functions as F

from eventlens import jobs
from eventlens.operators.aggregates import register_average
from eventlens.operators.relational import salted_join
from eventlens.plans import orders
from eventlens.sources.orderlog import decode_order_json, decode_order_log
from eventlens.sources.people import scan_delimited, scan_people_json
from eventlens.sources.sinks import write_order_log
from tests.conftest import plan_text, write_table

ID = "0a1b2c3d-0000-4000-8000-00000000000"
EVENT = f'{{"id":"{ID}1","orderId":"{ID}2","eventName":"OrderShipped","status":"OK"%s}}'


def lines(spark, texts, col="line"):
    return spark.createDataFrame(list(enumerate(texts)), f"line_id bigint, {col} string")


def test_ages_of_any_length(spark):
    parsed = scan_delimited(lines(spark, ["A, 0000000000000000000025", "B, 99999999999999999999", "C, 7\n", "D, +8"]))
    assert {r["name"]: r["age"] for r in parsed.rows.collect()} == {"A": 25, "D": 8}
    assert {r["line_id"] for r in parsed.rejects.collect()} == {1, 2}


def test_only_single_json_objects_are_people(spark):
    texts = ['{"name":"A","age":"30"}', '{"name":"B","age":30} x}', '{"name":"C"} {"name":"D"}', '{"name":"E","age":5}\t',
             '[{"name":"F"}]', "null", '{"name":"G"},"x":{}', '{"name":"H"}] [{}']
    parsed = scan_people_json(lines(spark, texts, "json"))
    assert {r["name"]: r["age"] for r in parsed.rows.collect()} == {"A": None, "E": 5}
    assert parsed.rejects.count() == 6


def test_order_payload_is_one_object_with_real_ids(spark):
    good = EVENT % ""
    texts = [good, good + "\t", good + " {}", good + ",{}", good + " junk}", good.replace(ID + "1", ID + "1\\n")]
    parsed = decode_order_json(lines(spark, texts, "json"))
    assert {r["line_id"] for r in parsed.rows.collect()} == {0, 1}
    assert {r["line_id"]: r["reject_reason"] for r in parsed.rejects.collect()} == {
        2: "not_json_object", 3: "not_json_object", 4: "not_json_object", 5: "bad_uuid"}


def test_unicode_line_separators_stay_in_the_line(spark, tmp_path):
    created = EVENT.replace("OrderShipped", "OrderCreated") % (
        ',"items":[{"id":"%s3","description":"a\u2028b\u0085c","quantity":1,"price":2.0,"category":"x"}]' % ID)
    line = f"2024-03-01 10:00:00.000  INFO 1 --- [thread-1] OrderCreated:{created}"
    rows = decode_order_log(lines(spark, [line])).rows
    assert rows.first()["items"][0]["description"] == "a\u2028b\u0085c"
    write_order_log(rows, str(tmp_path / "log"))
    again = decode_order_log(spark.read.option("lineSep", "\n").text(str(tmp_path / "log")).selectExpr("0L AS line_id", "value AS line"))
    assert again.rows.first()["items"] == rows.first()["items"]


def test_registered_mean_combines_partial_sums(spark):
    register_average(spark, "meanOf")
    got = spark.sql("SELECT meanOf(v) AS m FROM VALUES (1), (2), (NULL) AS t(v)")
    assert got.first()["m"] == 1.5 and spark.sql("SELECT meanOf(id) FROM range(0)").first()[0] is None
    plan = plan_text(spark.sql("SELECT meanOf(id) FROM range(9)"))
    assert "partial_avg" in plan and "Python" not in plan


def test_equal_rows_of_a_hot_key_spread_over_salts(spark):
    same = spark.createDataFrame([("hot", 1.0)] * 1000 + [("cold", 2.0)], "k string, r double").coalesce(1)
    other = spark.createDataFrame([("hot", "x")] * 3, "k string, a string")
    joined = salted_join(same, other, ["k"], "left", rows_per_salt=100)
    assert joined.count() == 3001
    sizes = [r["count"] for r in joined.where("_l.k = 'hot'").groupBy("_l._left_part").count().collect()]
    assert len(sizes) == 10 and max(sizes) == 300


@pytest.mark.parametrize("how", ["inner", "left"])
def test_both_sides_of_a_hot_key_spread(spark, how):
    left = spark.createDataFrame([("hot", "a")] * 300 + [("cold", "b")] + [(None, "n")] * 250, "k string, a string")
    right = spark.createDataFrame([("hot", 1.0)] * 201 + [("other", 2.0)], "k string, r double")
    joined = salted_join(left, right, ["k"], how, rows_per_salt=100)
    rows = {tuple(r)[:2]: r["n"] for r in joined.groupBy("_l.a", "_r.r").agg(F.count("*").alias("n")).collect()}
    assert rows == {("a", 1.0): 300 * 201} | ({("b", None): 1, ("n", None): 250} if how == "left" else {})
    tasks = [r["count"] for r in joined.where("_r.k = 'hot'").groupBy("_l._left_part", "_l._right_part").count().collect()]
    assert len(tasks) == 9 and max(tasks) == 100 * 67


def test_left_join_keeps_one_row_where_a_copy_meets_an_empty_part(spark):
    # All rows of the hot key lie two positions apart, so only one of its two parts is filled.
    right = spark.createDataFrame([("hot" if i % 2 else f"k{i}", i) for i in range(40)], "k string, r int").coalesce(1)
    left = spark.createDataFrame([("hot", "a"), ("none", "b")], "k string, a string")
    joined = salted_join(left, right, ["k"], "left", rows_per_salt=10)
    assert joined.where("_r.r is null").count() == 1 and joined.count() == 21


@pytest.mark.parametrize("how", ["inner", "left"])
def test_many_null_keys_on_the_other_side_cost_no_rows(spark, how):
    left = spark.createDataFrame([("a", 1), (None, 2), (None, 3)], "k string, l int")
    right = spark.createDataFrame([("a", 1)] + [(None, 2)] * 250, "k string, r int")
    joined = salted_join(left, right, ["k"], how, rows_per_salt=100).select("_l.l", "_r.r")
    assert sorted(map(tuple, joined.collect())) == [(1, 1)] + ([(2, None), (3, None)] if how == "left" else [])


def test_stream_options_reach_the_command_line():
    assert "files_per_batch" in jobs.run_stream.__annotations__


def test_order_cancellations(spark, tmp_path):
    head = "2024-03-01 10:00:00.000  INFO 1 --- [thread-1] "
    event = lambda name, order, **more: head + name + ":" + json.dumps(
        {"id": ID + "1", "orderId": ID + order, "eventName": name, "status": "X", **more})
    texts = [event("OrderCreated", "a", createdDate="2024-03-01T10:00:00.000Z"),
             event("OrderCancelled", "A", cancelledDate="2024-03-01T10:00:02.500Z"),
             event("OrderCancelled", "a", cancelledDate="2024-03-02T10:00:00.000Z"),
             event("OrderCancelled", "b", cancelledDate="2024-03-02T10:00:00.000Z"),
             event("OrderCancelled", "c", cancelledDate="2024-13-02T10:00:00.000Z"), event("OrderCancelled", "d"),
             event("OrderCancelled", "e", cancelledDate="2024-03-02T10:00:00.000Z") + " {}"]
    write_table(spark, str(tmp_path), "order_log_lines", list(enumerate(texts)), "line_id bigint, line string")
    got = {r["orderId"][-1]: (r["cancellations"], r["to_cancel_ms"]) for r in orders.order_cancellations(spark, str(tmp_path)).collect()}
    assert got == {"a": (2, 2500), "b": (1, None)}
