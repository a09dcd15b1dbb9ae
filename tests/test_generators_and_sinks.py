"""Generators are reproducible and keep their mixes; writers round-trip through the decoders."""

import datetime as dt

from pyspark.sql import functions as F

from eventlens import schemas as S
from eventlens.sources import sinks, synth
from eventlens.sources.clickstream import parse_purchase_lines, parse_visit_lines
from eventlens.sources.orderlog import decode_order_json, decode_order_log

CUSTOMERS = ["00000000-0000-4000-8000-%012d" % i for i in range(37)]  # made up for the test


def customers(spark):
    return spark.createDataFrame([(c,) for c in CUSTOMERS] + [(None,)], "customerId string")


def test_order_generator_is_reproducible_and_keeps_its_mix(spark):
    a = synth.generate_order_events(spark, customers(spark).repartition(3), 100_000, seed=5)
    b = synth.generate_order_events(spark, customers(spark).repartition(11), 100_000, seed=5)
    assert a.exceptAll(b).count() == 0
    facts = a.groupBy("orderId").agg(
        *[F.min(d).alias(d) for d in S.DATE_FIELDS], F.count(F.lit(1)).alias("n"),
        F.max("customerId").alias("c"), F.max(F.size("items")).alias("k"),
        F.max(F.col("items")[0]["category"]).alias("cat")).cache()
    assert facts.count() == 100_000
    assert facts.where(F.col("n") < 5).count() <= 50
    assert facts.where(~F.col("c").isin(CUSTOMERS)).count() == 0
    assert facts.where(~F.col("k").isin(1, 2)).count() == 0
    secs = lambda a_, b_: F.unix_seconds(F.col(b_)) - F.unix_seconds(F.col(a_))
    done = facts.where(F.col("n") == 5)
    n = done.count()
    ship = secs("approvedDate", "shippedDate")
    comp = secs("shippedDate", "completedDate")
    day = 86_400
    shares = done.agg(
        F.avg(((ship >= 30 * day) & (ship <= 59 * day)).cast("double")).alias("s30"),
        F.avg(((ship >= 10 * day) & (ship <= 29 * day)).cast("double")).alias("s10"),
        F.avg(((ship >= 3 * day) & (ship <= 9 * day) & (ship % day == 0)).cast("double")).alias("s3"),
        F.avg(((comp >= 7 * day) & (comp <= 13 * day) & (comp % day == 0)).cast("double")).alias("c7"),
        F.avg(((comp >= 3 * day) & (comp <= 6 * day) & (comp % day == 0)).cast("double")).alias("c3"),
        F.max(secs("createdDate", "validatedDate")).alias("vmax"),
        F.min(secs("createdDate", "validatedDate")).alias("vmin"),
        F.max(secs("validatedDate", "approvedDate")).alias("amax")).first()
    assert n > 99_900
    assert abs(shares["s30"] - 0.03) < 0.01 and abs(shares["s10"] - 0.07) < 0.01
    assert abs(shares["s3"] - 0.45) < 0.01
    assert abs(shares["c7"] - 0.10) < 0.01 and abs(shares["c3"] - 0.40) < 0.01
    assert shares["vmin"] >= 1 and shares["vmax"] <= 299 and shares["amax"] <= 1799
    facts.unpersist()


def test_clickstream_generator_rate_and_text_round_trip(spark, tmp_path):
    rows = synth.generate_clickstream(spark, 100_000, seed=9, start=dt.datetime(2024, 1, 1))
    kinds = {r["kind"]: r["count"] for r in rows.groupBy("kind").count().collect()}
    assert kinds["visit"] == 100_000 and abs(kinds["purchase"] / 100_000 - 0.1) <= 0.005
    again = synth.generate_clickstream(spark, 100_000, seed=9, start=dt.datetime(2024, 1, 1))
    assert rows.exceptAll(again).count() == 0
    small = rows.where(F.col("date") < F.lit(dt.datetime(2024, 1, 1, 0, 16, 40)))
    sinks.write_clickstream(small, f"{tmp_path}/v", f"{tmp_path}/p")
    read = lambda d: spark.read.text(d).select(F.monotonically_increasing_id().alias("line_id"),
                                               F.col("value").alias("line"))
    v = parse_visit_lines(read(f"{tmp_path}/v"))
    p = parse_purchase_lines(read(f"{tmp_path}/p"))
    assert v.rejects.count() == 0 and p.rejects.count() == 0
    back = (v.rows.select(F.lit("visit").alias("kind"), "date", "clientId", "productId",
                          F.lit(None).cast("string").alias("processId"))
            .unionByName(p.rows.select(F.lit("purchase").alias("kind"), "date", "clientId", "productId",
                                       "processId")))
    assert back.exceptAll(small).count() == 0 and small.exceptAll(back).count() == 0


def test_writers_round_trip(spark, tmp_path):
    events = synth.generate_order_events(spark, customers(spark), 300, seed=1)
    # A description that would otherwise read as an event name in the log header.
    events = events.withColumn("items", F.transform("items", lambda i: i.withField(
        "description", F.lit("cable [2m] Note: braided ünïcode"))))
    log = sinks.write_order_log(events, f"{tmp_path}/log")
    back = decode_order_log(log)
    assert back.rejects.count() == 0
    cols = S.EVENT_COLUMNS
    assert back.rows.select(cols).exceptAll(events.select(cols)).count() == 0
    assert events.select(cols).exceptAll(back.rows.select(cols)).count() == 0
    written = spark.read.text(f"{tmp_path}/log").count()
    assert written == events.count()
    js = sinks.write_order_json(events, f"{tmp_path}/json")
    jback = decode_order_json(js).rows.select(cols)
    assert jback.exceptAll(events.select(cols)).count() == 0 and events.select(cols).exceptAll(jback).count() == 0


def test_index_values_is_dense_and_sorted(spark):
    names = [f"k{i:05d}" for i in range(2000)]
    df = spark.createDataFrame([(n,) for n in names * 2] + [(None,)], "k string").repartition(9)
    got = sorted((r["idx"], r["k"]) for r in synth.index_values(df, "k").collect())
    assert got == list(enumerate(sorted(names)))
