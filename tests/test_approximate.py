"""Approximate reports stay within their stated error of the exact answers."""

import pytest
from pyspark.sql import functions as F

from eventlens.functions import millis_between
from eventlens.operators import orders as O
from eventlens.plans import orders as P


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_distinct_customers_per_day(spark, data_root, scale):
    base = f"{data_root}/{scale}"
    events = P.log_events(spark, base)
    exact = {r["day"]: r["n"] for r in events.where((F.col("eventName") == "OrderCreated")
                                                   & F.col("customerId").isNotNull())
             .groupBy(F.to_date("createdDate").alias("day"))
             .agg(F.count_distinct("customerId").alias("n")).collect()}
    got = {r["day"]: r["customers"] for r in P.approx_distinct_customers_daily(spark, base).collect()}
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= max(0.05 * n, 2)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_fulfilment_percentiles(spark, data_root, scale):
    base = f"{data_root}/{scale}"
    m = O.order_milestones(P.log_events(spark, base))
    spans = sorted(r[0] for r in m.where(F.col("created").isNotNull() & F.col("completed").isNotNull())
                   .select(millis_between(F.col("created"), F.col("completed"))).collect())
    n = len(spans)
    got = {r["q"]: r["span_ms"] for r in P.approx_fulfilment_percentiles(spark, base).collect()}
    assert sorted(got) == [0.5, 0.9, 0.99]
    for q, v in got.items():
        ranks = [i + 1 for i, s in enumerate(spans) if s == v]
        assert ranks, "not one of the spans"
        assert any(abs(r - q * n) <= 0.01 * n for r in ranks)
