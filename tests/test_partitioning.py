"""Reports give the same rows however the input is partitioned."""

import pytest
from eventlens.operators import orders as O
from eventlens.session import read_table
from eventlens.sources.clickstream import parse_purchase_lines, parse_visit_lines
from eventlens.sources.orderlog import decode_order_log
from eventlens.testing import same_rows, spark_rows


def both(fn, *tables):
    return [spark_rows(fn(*[t.coalesce(1) for t in tables])),
            spark_rows(fn(*[t.repartition(7) for t in tables]))]


@pytest.mark.parametrize("report", [O.order_facts, O.duplicate_events, O.customer_order_summary,
                                    lambda e: O.longest_orders(e, gate="non_negative"),
                                    lambda e: O.slowest_shipments(e), O.order_sequence_anomalies])
def test_order_reports(spark, data_root, report):
    lines = read_table(spark, f"{data_root}/odd", "order_log_lines")
    one, seven = both(lambda t: report(decode_order_log(t).rows), lines)
    ok, msg = same_rows(one, seven)
    assert ok, msg
