"""Sales, backlog, session and failure jobs on rows whose results are worked out by hand."""

from datetime import datetime, timedelta

from eventlens.operators import shopping
from eventlens.operators.sales import customer_retention, daily_backlog, item_sales
from eventlens.plans.orders import longest_orders_text, order_event_counts_text, order_reports
from eventlens.schemas import EVENT_COLUMNS, ORDER_EVENT
from eventlens.sources.orderlog import decode_order_log
from eventlens.testing import spark_rows

NINE = datetime(2024, 3, 1, 9)


def events(spark, rows):
    """Canonical events from ``(line_id, feed, id, kind, order, customer, items, date)``."""
    fields = {f.name: f.dataType.simpleString() for f in ORDER_EVENT.fields}
    schema = "feed string, line_id bigint, " + ", ".join(f"{n} {t}" for n, t in fields.items())
    out = []
    for line, feed, event, kind, order, customer, items, at in rows:
        event_row = dict.fromkeys(EVENT_COLUMNS) | {
            "feed": feed, "line_id": line, "id": event, "eventName": f"Order{kind}", "orderId": order,
            "customerId": customer, "items": items, f"{kind.lower()}Date": at}
        out.append(tuple(event_row[n] for n in ["feed", "line_id", *fields]))
    return spark.createDataFrame(out, schema)


def test_item_sales_counts_each_creation_once(spark):
    item = ("AB", "a pen", 2, 1.5, "office")
    rows = [(5, "json", "e1", "Created", "o9", "c9", [item] * 3, NINE), (7, "text", "e1", "Created", "o1", "c1", [item, None, item], NINE),
            (8, "text", "e1", "Created", "o1", "c1", [item], NINE), (1, "json", "e2", "Shipped", "o1", None, None, NINE),
            (9, "text", "e3", "Created", "o2", "c1", [], NINE)]
    got = sorted(spark_rows(item_sales(events(spark, rows))), key=lambda r: r[1])
    sold = ("e1", "o1", "c1")
    assert got == [(sold[0], n, *sold[1:], *(("ab", "office", 2, 1.5, 3.0) if n != 2 else (None,) * 5), NINE, "OrderShipped")
                   for n in (1, 2, 3)]


def test_retention_by_month_of_first_order(spark):
    dates = {"c1": ["2024-01-31", "2024-03-01", "2024-03-02"], "c2": ["2024-01-01"], "c3": ["2024-03-31"], None: ["2024-01-02"]}
    rows = [(i, "text", "e", "Created", "o", c, None, datetime.fromisoformat(d))
            for i, (c, d) in enumerate((c, d) for c, ds in dates.items() for d in ds)]
    got = [(str(r[0]), *r[1:]) for r in sorted(spark_rows(customer_retention(events(spark, rows))))]
    assert got == [("2024-01-01", 0, 2, 1.0), ("2024-01-01", 2, 1, 0.5), ("2024-03-01", 0, 1, 1.0)]


def test_backlog_at_the_end_of_each_day(spark):
    day = timedelta(days=1)
    rows = [(1, "text", "a", "Created", "o1", None, None, NINE), (2, "text", "b", "Approved", "o1", None, None, NINE + 2 * day),
            (3, "text", "c", "Completed", "o1", None, None, NINE + 3 * day), (4, "text", "d", "Shipped", "o2", None, None, NINE),
            (5, "text", "e", "Created", "o2", None, None, NINE + 3 * day)]
    got = {(str(d)[-1], s[5:]): n for d, s, n in spark_rows(daily_backlog(events(spark, rows)))}
    assert len(got) == 16
    assert {k: n for k, n in got.items() if n} == {
        ("1", "Created"): 1, ("2", "Created"): 1, ("3", "Approved"): 1, **{(d, "Shipped"): 1 for d in "1234"}}


def test_sessions_join_across_midnight_and_end_after_the_gap(spark):
    late = datetime(2024, 3, 1, 23, 50)
    rows = lambda times: spark.createDataFrame([("c", "p", late + timedelta(seconds=s)) for s in times],
                                               "clientId string, productId string, date timestamp")
    got = sorted(spark_rows(shopping.visit_sessions(rows([0, 0, 1800, 3601]), rows([-1, 0, 1801, 3601, 3601 + 1800, 5402]))))
    at = lambda s: late + timedelta(seconds=s)
    assert got == [("c", at(0), at(1800), 1800, 3, 2, True), ("c", at(3601), at(3601), 0, 1, 2, True)]


def test_products_bought_together_with_dealt_clients(spark):
    bought = {"a": "xyz", "b": "xy", "c": "z"}
    df = spark.createDataFrame([(c, p) for c, ps in bought.items() for p in ps * 2], "clientId string, productId string")
    want = [("x", 1, "y", 2), ("x", 2, "z", 1), ("y", 1, "x", 2), ("y", 2, "z", 1), ("z", 1, "x", 1), ("z", 2, "y", 1)]
    assert sorted(spark_rows(shopping.bought_together(df))) == want
    assert sorted(spark_rows(shopping.bought_together(df, rows_per_salt=1))) == want
    assert sorted(spark_rows(shopping.bought_together(df, k=1))) == want[::2]


def test_later_lines_change_no_propensity(spark):
    times = lambda rows: spark.createDataFrame(
        [(c, p, datetime(2024, 1, 1) + timedelta(days=d)) for c, p, d in rows], "clientId string, productId string, date timestamp")
    visits = [(f"c{i}", f"p{i % 3}", i % 50) for i in range(90)]
    sales = [(f"c{i}", f"p{i % 3}", i % 50 + 20) for i in range(0, 90, 4)]
    cutoff = int(datetime(2024, 3, 1).timestamp())
    run = lambda v, s: {r[:2]: r[2:] for r in spark_rows(shopping.purchase_propensity(times(v), times(s), cutoff, 30))}
    first, more = run(visits, sales), run(visits + [("new", "p0", 70)], sales + [("c1", "p1", 80)])
    assert {k: s for k, (s, _) in first.items()} == {k: s for k, (s, _) in more.items()}
    assert not first["c1", "p1"][1] and more["c1", "p1"][1]
    assert all(0 <= s <= 1 for s, _ in first.values())


def test_reports_from_text_files_and_from_stored_events(spark, data_root, tmp_path):
    base = f"{data_root}/sf0.001"
    lines = spark.read.parquet(f"{base}/order_log_lines.parquet")
    lines.select("line").repartition(3).write.text(f"{tmp_path}/logs")
    got = spark_rows(order_reports(spark, f"{tmp_path}/logs", out_dir=f"{tmp_path}/out"))
    assert [r[2:] for r in got if r[0] == 1] == spark_rows(order_event_counts_text(spark, base))
    assert [r[1:] for r in got if r[0] == 2] == spark_rows(longest_orders_text(spark, base))
    again = spark_rows(order_reports(spark, f"{tmp_path}/out/rows", reports=(4, 2), stored_events=True))
    assert again == [r for r in got if r[0] in (2, 4)]
    assert spark.read.parquet(f"{tmp_path}/out/rejects").count() == decode_order_log(lines).rejects.count()
