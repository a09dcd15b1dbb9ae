"""Visit-to-purchase attribution against a brute-force pair listing.

Clients, products and times are made up for the test.
"""

import datetime as dt
import random

from eventlens.operators import clickstream as C
from eventlens.sources.clickstream import parse_purchase_lines, parse_visit_lines

START = dt.datetime(2024, 3, 1)


def fmt(t: dt.datetime) -> str:
    return t.strftime("%d.%m.%Y %H:%M:%S")


def make(seed=3, n_visits=400, n_purchases=120):
    rnd = random.Random(seed)
    keys = [("c7", "p42")] * 6 + [(f"c{i}", f"p{j}") for i in range(3) for j in range(3)]
    visits, purchases = [], []
    for _ in range(n_visits):
        c, p = rnd.choice(keys)
        visits.append((c, p, START + dt.timedelta(seconds=rnd.randrange(0, 5 * 86400, 7))))
    for _ in range(n_purchases):
        c, p = rnd.choice(keys)
        t = rnd.choice(visits)[2] if rnd.random() < 0.3 else START + dt.timedelta(seconds=rnd.randrange(0, 6 * 86400))
        purchases.append((c, p, t))
    purchases += purchases[:5]                      # repeated purchase lines
    purchases.append(("c99", "p1", START))          # no visit at all
    return visits, purchases


def frames(spark, visits, purchases):
    vl = [(i, f"{fmt(t)} {c} {p}") for i, (c, p, t) in enumerate(visits)]
    pl = [(i, f"{fmt(t)} {c} {p} 00000000-0000-4000-8000-{i:012d}") for i, (c, p, t) in enumerate(purchases)]
    v = parse_visit_lines(spark.createDataFrame(vl, "line_id bigint, line string")).rows
    p = parse_purchase_lines(spark.createDataFrame(pl, "line_id bigint, line string")).rows
    return v, p


def brute(visits, purchases):
    pairs = {}
    last = {}
    for pi, (c, p, t) in enumerate(purchases):
        earlier = [vt for (vc, vp, vt) in visits if (vc, vp) == (c, p) and vt < t]
        if earlier:
            pairs[(c, p)] = pairs.get((c, p), 0) + len(earlier)
        last[pi] = (max(earlier) if earlier else None, len(earlier))
    return pairs, last


def test_pair_counts_match_brute_force(spark):
    visits, purchases = make()
    v, p = frames(spark, visits, purchases)
    want, last = brute(visits, purchases)
    got = {(r["clientId"], r["productId"]): r["visits_before"] for r in C.visits_before_purchase(v, p).collect()}
    assert got == want
    assert C.prior_visit_pairs(v, p).count() == sum(want.values())
    salted = C.prior_visit_pairs(v, p, rows_per_salt=20)
    assert salted.count() == sum(want.values())
    assert salted.exceptAll(C.prior_visit_pairs(v, p)).count() == 0
    latest = {r["purchase_line_id"]: (r["last_visit"], r["visits_before"], r["gap_s"])
              for r in C.latest_visit_before_purchase(v, p).collect()}
    assert len(latest) == len(purchases)
    for pi, (lv, n) in last.items():
        assert latest[pi][:2] == (lv, n)
        gap = latest[pi][2]
        assert gap == (None if lv is None else int((purchases[pi][2] - lv).total_seconds()))


def test_equal_times_do_not_pair_and_results_ignore_partitioning(spark):
    t = START
    visits = [("c1", "p1", t), ("c1", "p1", t - dt.timedelta(seconds=1)), ("c1", "p1", t - dt.timedelta(days=3))]
    purchases = [("c1", "p1", t), ("c1", "p1", t + dt.timedelta(days=2))]
    v, p = frames(spark, visits, purchases)
    one = sorted(tuple(r) for r in C.visits_before_purchase(v.coalesce(1), p.coalesce(1)).collect())
    many = sorted(tuple(r) for r in C.visits_before_purchase(v.repartition(7), p.repartition(5)).collect())
    assert one == many == [("c1", "p1", 2 + 3)]


def test_parsers_set_aside_short_lines_and_impossible_times(spark):
    lines = ["26.02.2024 01:12:52 c1 p2", "32.13.2024 25:61:00 c1 p2", "26.02.2024 01:12:52 c1",
             "26.02.2024 01:12:52 c1 p2   ", "", " 26.02.2024 01:12:52 c1 p2", "26.02.2024 01:12:52 c1 p2 extra"]
    parsed = parse_visit_lines(spark.createDataFrame(list(enumerate(lines)), "line_id bigint, line string"))
    assert sorted(r["line_id"] for r in parsed.rows.collect()) == [0, 3, 6]
    assert {r["line_id"]: r["reject_reason"] for r in parsed.rejects.collect()} == {
        1: "bad_time", 2: "too_few_fields", 4: "too_few_fields", 5: "bad_time"}


def test_conversion_counts_both_sides(spark):
    visits = [("c1", "p1", START), ("c2", "p1", START), ("c1", "p1", START)]
    purchases = [("c1", "p1", START), ("c3", "p2", START)]
    v, p = frames(spark, visits, purchases)
    got = {r["productId"]: tuple(r)[1:] for r in C.product_conversion(v, p).collect()}
    assert got == {"p1": (3, 1, 2, 1, 1 / 3), "p2": (0, 1, 0, 1, None)}


def test_gap_histogram_bucket_edges(spark):
    visits = [("c1", "p1", START)]
    gaps = [1, 2, 60, 61, 3600, 3601, 86400, 86401]
    purchases = [("c1", "p1", START + dt.timedelta(seconds=g)) for g in gaps] + [("c2", "p1", START)]
    v, p = frames(spark, visits, purchases)
    got = [tuple(r) for r in C.purchase_gap_histogram(v, p).collect()]
    assert got == [(1, "1 s", 1), (2, "2-60 s", 2), (3, "1-60 min", 2), (4, "1-24 h", 2),
                   (5, "over 1 day", 1), (6, "no earlier visit", 1)]
