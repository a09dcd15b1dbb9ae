"""Visit-to-purchase attribution.

A pair is a purchase and a visit of the same (clientId, productId) with the
visit strictly earlier.  Counting pairs never materialises them: visits and
purchases are folded into per-(key, second) counts, and each purchase second
gets the number of earlier visits from a two-level prefix sum:

* within a UTC day, a running sum over the key's active seconds of that day
  (a window partition holds at most 86,400 rows, however hot the key);
* across days, a running sum over the key's per-day totals (one row per
  active day).

So a client or product holding a large share of all rows still splits into
one bounded task per (key, day), and the work is linear in the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.operators.relational import ROWS_PER_SALT, salted_join
from eventlens.session import cut_lineage

KEY = ["clientId", "productId"]
SECONDS_PER_DAY = 86_400


def _activity(visits: DataFrame, purchases: DataFrame) -> DataFrame:
    """Visits and purchases per (key, day, second): nv visits, np purchases."""
    v = visits.select(*KEY, F.col("date").alias("ts"), F.lit(1).alias("nv"), F.lit(0).alias("np"))
    p = purchases.select(*KEY, F.col("date").alias("ts"), F.lit(0).alias("nv"), F.lit(1).alias("np"))
    day = F.floor(F.unix_seconds(F.col("ts")) / SECONDS_PER_DAY).alias("day")
    return (v.unionByName(p).select(*KEY, "ts", day, "nv", "np")
            .groupBy(*KEY, "day", "ts")
            .agg(F.sum("nv").cast("long").alias("nv"), F.sum("np").cast("long").alias("np")))


def purchase_visit_stats(visits: DataFrame, purchases: DataFrame) -> DataFrame:
    """Per (clientId, productId, purchase second): purchases ``np``, earlier visits
    ``visits_before`` and the latest earlier visit time ``last_visit``."""
    # Both the in-day and the per-day branch read the compact activity table.
    act = cut_lineage(_activity(visits, purchases))
    earlier = Window.partitionBy(*KEY, "day").orderBy("ts").rowsBetween(Window.unboundedPreceding, -1)
    visit_ts = F.when(F.col("nv") > 0, F.col("ts"))
    in_day = act.select(*KEY, "day", "ts", "np",
                        F.coalesce(F.sum("nv").over(earlier), F.lit(0)).alias("before_in_day"),
                        F.max(visit_ts).over(earlier).alias("last_in_day"))
    daily = act.groupBy(*KEY, "day").agg(F.sum("nv").alias("dv"), F.max(visit_ts).alias("dl"))
    prior_days = Window.partitionBy(*KEY).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = daily.select(*KEY, "day",
                           F.coalesce(F.sum("dv").over(prior_days), F.lit(0)).alias("before_days"),
                           F.max("dl").over(prior_days).alias("last_before_day"))
    return (in_day.where(F.col("np") > 0)
            .join(carried, [*KEY, "day"], "inner")
            .select(*KEY, "ts", "np",
                    (F.col("before_days") + F.col("before_in_day")).cast("long").alias("visits_before"),
                    F.coalesce("last_in_day", "last_before_day").alias("last_visit")))


def visits_before_purchase(visits: DataFrame, purchases: DataFrame) -> DataFrame:
    """Per (clientId, productId): the number of (visit, later purchase) pairs."""
    stats = purchase_visit_stats(visits, purchases)
    return (stats.groupBy(*KEY)
            .agg(F.sum(F.col("np") * F.col("visits_before")).cast("long").alias("visits_before"))
            .where(F.col("visits_before") > 0))


def latest_visit_before_purchase(visits: DataFrame, purchases: DataFrame) -> DataFrame:
    """Every purchase with its latest strictly earlier visit, the gap and the visit count."""
    stats = purchase_visit_stats(visits, purchases).withColumnRenamed("ts", "purchase_date")
    p = purchases.select(F.col("line_id").alias("purchase_line_id"), *KEY,
                         F.col("date").alias("purchase_date"))
    joined = p.join(stats, [*KEY, "purchase_date"], "left")
    gap = F.unix_seconds(F.col("purchase_date")) - F.unix_seconds(F.col("last_visit"))
    return joined.select("purchase_line_id", *KEY, "purchase_date", "last_visit",
                         gap.alias("gap_s"),
                         F.coalesce("visits_before", F.lit(0)).cast("long").alias("visits_before"))


# Buckets of seconds from the latest earlier visit to a purchase, by upper bound.
GAP_BUCKETS = [("1 s", 1), ("2-60 s", 60), ("1-60 min", 3_600), ("1-24 h", 86_400), ("over 1 day", None)]


def purchase_gap_histogram(visits: DataFrame, purchases: DataFrame) -> DataFrame:
    """Purchases by time since the client's latest earlier visit to the product.

    One row per bucket, in order, including empty ones, plus ``no earlier
    visit``: how quickly visits turn into purchases, from the same attribution
    as ``latest_visit_before_purchase``.
    """
    gaps = latest_visit_before_purchase(visits, purchases).select("gap_s")
    order = F.lit(len(GAP_BUCKETS) + 1)
    label = F.lit("no earlier visit")
    for i, (name, upper) in reversed(list(enumerate(GAP_BUCKETS, start=1))):
        fits = F.col("gap_s").isNotNull() & (F.lit(True) if upper is None else F.col("gap_s") <= upper)
        order = F.when(fits, F.lit(i)).otherwise(order)
        label = F.when(fits, F.lit(name)).otherwise(label)
    counts = gaps.groupBy(order.alias("b")).agg(F.count(F.lit(1)).alias("n"))
    names = GAP_BUCKETS + [("no earlier visit", None)]
    wide = counts.agg(*[F.coalesce(F.sum(F.when(F.col("b") == i, F.col("n"))), F.lit(0)).cast("long")
                        .alias(f"b{i}") for i in range(1, len(names) + 1)])
    rows = F.array(*[F.struct(F.lit(i).alias("bucket_order"), F.lit(n).alias("bucket"),
                              F.col(f"b{i}").alias("purchases"))
                     for i, (n, _) in enumerate(names, start=1)])
    return wide.select(F.inline(rows)).select(F.col("bucket_order").cast("int"), "bucket", "purchases")


def prior_visit_pairs(visits: DataFrame, purchases: DataFrame,
                      rows_per_salt: int = ROWS_PER_SALT) -> DataFrame:
    """Every (purchase, strictly earlier visit) pair on the same key.

    The output is quadratic in a hot key's rows by definition.  The join is
    salted: a key's visits and purchases beyond ``rows_per_salt`` are dealt into
    parts, and each pair of parts is joined by a task of its own.
    """
    v = visits.select(F.col("line_id").alias("visit_line_id"), *KEY, F.col("date").alias("visit_date"))
    p = purchases.select(F.col("line_id").alias("purchase_line_id"), *KEY,
                         F.col("date").alias("purchase_date"))
    joined = salted_join(v, p, KEY, "inner", F.col("_l.visit_date") < F.col("_r.purchase_date"),
                         rows_per_salt=rows_per_salt)
    return joined.select("_r.purchase_line_id", "_l.visit_line_id", "_r.clientId", "_r.productId",
                         "_r.purchase_date", "_l.visit_date")


def product_conversion(visits: DataFrame, purchases: DataFrame) -> DataFrame:
    """Per product: visits, purchases, distinct visitors and buyers, purchases per visit."""
    v = visits.select("productId", "clientId", F.lit(True).alias("is_visit"))
    p = purchases.select("productId", "clientId", F.lit(False).alias("is_visit"))
    isv = F.col("is_visit")
    agg = v.unionByName(p).groupBy("productId").agg(
        F.sum(isv.cast("long")).alias("visits"),
        F.sum((~isv).cast("long")).alias("purchases"),
        F.count_distinct(F.when(isv, F.col("clientId"))).cast("long").alias("visitors"),
        F.count_distinct(F.when(~isv, F.col("clientId"))).cast("long").alias("buyers"))
    return agg.select("productId", "visits", "purchases", "visitors", "buyers",
                      F.when(F.col("visits") > 0, F.col("purchases") / F.col("visits")).alias("conversion"))
