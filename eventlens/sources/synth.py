"""Reproducible generators of order events and clickstream rows.

Every random draw is a hash of (seed, row number, purpose), so rows come out
the same for any partitioning, and generation is a distributed ``spark.range``
job with no driver-side loop.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens import schemas as S
from eventlens.session import cut_lineage

# Item categories of generated baskets.
CATEGORIES = ["ACCESSORIES", "PERIPHERALS", "COMPUTERS", "SOFTWARE", "LAPTOPS"]
# Orders still open when the generator stops.
MAX_OPEN_ORDERS = 50
DEFAULT_START = dt.datetime(2024, 1, 1)


def draw(seed: int, n: Column, tag: str) -> Column:
    """A non-negative 63-bit integer drawn from (seed, n, tag)."""
    return F.xxhash64(F.lit(seed), n, F.lit(tag)).bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF))


def draw_int(seed: int, n: Column, tag: str, lo: int, hi: int) -> Column:
    """A whole number in [lo, hi] drawn from (seed, n, tag)."""
    return (F.pmod(draw(seed, n, tag), F.lit(hi - lo + 1)) + F.lit(lo)).cast("long")


def draw_unit(seed: int, n: Column, tag: str) -> Column:
    """A number in [0, 1) drawn from (seed, n, tag)."""
    return draw(seed, n, tag) / float(2 ** 63)


def draw_uuid(seed: int, n: Column, tag: str) -> Column:
    """A lower-case version-4-shaped UUID drawn from (seed, n, tag)."""
    h = F.md5(F.concat_ws(":", F.lit(str(seed)), n.cast("string"), F.lit(tag)))
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4),
                       F.concat(F.lit("4"), F.substring(h, 14, 3)),
                       F.concat(F.lit("8"), F.substring(h, 18, 3)), F.substring(h, 21, 12))


def _ts(value: dt.datetime) -> Column:
    return F.lit(value).cast("timestamp")


def index_values(df: DataFrame, col: str) -> DataFrame:
    """Distinct non-null values of ``col`` with a dense 0-based index in sorted order.

    The values are range-partitioned and sorted, stored (so row positions are
    fixed), and numbered as the partition's offset plus the position inside
    the partition; the offsets come from a table with one row per partition.
    No partition or the driver holds the whole list.
    """
    values = df.select(col).where(F.col(col).isNotNull()).distinct()
    ordered = cut_lineage(values.repartitionByRange(col).sortWithinPartitions(col)
                          .select(col, F.spark_partition_id().alias("_p"),
                                  F.monotonically_increasing_id().alias("_m")))
    sizes = ordered.groupBy("_p").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select("_p", F.coalesce(F.sum("_n").over(
        Window.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"))
    # monotonically_increasing_id puts the partition id in the upper 31 bits.
    pos = F.col("_m") - F.shiftleft(F.col("_p").cast("long"), 33)
    return (ordered.join(F.broadcast(offsets), "_p")
            .select(col, (F.col("_off") + pos).cast("long").alias("idx")))


def generate_order_events(spark: SparkSession, customers: DataFrame, n_orders: int, seed: int,
                          start: dt.datetime = DEFAULT_START) -> DataFrame:
    """Order lifecycles for customers drawn uniformly from ``customers.customerId``.

    Each order: a fresh UUID, one category, 1-2 items of quantity 1-5 and whole
    price 0-9,999; Created, then Validated 1-299 s later, Approved 1-1,799 s
    later, Shipped after 30-59 d (3%), 10-29 d (7%), 3-9 d (45%) or 1-259,199 s
    (45%), and Completed after 7-13 d (10%), 3-6 d (40%) or 1-259,199 s (50%).
    Orders start about 1.25 s apart; the last ``MAX_OPEN_ORDERS`` may stop early.
    Columns as the order-log decoder's; line_id = 5 * order number + stage.
    """
    idx = index_values(customers, "customerId")
    n_cust = idx.count()
    if n_cust == 0:
        raise ValueError("no customers to draw from")
    o = F.col("id")
    orders = spark.range(n_orders).select(
        o.alias("o"),
        draw_uuid(seed, o, "order").alias("orderId"),
        F.pmod(draw(seed, o, "customer"), F.lit(n_cust)).alias("idx"),
        F.element_at(F.array(*[F.lit(c) for c in CATEGORIES]),
                     draw_int(seed, o, "category", 1, len(CATEGORIES)).cast("int")).alias("category"),
        draw_int(seed, o, "items", 1, 2).alias("n_items"))
    no = F.col("o")

    def item(k):
        key = no * 2 + k
        return F.struct(draw_uuid(seed, key, "item").alias("id"),
                        F.concat(F.lit("Basket line "), k.cast("string")).alias("description"),
                        draw_int(seed, key, "quantity", 1, 5).cast("int").alias("quantity"),
                        draw_int(seed, key, "price", 0, 9_999).cast("double").alias("price"),
                        F.col("category").alias("category"))

    created = F.timestamp_add("MILLISECOND", no * 1250 + draw_int(seed, no, "clock", 0, 499), _ts(start))
    validated = F.timestamp_add("SECOND", draw_int(seed, no, "validate", 1, 299), F.col("createdDate"))
    approved = F.timestamp_add("SECOND", draw_int(seed, no, "approve", 1, 1_799), F.col("validatedDate"))
    us, uc = draw_unit(seed, no, "ship-mix"), draw_unit(seed, no, "complete-mix")
    ship_delay = (F.when(us < 0.03, F.timestamp_add("DAY", draw_int(seed, no, "ship", 30, 59), F.col("approvedDate")))
                  .when(us < 0.10, F.timestamp_add("DAY", draw_int(seed, no, "ship", 10, 29), F.col("approvedDate")))
                  .when(us < 0.55, F.timestamp_add("DAY", draw_int(seed, no, "ship", 3, 9), F.col("approvedDate")))
                  .otherwise(F.timestamp_add("SECOND", draw_int(seed, no, "ship", 1, 259_199), F.col("approvedDate"))))
    complete_delay = (F.when(uc < 0.10, F.timestamp_add("DAY", draw_int(seed, no, "complete", 7, 13), F.col("shippedDate")))
                      .when(uc < 0.50, F.timestamp_add("DAY", draw_int(seed, no, "complete", 3, 6), F.col("shippedDate")))
                      .otherwise(F.timestamp_add("SECOND", draw_int(seed, no, "complete", 1, 259_199), F.col("shippedDate"))))
    open_tail = F.lit(n_orders - min(MAX_OPEN_ORDERS, n_orders))
    n_stages = F.when(no >= open_tail, draw_int(seed, no, "open", 1, 5)).otherwise(F.lit(5))

    lifecycles = (orders.join(idx, "idx", "inner")
                  .withColumn("items", F.transform(F.sequence(F.lit(1), F.col("n_items").cast("int")), item))
                  .withColumn("createdDate", created)
                  .withColumn("validatedDate", validated)
                  .withColumn("approvedDate", approved)
                  .withColumn("shippedDate", ship_delay)
                  .withColumn("completedDate", complete_delay)
                  .withColumn("n_stages", n_stages))
    stages = F.array(*[F.struct(F.lit(i).alias("stage"), F.lit(ev).alias("eventName"),
                                F.lit(st).alias("status"), F.col(d).alias("at"))
                       for i, (ev, st, d) in enumerate(S.STAGES)])
    ev = (lifecycles.select("o", "orderId", "customerId", "items",
                            F.explode(F.slice(stages, 1, F.col("n_stages").cast("int"))).alias("s"))
          .select("o", "orderId", "customerId", "items", "s.*"))
    created_ev = F.col("eventName") == "OrderCreated"
    return ev.select(
        (F.col("o") * 5 + F.col("stage")).alias("line_id"),
        draw_uuid(seed, F.col("o") * 5 + F.col("stage"), "event").alias("id"),
        "eventName", "status", "orderId",
        F.when(created_ev, F.col("customerId")).alias("customerId"),
        F.when(created_ev, F.col("items")).alias("items"),
        *[F.when(F.col("eventName") == e, F.col("at")).alias(d) for e, _, d in S.STAGES])


def generate_clickstream(spark: SparkSession, n_visits: int, seed: int,
                         start: dt.datetime = DEFAULT_START, n_clients: int = 101,
                         n_products: int = 1001, purchase_rate: float = 0.1) -> DataFrame:
    """Visits ``start + i`` seconds for i in 1..n_visits, clients c0.. and products p0.. drawn
    uniformly; each visit is followed, with probability ``purchase_rate``, by a purchase
    of the same product one second later with a fresh processId.

    Columns: kind ('visit' or 'purchase'), date, clientId, productId, processId.
    """
    i = F.col("id")
    visits = spark.range(1, n_visits + 1).select(
        i.alias("i"),
        F.timestamp_add("SECOND", i, _ts(start)).alias("date"),
        F.concat(F.lit("c"), draw_int(seed, i, "client", 0, n_clients - 1).cast("string")).alias("clientId"),
        F.concat(F.lit("p"), draw_int(seed, i, "product", 0, n_products - 1).cast("string")).alias("productId"),
        (draw_unit(seed, i, "buy") < purchase_rate).alias("buys"))
    v = visits.select(F.lit("visit").alias("kind"), "date", "clientId", "productId",
                      F.lit(None).cast("string").alias("processId"))
    p = visits.where("buys").select(F.lit("purchase").alias("kind"),
                                    F.timestamp_add("SECOND", F.lit(1), F.col("date")).alias("date"),
                                    "clientId", "productId",
                                    draw_uuid(seed, F.col("i"), "process").alias("processId"))
    return v.unionByName(p)
