"""Sales tables from order events: items sold, returning customers, unfinished orders per day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens import schemas as S
from eventlens.operators.orders import MILESTONES, order_milestones, stage_index, stage_name
from eventlens.session import cut_lineage


def item_sales(events: DataFrame) -> DataFrame:
    """One row per item ordered, with how far its order got.

    ``events`` are canonical events with their ``feed``.  A creation event counts
    once per event id: the text feed's copy before the JSON feed's, then the one
    with the lowest ``line_id``.  Equal items of a basket stay apart, a null item
    gives null item fields, and an empty or missing basket gives no row.
    """
    item = F.transform("items", lambda i: F.struct(
        F.lower(i["id"]).alias("item_id"), i["category"].alias("category"), i["quantity"].alias("quantity"),
        i["price"].alias("price")))
    # Baskets are cut to these fields before anything is shuffled; descriptions can be long.
    slim = cut_lineage(events.select(
        "id", "line_id", "orderId", (F.col("feed") != "text").alias("late"), stage_index(F.col("eventName")).alias("stage"),
        F.when(F.col("eventName") == "OrderCreated", F.struct(
            "customerId", F.col("createdDate").alias("ordered"), item.alias("items"))).alias("sale")))
    sales = (slim.where(F.col("sale").isNotNull()).groupBy("id")
             .agg(F.min_by(F.struct("orderId", "sale"), F.struct("late", "line_id")).alias("e")))
    reached = slim.groupBy("orderId").agg(F.max("stage").alias("stage"))
    return (sales.select("id", "e.orderId", "e.sale.*").join(reached, "orderId")
            .select("*", F.posexplode("items").alias("at", "item"))
            .select(F.col("id").alias("event_id"), (F.col("at") + 1).alias("position"), F.col("orderId").alias("order_id"),
                    F.col("customerId").alias("customer_id"), "item.*",
                    (F.col("item.quantity") * F.col("item.price")).alias("amount"), "ordered",
                    stage_name(F.col("stage")).alias("last_stage")))


def customer_retention(events: DataFrame) -> DataFrame:
    """Per month of first order and later month: the customers who ordered again, and their share.

    A customer's months are a set no longer than the calendar, however often they order.
    """
    month = F.trunc("createdDate", "month")
    customers = (events.where((F.col("eventName") == "OrderCreated") & F.col("customerId").isNotNull()
                              & F.col("createdDate").isNotNull())
                 .groupBy("customerId").agg(F.min(month).alias("cohort"), F.collect_set(month).alias("months")))
    active = (customers.select("cohort", F.explode("months").alias("month")).groupBy("cohort", "month")
              .agg(F.count(F.lit(1)).alias("customers")))
    # All customers of a cohort ordered in its first month, so that is the largest count.
    size = F.max("customers").over(Window.partitionBy("cohort"))
    return active.select("cohort", F.months_between("month", "cohort").cast("int").alias("months_since"), "customers",
                         (F.col("customers") / size).alias("share"))


def daily_backlog(events: DataFrame) -> DataFrame:
    """Unfinished orders at each stage at the end of every UTC day.

    An order enters a stage on the first day on which it has that stage's date or
    a later stage's.  Those standing at a stage are all that entered it so far
    less all that entered the next one, so orders are counted per day once and
    only the counts are summed over the days.
    """
    days = [F.to_date(m) for m in MILESTONES]
    entered = [F.least(*days[i:]) if i < 4 else days[4] for i in range(5)]
    # Number 5 marks the order's last date, which may be later than its last step.
    steps = order_milestones(events).select(F.posexplode(F.array(*entered, F.greatest(*days))).alias("step", "day"))
    daily = cut_lineage(steps.where(F.col("day").isNotNull()).groupBy("day").agg(
        *[F.count_if(F.col("step") == i).alias(f"n{i}") for i in range(5)]))
    calendar = daily.agg(F.min("day").alias("a"), F.max("day").alias("b")).select(
        F.explode(F.sequence("a", "b")).alias("day"))
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    totals = calendar.join(daily, "day", "left").select(
        "day", *[F.sum(F.coalesce(f"n{i}", F.lit(0))).over(so_far).alias(f"n{i}") for i in range(5)])
    return totals.select("day", F.inline(F.array(*[
        F.struct(F.lit(S.EVENT_NAMES[i]).alias("stage"), (F.col(f"n{i}") - F.col(f"n{i + 1}")).alias("orders"))
        for i in range(4)])))
