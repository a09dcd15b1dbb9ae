"""Order-lifecycle analytics over canonical order events.

All per-order figures come from one hash aggregation keyed by ``orderId``
(partial aggregates on the map side, so replayed or hot orders never move whole
event lists); reports then filter, rank or histogram that per-order table.
Dates are compared as instants and spans measured in milliseconds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens import schemas as S
from eventlens.functions import div_toward_zero, millis_between, MILLIS_PER_DAY
from eventlens.operators.relational import top_k

MILESTONES = ["created", "validated", "approved", "shipped", "completed"]


def stage_index(name: Column) -> Column:
    """1 for OrderCreated ... 5 for OrderCompleted, 0 for anything else."""
    return F.array_position(F.array(*[F.lit(n) for n in S.EVENT_NAMES]), name).cast("int")


def stage_name(index: Column) -> Column:
    """The event name of a stage index (null for 0 or null)."""
    return F.when(index > 0, F.element_at(F.array(*[F.lit(n) for n in S.EVENT_NAMES]), index))


def basket_value(items: Column) -> Column:
    """Sum of quantity times price over a basket; null quantities or prices add 0."""
    return F.aggregate(items, F.lit(0.0),
                       lambda acc, i: acc + F.coalesce(i["quantity"] * i["price"], F.lit(0.0)))


def order_milestones(events: DataFrame) -> DataFrame:
    """One row per orderId: the earliest of each milestone date, event counts, progress.

    Columns: orderId, created .. completed, event_count, has_created,
    has_completed, max_stage.
    """
    name = F.col("eventName")
    return events.groupBy("orderId").agg(
        *[F.min(d).alias(m) for d, m in zip(S.DATE_FIELDS, MILESTONES)],
        F.count(F.lit(1)).alias("event_count"),
        F.max(name == "OrderCreated").alias("has_created"),
        F.max(name == "OrderCompleted").alias("has_completed"),
        F.max(stage_index(name)).alias("max_stage"),
    )


def order_facts(events: DataFrame, streaming: bool = False) -> DataFrame:
    """One row per order with milestones, counts, customer, basket size and value.

    customerId, item_count and order_value come from the OrderCreated event with
    the earliest createdDate (ties by lowest line_id) and are null without one.
    Streaming aggregation has no distinct aggregates, so with ``streaming`` the
    distinct event ids are counted from the order's id set (a handful per order).
    """
    name = F.col("eventName")
    created = name == "OrderCreated"
    pick_order = F.when(created, F.struct(F.col("createdDate").isNull().alias("_undated"),
                                          F.col("createdDate").alias("_at"),
                                          F.col("line_id").alias("_line")))
    picked = F.struct(F.col("customerId").alias("customerId"),
                      F.coalesce(F.size("items"), F.lit(0)).cast("int").alias("item_count"),
                      F.coalesce(basket_value(F.col("items")), F.lit(0.0)).alias("order_value"))
    agg = events.groupBy("orderId").agg(
        *[F.min(d).alias(m) for d, m in zip(S.DATE_FIELDS, MILESTONES)],
        F.count(F.lit(1)).alias("event_count"),
        (F.size(F.collect_set("id")) if streaming else F.count_distinct("id")).alias("distinct_events"),
        F.min_by(picked, pick_order).alias("_created_event"),
        F.max(stage_index(name)).alias("_max_stage"),
    )
    ce = F.col("_created_event")
    return agg.select(
        "orderId",
        ce["customerId"].alias("customerId"),
        *MILESTONES,
        "event_count",
        F.col("distinct_events").cast("long").alias("distinct_events"),
        ce["item_count"].alias("item_count"),
        ce["order_value"].alias("order_value"),
        stage_name(F.col("_max_stage")).alias("last_stage"),
    )


def span_days(events: DataFrame, start: str, end: str) -> DataFrame:
    """Per order: the earliest ``start`` and ``end`` milestones and the whole days between them.

    ``start``/``end`` are milestone names (created, validated, approved,
    shipped, completed).  Orders lacking either date are left out; negative
    spans are kept; ``event_count`` is returned for gating.
    """
    dates = dict(zip(MILESTONES, S.DATE_FIELDS))
    return spans(events.groupBy("orderId").agg(*[F.min(dates[m]).alias(m) for m in (start, end)],
                                               F.count(F.lit(1)).alias("event_count")), start, end)


def spans(milestones: DataFrame, start: str, end: str) -> DataFrame:
    """Whole days between two milestones of each order that has both, from a table with one row per order."""
    return milestones.where(F.col(start).isNotNull() & F.col(end).isNotNull()).select(
        "orderId", "event_count", start, end,
        div_toward_zero(millis_between(F.col(start), F.col(end)), MILLIS_PER_DAY).alias("days"))


def created_to_completed_days(events: DataFrame) -> DataFrame:
    """Whole days from creation to completion per order (earliest date of each)."""
    return span_days(events, "created", "completed")


def approved_to_shipped_days(events: DataFrame) -> DataFrame:
    """Whole days from approval to shipping per order (earliest date of each)."""
    return span_days(events, "approved", "shipped")


def event_counts(events: DataFrame, ascending: bool = False) -> DataFrame:
    """Report 1: events per eventName, by count (either direction), ties by name."""
    counts = events.groupBy("eventName").agg(F.count(F.lit(1)).alias("count"))
    cnt = F.col("count").asc() if ascending else F.col("count").desc()
    return counts.orderBy(cnt, F.col("eventName").asc())


def _span_report(events: DataFrame, start: str, end: str, gate: str,
                 counts_allowed: tuple[int, ...], k: int) -> DataFrame:
    m = span_days(events, start, end)
    if gate == "event_count":
        m = m.where(F.col("event_count").isin(*counts_allowed))
    elif gate == "non_negative":
        m = m.where(F.col("days") >= 0)
    else:
        raise ValueError(f"unknown gate {gate!r}")
    ranked = top_k(m.select("orderId", "days"), [F.col("days").desc(), F.col("orderId").asc()], k)
    return ranked.select(F.col("rank").cast("int"), "orderId", "days")


def longest_orders(events: DataFrame, k: int = 10, gate: str = "event_count") -> DataFrame:
    """Report 2: orders with the most whole days from creation to completion.

    ``gate='event_count'`` keeps fully logged orders (exactly five events,
    repeats included) and keeps negative spans; ``gate='non_negative'`` keeps any
    order with both dates whose span is at least 0 days.
    """
    return _span_report(events, "created", "completed", gate, (5,), k)


def slowest_shipments(events: DataFrame, k: int = 10, gate: str = "event_count") -> DataFrame:
    """Report 3: orders with the most whole days from approval to shipping.

    ``gate='event_count'`` keeps orders with 4 or 5 events; ``'non_negative'``
    drops negative spans instead.
    """
    return _span_report(events, "approved", "shipped", gate, (4, 5), k)


def top_customers(events: DataFrame, k: int = 10) -> DataFrame:
    """Report 4: customers on the most events (events, not orders, are counted)."""
    counts = (events.where(F.col("customerId").isNotNull())
              .groupBy(F.lower("customerId").alias("customerId"))
              .agg(F.count(F.lit(1)).alias("count")))
    ranked = top_k(counts, [F.col("count").desc(), F.col("customerId").asc()], k)
    return ranked.select(F.col("rank").cast("int"), "customerId", "count")


def first_created_events(events: DataFrame) -> DataFrame:
    """OrderCreated events, each event id once: the copy with the lowest line_id."""
    created = events.where(F.col("eventName") == "OrderCreated")
    cols = [c for c in created.columns if c not in ("id", "line_id")]
    first = created.groupBy("id").agg(
        F.min("line_id").alias("line_id"),
        F.min_by(F.struct(*cols), F.col("line_id")).alias("_e"))
    return first.select("line_id", "id", *[F.col("_e")[c].alias(c) for c in cols])


def _slim_baskets(events: DataFrame) -> DataFrame:
    """Events with only what sales figures need, so that no item description is shuffled."""
    item = lambda i: F.struct(*[i[f].alias(f) for f in ("category", "quantity", "price")])
    return events.select("line_id", "id", "eventName", "orderId", "customerId", "createdDate",
                         F.transform("items", item).alias("items"))


def category_revenue(events: DataFrame) -> DataFrame:
    """Units and revenue per item category over distinct creation events."""
    lines = first_created_events(_slim_baskets(events)).select("orderId", F.explode("items").alias("i"))
    i = F.col("i")
    return lines.groupBy(i["category"].alias("category")).agg(
        F.count_distinct("orderId").alias("orders"),
        F.count(F.lit(1)).alias("items"),
        F.sum(F.coalesce(i["quantity"], F.lit(0))).cast("long").alias("units"),
        F.sum(F.coalesce(i["quantity"] * i["price"], F.lit(0.0))).alias("revenue"),
    ).select("category", F.col("orders").cast("long"), "items", "units", "revenue")


def customer_order_summary(events: DataFrame) -> DataFrame:
    """Per customer: distinct orders, items, spend, first and last order time."""
    created = first_created_events(_slim_baskets(events.where(F.col("customerId").isNotNull())))
    return created.groupBy("customerId").agg(
        F.count_distinct("orderId").cast("long").alias("orders"),
        F.sum(F.coalesce(F.size("items"), F.lit(0))).cast("long").alias("items"),
        F.sum(F.coalesce(basket_value(F.col("items")), F.lit(0.0))).alias("revenue"),
        F.min("createdDate").alias("first_order"),
        F.max("createdDate").alias("last_order"),
    )


def own_date(events: DataFrame) -> Column:
    """The event's own date: the one non-null date field."""
    return F.coalesce(*[F.col(d) for d in S.DATE_FIELDS])


def daily_event_counts(events: DataFrame) -> DataFrame:
    """Events per UTC calendar day and eventName (session zone UTC)."""
    dated = events.select(F.to_date(own_date(events)).alias("day"), "eventName")
    return (dated.where(F.col("day").isNotNull())
            .groupBy("day", "eventName").agg(F.count(F.lit(1)).alias("events")))


def shipping_delay_histogram(events: DataFrame) -> DataFrame:
    """Orders per whole-day delay from approval to shipping (negative kept)."""
    return approved_to_shipped_days(events).groupBy("days").agg(F.count(F.lit(1)).alias("orders"))


def approx_distinct_customers_daily(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct ordering customers per UTC day, one pass."""
    created = events.where((F.col("eventName") == "OrderCreated")
                           & F.col("customerId").isNotNull()
                           & F.col("createdDate").isNotNull())
    return (created.groupBy(F.to_date("createdDate").alias("day"))
            .agg(F.approx_count_distinct("customerId", rsd).cast("double").alias("customers")))


def approx_fulfilment_percentiles(events: DataFrame, qs=(0.5, 0.9, 0.99),
                                  accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of creation-to-completion time in milliseconds.

    ``percentile_approx`` merges per-partition sketches; its rank error is at
    most n / accuracy.
    """
    m = order_milestones(events).where(F.col("created").isNotNull() & F.col("completed").isNotNull())
    span = millis_between(F.col("created"), F.col("completed"))
    qarr = F.array(*[F.lit(q) for q in qs])
    est = m.agg(F.percentile_approx(span, qarr, accuracy).alias("_v"), F.count(F.lit(1)).alias("_n"))
    return (est.where(F.col("_n") > 0)
            .select(F.inline(F.arrays_zip(qarr.alias("q"), F.col("_v").alias("span_ms"))))
            .select(F.col("q").cast("double"), F.col("span_ms").cast("long")))


def orders_missing_created(events: DataFrame) -> DataFrame:
    """Orders seen in the log without any OrderCreated event."""
    name = F.col("eventName")
    agg = events.groupBy("orderId").agg(
        F.count(F.lit(1)).alias("event_count"),
        F.min(F.least(*[F.col(d) for d in S.DATE_FIELDS])).alias("first_seen"),
        F.max(name == "OrderCreated").alias("_has_created"),
        F.max(stage_index(name)).alias("_max_stage"))
    return (agg.where(~F.col("_has_created"))
            .select("orderId", "event_count", "first_seen",
                    stage_name(F.col("_max_stage")).alias("last_stage")))


def order_sequence_anomalies(events: DataFrame) -> DataFrame:
    """Orders with a milestone strictly earlier than a present earlier-stage milestone.

    bad_stage is the first such milestone in stage order; gap_ms its time minus
    the latest earlier milestone (always negative).
    """
    m = order_milestones(events)
    bad_stage, gap = F.lit(None).cast("string"), F.lit(None).cast("long")
    # Walk stages from last to first so the earliest offending stage wins.
    for j in range(len(MILESTONES) - 1, 0, -1):
        cur = F.col(MILESTONES[j])
        prev = F.greatest(*[F.col(x) for x in MILESTONES[:j]]) if j > 1 else F.col(MILESTONES[0])
        is_bad = cur.isNotNull() & prev.isNotNull() & (cur < prev)
        bad_stage = F.when(is_bad, F.lit(S.EVENT_NAMES[j])).otherwise(bad_stage)
        gap = F.when(is_bad, millis_between(prev, cur)).otherwise(gap)
    return (m.select("orderId", bad_stage.alias("bad_stage"), gap.alias("gap_ms"))
            .where(F.col("bad_stage").isNotNull()))


def duplicate_events(events: DataFrame) -> DataFrame:
    """Event ids on more than one row: occurrences, distinct orders, exact replay or not.

    Copies are identical when the smallest and largest digest of the whole row
    (all columns but line_id) are equal, nulls counting as equal; min and max merge
    partially, so only digests are shuffled and no id's copies are collected.
    """
    cols = [c for c in events.columns if c != "line_id"]
    row = F.sha2(F.to_json(F.struct(*cols)), 256)
    agg = events.groupBy("id").agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.count_distinct("orderId").cast("long").alias("order_ids"),
        F.min(row).alias("_lo"), F.max(row).alias("_hi"))
    return (agg.where(F.col("occurrences") > 1)
            .select("id", "occurrences", "order_ids",
                    (F.col("_lo") == F.col("_hi")).alias("identical")))


def order_stage_durations(events: DataFrame) -> DataFrame:
    """Per order: milliseconds between consecutive milestones and in total."""
    m = order_milestones(events)
    pairs = list(zip(MILESTONES, MILESTONES[1:]))
    names = ["to_validated_ms", "to_approved_ms", "to_shipped_ms", "to_completed_ms"]
    return m.select("orderId",
                    *[millis_between(F.col(a), F.col(b)).alias(n) for (a, b), n in zip(pairs, names)],
                    millis_between(F.col("created"), F.col("completed")).alias("total_ms"))


def order_funnel(events: DataFrame) -> DataFrame:
    """Distinct orders reaching each of the five stages, relative to created orders.

    One aggregation over (orderId, stage) pairs, then a five-row pivot by stage;
    the five stage rows always appear, with 0 when no order reached a stage.
    """
    reached = (events.select("orderId", stage_index(F.col("eventName")).alias("stage"))
               .where(F.col("stage") > 0)
               .groupBy("stage").agg(F.count_distinct("orderId").cast("long").alias("orders")))
    counts = reached.agg(*[F.coalesce(F.max(F.when(F.col("stage") == i, F.col("orders"))), F.lit(0))
                           .cast("long").alias(f"s{i}") for i in range(1, 6)])
    created = F.col("s1")
    rows = F.array(*[F.struct(F.lit(i).alias("stage"), F.lit(n).alias("eventName"),
                              F.col(f"s{i}").alias("orders"))
                     for i, n in enumerate(S.EVENT_NAMES, start=1)])
    return (counts.select(F.inline(rows), created.alias("_created"))
            .select(F.col("stage").cast("int"), "eventName", "orders",
                    F.when(F.col("_created") > 0, F.col("orders") / F.col("_created")).alias("share")))


def open_orders(events: DataFrame) -> DataFrame:
    """Orders created but not completed, with customer, creation time and progress."""
    name = F.col("eventName")
    pick = F.when(name == "OrderCreated",
                  F.struct(F.col("createdDate").isNull(), F.col("createdDate"), F.col("line_id")))
    agg = events.groupBy("orderId").agg(
        F.max(name == "OrderCreated").alias("_has_created"),
        F.max(name == "OrderCompleted").alias("_has_completed"),
        F.min_by(F.col("customerId"), pick).alias("customerId"),
        F.min("createdDate").alias("created"),
        F.max(stage_index(name)).alias("_max_stage"))
    return (agg.where(F.col("_has_created") & ~F.col("_has_completed"))
            .select("orderId", "customerId", "created",
                    stage_name(F.col("_max_stage")).alias("last_stage")))


def write_lag(events: DataFrame, late_ms: int = 3_600_000, accuracy: int = 10_000) -> DataFrame:
    """How long after its own date each kind of event was written to the log.

    Needs ``logged_at`` (the header clock).  Per eventName: events with both
    times, those written more than ``late_ms`` after their date, those stamped
    before it, and the approximate median and the maximum lag in milliseconds.
    """
    lag = millis_between(own_date(events), F.col("logged_at"))
    dated = events.select("eventName", lag.alias("lag")).where(F.col("lag").isNotNull())
    return dated.groupBy("eventName").agg(
        F.count(F.lit(1)).alias("events"),
        F.sum((F.col("lag") > late_ms).cast("long")).alias("late_events"),
        F.sum((F.col("lag") < 0).cast("long")).alias("early_events"),
        F.percentile_approx("lag", 0.5, accuracy).cast("long").alias("median_lag_ms"),
        F.max("lag").alias("max_lag_ms"))


def canonical_order_ids(raw_ids: DataFrame) -> DataFrame:
    """Distinct raw orderId spellings, whether each is a UUID, and its canonical form."""
    from eventlens.functions import is_uuid
    raw = F.col("raw_order_id")
    return (raw_ids.select("raw_order_id").distinct()
            .select("raw_order_id", is_uuid(raw).alias("valid"),
                    F.when(is_uuid(raw), F.lower(raw)).alias("canonical")))
