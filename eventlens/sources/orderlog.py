"""Decoders for order events: the application-log text form and the JSON-lines feed.

Both produce the canonical order event (``schemas.ORDER_EVENT``) plus ``line_id``.
Each payload is parsed once with ``from_json`` against a declared schema; no
schema is inferred and no row leaves the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens import schemas as S
from eventlens.functions import LOG_TIME_FORMAT, is_uuid, one_json_object, parse_event_time
from eventlens.sources import REASON, SKIP, Parsed, split_tagged

# An order-event log line: date, time, optional padding, level, pid, ' --- [',
# thread (greedy), '] ', event name, ':', payload.  Groups: 1 date, 2 time,
# 4 level, 5 pid, 6 thread, 7 event name, 8 payload.  Not anchored at the start.
ORDER_LINE_PATTERN = (
    r"(?s)(\d{4}-\d{2}-\d{2}) (\d{2}:\d{2}:\d{2}\.\d{3})(\s*)([^ ]*) ([^ ]*) --- "
    r"\[(.*)\] ([A-Za-z0-9$_]+):(.*)\z"
)

_JSON_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": S.CORRUPT}


def parse_payload(text: Column) -> Column:
    """Parse a payload against the declared payload schema (dates still text)."""
    return F.from_json(text, S.ORDER_PAYLOAD, _JSON_OPTIONS)


def bad_ids(p: Column) -> Column:
    """True when id or orderId is not a UUID, or a present customerId or item id is not."""
    bad_item = F.exists(p["items"], lambda i: i["id"].isNotNull() & ~is_uuid(i["id"]))
    return (~F.coalesce(is_uuid(p["id"]), F.lit(False))
            | ~F.coalesce(is_uuid(p["orderId"]), F.lit(False))
            | (p["customerId"].isNotNull() & ~is_uuid(p["customerId"]))
            | F.coalesce(bad_item, F.lit(False)))


def _canonical(line_id: Column, name: Column, p: Column, dates: dict[str, Column],
               created_only: bool) -> list[Column]:
    created = name == "OrderCreated"
    cust = F.lower(p["customerId"])
    items = p["items"]
    return [
        line_id.alias("line_id"),
        F.lower(p["id"]).alias("id"),
        name.alias("eventName"),
        p["status"].alias("status"),
        F.lower(p["orderId"]).alias("orderId"),
        (F.when(created, cust) if created_only else cust).alias("customerId"),
        (F.when(created, items) if created_only else items).alias("items"),
    ] + [dates[d].alias(d) for d in S.DATE_FIELDS]


def decode_order_log(lines: DataFrame, line_col: str = "line", header_time: bool = False,
                     fields: Sequence[str] = S.EVENT_COLUMNS) -> Parsed:
    """Decode order-event log lines into canonical events.

    Lines that are not event lines, or whose event name is not one of the five
    lifecycle events, are skipped.  An event line is rejected when its payload is
    not one JSON object or carries an id that is not a UUID.  Each event keeps
    only its own date; customerId and items only on OrderCreated.

    The header pattern runs twice per candidate line (event name, payload): a
    non-empty name group already proves the match.  The payload is parsed once.
    Only ``fields`` are built, so a report that needs no dates parses none.
    With ``header_time`` the rows also carry ``logged_at``, the writer's clock
    from the line header (one more pattern run per line).
    """
    line = F.col(line_col)
    headed = (lines.where(line.contains(" --- ["))
              .select("line_id", line_col,
                      F.regexp_extract(line, ORDER_LINE_PATTERN, 7).alias("_name"),
                      F.regexp_extract(line, ORDER_LINE_PATTERN, 8).alias("_payload")))
    nm = F.col("_name")
    known = nm.isin(S.EVENT_NAMES)
    logged = []
    if header_time:
        stamp = F.concat_ws(" ", F.regexp_extract(line, ORDER_LINE_PATTERN, 1),
                            F.regexp_extract(line, ORDER_LINE_PATTERN, 2))
        logged = [F.when(known, F.try_to_timestamp(stamp, F.lit(LOG_TIME_FORMAT))).alias("logged_at")]
    candidates = headed.select("line_id", line_col, "_name", "_payload", (~known).alias(SKIP),
                               F.when(known, parse_payload(F.col("_payload"))).alias("_p"), *logged)
    p = F.col("_p")
    own_dates = {d: F.when(nm == ev, parse_event_time(p[d])) for ev, _, d in S.STAGES}
    extra = ["logged_at"] if header_time else []
    tagged = candidates.select(
        *_canonical(F.col("line_id"), nm, p, own_dates, created_only=True),
        *extra, F.col(line_col), SKIP,
        F.when(~one_json_object(F.col("_payload")), "not_json_object")
         .when(bad_ids(p), "bad_uuid").alias(REASON))
    return split_tagged(tagged, [*fields, *extra], ["line_id", line_col])


def decode_order_json(lines: DataFrame, json_col: str = "json", zone: str = "UTC",
                      fields: Sequence[str] = S.EVENT_COLUMNS) -> Parsed:
    """Decode JSON-lines order events into canonical events.

    Keys map by exact name; absent keys and JSON nulls give null; unknown keys are
    ignored.  A line is rejected when it is not one JSON object, carries an id
    that is not a UUID, or has a date that does not parse.  Events of other kinds
    are skipped.  Dates are read as wall time in ``zone`` (UTC by default).  The
    rows hold ``fields`` only.
    """
    text = F.col(json_col)
    parsed = lines.select("line_id", json_col, parse_payload(text).alias("_p"))
    p = F.col("_p")
    dates = {d: parse_event_time(p[d], zone) for d in S.DATE_FIELDS}
    bad_date = F.lit(False)
    for d in S.DATE_FIELDS:
        bad_date = bad_date | (p[d].isNotNull() & dates[d].isNull())
    malformed = ~one_json_object(text)
    tagged = (parsed
              .select(*_canonical(F.col("line_id"), p["eventName"], p, dates, created_only=False),
                      text,
                      (~malformed & ~F.coalesce(p["eventName"].isin(S.EVENT_NAMES), F.lit(False)))
                      .alias(SKIP),
                      F.when(malformed, "not_json_object")
                       .when(bad_ids(p), "bad_uuid")
                       .when(bad_date, "bad_date").alias(REASON)))
    return split_tagged(tagged, list(fields), ["line_id", json_col])


def raw_order_ids(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """The orderId text of every lifecycle event line whose payload is a JSON object.

    Taken before any UUID check, exactly as written.
    """
    line = F.col(line_col)
    shaped = (lines.where(line.contains(" --- ["))
              .select(F.regexp_extract(line, ORDER_LINE_PATTERN, 7).alias("_name"),
                      F.regexp_extract(line, ORDER_LINE_PATTERN, 8).alias("_payload"))
              .where(F.col("_name").isin(S.EVENT_NAMES))
              .select("_payload", F.from_json("_payload", S.PAYLOAD_SHAPE, _JSON_OPTIONS).alias("_s")))
    return (shaped
            .where(one_json_object(F.col("_payload")))
            .select(F.col("_s")["orderId"].alias("raw_order_id"))
            .where(F.col("raw_order_id").isNotNull()))


def decode_cancellations(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``(orderId, cancelled)`` of every OrderCancelled line with real ids and a real date; others are left out."""
    line, p = F.col(line_col), F.col("_p")
    return (lines.where(line.contains("OrderCancelled:"))
            .select(F.regexp_extract(line, ORDER_LINE_PATTERN, 7).alias("_name"),
                    F.regexp_extract(line, ORDER_LINE_PATTERN, 8).alias("_payload"))
            .where((F.col("_name") == "OrderCancelled") & one_json_object("_payload"))
            .select(F.from_json("_payload", "id string, orderId string, cancelledDate string").alias("_p"))
            .where(is_uuid(p["id"]) & is_uuid(p["orderId"]))
            .select(F.lower(p["orderId"]).alias("orderId"), parse_event_time(p["cancelledDate"]).alias("cancelled"))
            .where(F.col("cancelled").isNotNull()))


def log_payloads(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``(payload)``: the payload text of every event line, whatever its event's name."""
    line = F.col(line_col)
    return (lines.where(line.contains(" --- ["))
            .select(F.when(F.regexp_extract(line, ORDER_LINE_PATTERN, 7) != "", F.regexp_extract(line, ORDER_LINE_PATTERN, 8))
                    .alias("payload")).where("payload is not null"))
