"""Sinks that write canonical order events and clickstream rows back to text.

Each ``*_lines`` function returns the text as a DataFrame (keyed by the input's
``line_id``); each ``write_*`` function appends or overwrites text files in a
folder with Spark's text writer.  Session zone UTC.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens import schemas as S
from eventlens.functions import EVENT_TIME_FORMAT, LOCAL_TIME_FORMAT, LOG_TIME_FORMAT


def _fmt(ts: Column) -> Column:
    return F.date_format(ts, EVENT_TIME_FORMAT)


def _own_date_text(name: Column) -> list[Column]:
    return [F.when(name == ev, _fmt(F.col(d))).alias(d) for ev, _, d in S.STAGES]


def order_log_lines(events: DataFrame) -> DataFrame:
    """Render events as ``<time> INFO <pid> --- [thread-<t>] <eventName>:<json>`` lines.

    The header time is the event's own date; pid and thread come from a hash of
    line_id.  The payload holds id, orderId, eventName, status and the event's
    own fields (customerId and items on OrderCreated, its own date), nulls left
    out.  A ``]`` followed by a space can only occur inside a JSON string here,
    so it is written as the escape ``\\u005d``: the header pattern's greedy
    thread group then cannot mistake payload text for the event name.
    """
    name = F.col("eventName")
    created = name == "OrderCreated"
    payload = F.to_json(F.struct(
        F.col("id"), F.col("orderId"), name.alias("eventName"), F.col("status"),
        F.when(created, F.col("customerId")).alias("customerId"),
        F.when(created, F.col("items")).alias("items"),
        *_own_date_text(name)))
    payload = F.regexp_replace(payload, r"\] ", r"\\u005d ")
    own = F.coalesce(*[F.when(name == ev, F.col(d)) for ev, _, d in S.STAGES],
                     F.timestamp_seconds(F.lit(0)))
    pid = F.pmod(F.xxhash64(F.col("line_id"), F.lit(1)), F.lit(20_000))
    thread = F.pmod(F.xxhash64(F.col("line_id"), F.lit(2)), F.lit(50))
    line = F.format_string("%s INFO %d --- [thread-%d] %s:%s",
                           F.date_format(own, LOG_TIME_FORMAT), pid, thread, name, payload)
    return events.select("line_id", line.alias("line"))


def event_json(*extra: str) -> Column:
    """A canonical event as one JSON object, ``extra`` columns first; null fields are left out."""
    return F.to_json(F.struct(
        *extra, "id", "orderId", "eventName", "status", "customerId", "items",
        *[_fmt(F.col(d)).alias(d) for d in S.DATE_FIELDS]))


def order_json_lines(events: DataFrame) -> DataFrame:
    """Render events as one JSON object per line; null fields are left out."""
    return events.select("line_id", event_json().alias("json"))


def write_text(lines: DataFrame, path: str, col: str, mode: str = "append") -> None:
    """Write one text line per row to ``path`` (append by default)."""
    lines.select(col).write.mode(mode).text(path)


def write_order_log(events: DataFrame, path: str) -> DataFrame:
    """Append events to ``path`` as log lines; returns the lines written."""
    lines = order_log_lines(events)
    write_text(lines, path, "line")
    return lines


def write_order_json(events: DataFrame, path: str) -> DataFrame:
    """Append events to ``path`` as JSON lines; returns the lines written."""
    lines = order_json_lines(events)
    write_text(lines, path, "json")
    return lines


def clickstream_lines(rows: DataFrame) -> DataFrame:
    """Visit and purchase rows (kind, date, clientId, productId, processId) as text lines."""
    ts = F.date_format(F.col("date"), LOCAL_TIME_FORMAT)
    return rows.select("kind", F.concat_ws(" ", ts, "clientId", "productId", "processId").alias("line"))


def write_clickstream(rows: DataFrame, visit_dir: str, purchase_dir: str) -> None:
    """Overwrite the visit and purchase text folders the clickstream parsers read."""
    lines = clickstream_lines(rows)
    write_text(lines.where(F.col("kind") == "visit"), visit_dir, "line", mode="overwrite")
    write_text(lines.where(F.col("kind") == "purchase"), purchase_dir, "line", mode="overwrite")
