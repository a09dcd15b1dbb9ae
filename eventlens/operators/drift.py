"""Which fields JSON payloads hold, with which types, and when that changes."""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions import parse_event_time

SHAPE = "struct<event_name:string,date:string,fields:array<struct<path:string,type:string>>>"
TYPES = {str: "string", bool: "boolean", type(None): "null", dict: "object", list: "array", int: "number", float: "number"}


def _object(pairs: list) -> dict:
    found = dict(pairs)
    if len(found) < len(pairs):
        raise ValueError("a key stands twice")
    return found


def _no_number(text: str):
    raise ValueError(f"{text} is no JSON")


# Numbers matter by their type only, so those of any length are read as 0.
_READER = json.JSONDecoder(object_pairs_hook=_object, parse_constant=_no_number, parse_int=lambda _: 0, parse_float=lambda _: 0.0)


def payload_shape(text: str | None) -> dict | None:
    """Event name, own date and the set of (path, type) of a payload; None unless it is one JSON object without doubled keys."""
    try:
        whole = _READER.decode(text or "")
    except (ValueError, RecursionError):
        return None
    if not isinstance(whole, dict):
        return None
    found, open_values = set(), [("", whole)]
    while open_values:
        at, value = open_values.pop()
        children = ([(f"{at}.{key}" if at else key, child) for key, child in value.items()] if isinstance(value, dict)
                    else [(f"{at}[]", child) for child in value])
        found.update((path, TYPES[type(child)]) for path, child in children)
        open_values += [(path, child) for path, child in children if isinstance(child, (dict, list))]
    name = whole.get("eventName")
    name = name if isinstance(name, str) else None
    # Each kind of event has its own date: OrderShipped the shippedDate.
    date = whole.get(f"{name.removeprefix('Order').lower()}Date") if name else None
    return {"event_name": name, "date": date if isinstance(date, str) else None,
            "fields": [{"path": path, "type": kind} for path, kind in found]}


def _shapes(payloads: pd.Series) -> pd.DataFrame:
    none = {"event_name": None, "date": None, "fields": None}
    return pd.DataFrame([payload_shape(text) or none for text in payloads], columns=list(none))


def payload_drift(payloads: DataFrame) -> DataFrame:
    """One row per feed, event name, day, path and type in ``payloads (feed, payload)``, with the number of payloads.

    A path joins the keys from the outside in with ``.``; ``[]`` stands for an array's elements.  Payloads that
    aren't one JSON object, or hold a key twice in one object, are left out.  ``is_first`` and ``is_last``
    mark the first and last day on which a feed's events have that path and type; they are false without a day.
    """
    shape = F.pandas_udf(_shapes, SHAPE)
    key = ["feed", "event_name", "path", "type"]
    counts = (payloads.select("feed", shape("payload").alias("s")).select(
        "feed", "s.event_name", F.to_date(parse_event_time("s.date")).alias("day"), F.inline("s.fields"))
        .groupBy("feed", "event_name", "day", "path", "type").agg(F.count("*").alias("events")))
    span = Window.partitionBy(*key)
    mark = lambda edge: F.coalesce(F.col("day") == edge("day").over(span), F.lit(False))
    return counts.select("feed", "event_name", "day", "path", "type", "events", mark(F.min).alias("is_first"), mark(F.max).alias("is_last"))
