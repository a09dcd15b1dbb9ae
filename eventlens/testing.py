"""Helpers to compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

from pyspark.sql import DataFrame, Row


def normalise(v):
    """A comparable, hashable form of a collected value (rows, lists, maps, numbers)."""
    if isinstance(v, Row):
        return tuple(normalise(x) for x in v)
    if isinstance(v, dict):
        return tuple(normalise(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(normalise(x) for x in v)
    if isinstance(v, Decimal):
        v = float(v)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, bool):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def duckdb_rows(base_dir: str, sql: str) -> list[tuple]:
    """Run ``sql`` in DuckDB with every ``<base_dir>/<name>.parquet`` as a view ``name``."""
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in sorted(os.listdir(base_dir)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{base_dir}/{f}')")
    return [tuple(normalise(x) for x in r) for r in con.execute(sql).fetchall()]


def spark_rows(df: DataFrame) -> list[tuple]:
    return [tuple(normalise(x) for x in r) for r in df.collect()]


def close(a, b, rel: float = 1e-6) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, rel) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-6)
    return a == b


def same_rows(got: list[tuple], want: list[tuple], ordered: bool = False) -> tuple[bool, str]:
    """Multiset (or ordered) equality with float tolerance; a message on mismatch."""
    if len(got) != len(want):
        return False, f"row count {len(got)} != {len(want)}"
    g = got if ordered else sorted(got, key=_key)
    w = want if ordered else sorted(want, key=_key)
    for i, (x, y) in enumerate(zip(g, w)):
        if not close(x, y):
            return False, f"row {i}: {x!r} != {y!r}"
    return True, ""
