"""Column functions: native Spark expressions, so they stay inside whole-stage codegen.

None of these needs a Python UDF; each returns a ``Column`` to use in
``select``/``where``/``agg`` over tables of any size.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# A UUID: 8-4-4-4-12 hexadecimal digits joined by hyphens, any letter case.
UUID_PATTERN = r"\A[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\z"

# Characters deleted from every word before counting it.
WORD_PUNCTUATION = r"[-+.^:,]"

# Timestamp layouts.
EVENT_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"   # payload dates, 'Z' meaning UTC
LOG_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS"          # log line header
LOCAL_TIME_FORMAT = "dd.MM.yyyy HH:mm:ss"            # clickstream lines

MILLIS_PER_DAY = 86_400_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokenize(line) -> Column:
    """Split a line at every single space, dropping trailing empty tokens.

    Leading and doubled spaces give empty tokens; an empty line gives one empty
    token and a line of only spaces gives none.
    """
    line = _col(line)
    trimmed = F.rtrim(line)
    return (F.when(line == "", F.array(F.lit("")))
            .when(trimmed == "", F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, " ", -1)))


def strip_punctuation(word) -> Column:
    """Delete every ``- + . ^ : ,`` from a word; nothing else changes."""
    return F.regexp_replace(_col(word), WORD_PUNCTUATION, "")


def split_fields(line, sep: str) -> Column:
    """Split at every ``sep`` (a single literal character) and drop trailing empty fields."""
    esc = re.escape(sep)
    stripped = F.regexp_replace(_col(line), f"(?:{esc})+$", "")
    return (F.when(stripped == "", F.when(_col(line) == "", F.array(F.lit("")))
                   .otherwise(F.array().cast("array<string>")))
            .otherwise(F.split(stripped, esc, -1)))


def whole_number(text) -> Column:
    """Trim spaces and read a whole number of any length; null when the text is not one or exceeds a bigint."""
    t = F.trim(_col(text))
    return F.when(t.rlike(r"\A[+-]?[0-9]+\z"), t.try_cast("long"))


def one_json_object(text) -> Column:
    """True when the text is exactly one well-formed JSON object, whatever its fields hold.

    A JSON reader stops after the first value, so the text is read inside an
    array and inside an object at once: only a single value fits in both places.
    """
    t = _col(text)
    framed = F.concat(F.lit('{"list":['), t, F.lit('],"field":{"value":'), t, F.lit("}}"))
    broken = F.from_json(framed, "none string, _broken string",
                         {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_broken"})["_broken"].isNotNull()
    return F.coalesce(t.rlike(r"\A\s*\{") & ~broken, F.lit(False))


def prefix_label(value, prefix: str = "Name: ") -> Column:
    """``prefix + value``; null stays null."""
    return F.concat(F.lit(prefix), _col(value))


def is_uuid(text) -> Column:
    """True when the text is a UUID (8-4-4-4-12 hex digits, any case)."""
    return _col(text).rlike(UUID_PATTERN)


def parse_local_time(date_text, time_text) -> Column:
    """Read ``dd.MM.yyyy`` and ``HH:mm:ss`` in the session zone; null for impossible times."""
    return F.try_to_timestamp(F.concat_ws(" ", _col(date_text), _col(time_text)),
                              F.lit(LOCAL_TIME_FORMAT))


def parse_event_time(text, zone: str = "UTC") -> Column:
    """Read ``yyyy-MM-ddTHH:mm:ss.SSSZ`` as wall time in ``zone`` and return the instant.

    With the session in UTC, the text is first read as a UTC wall time, then
    shifted by the zone's rules: a time in a spring-forward gap moves forward by
    the gap, a time in the repeated autumn hour takes the earlier instant.
    """
    wall = F.try_to_timestamp(_col(text), F.lit(EVENT_TIME_FORMAT))
    if zone.upper() == "UTC":
        return wall
    return F.to_utc_timestamp(wall, zone)


def millis_between(start, end) -> Column:
    """``end - start`` in milliseconds."""
    return F.unix_millis(_col(end)) - F.unix_millis(_col(start))


def whole_days(start, end) -> Column:
    """Elapsed 24-hour periods from start to end, truncated toward zero (-1 ms gives 0)."""
    return div_toward_zero(millis_between(start, end), MILLIS_PER_DAY)


def div_toward_zero(num, den: int) -> Column:
    """Integral division truncating toward zero, in exact long arithmetic."""
    num = _col(num).cast("long")
    # ``%`` keeps the dividend's sign, so num - num % den is the multiple toward zero.
    return ((num - num % F.lit(den)) / F.lit(den)).cast("long")


def row_to_map(**cols) -> Column:
    """Named columns to one ``map<string,string>`` from name to value."""
    parts = []
    for name, c in cols.items():
        parts += [F.lit(name), _col(c).cast("string")]
    return F.create_map(*parts)


def event_to_json(event_cols: dict[str, Column]) -> Column:
    """Serialise named fields as one JSON object; null fields are left out."""
    return F.to_json(F.struct(*[c.alias(n) for n, c in event_cols.items()]))


def format_event_time(ts) -> Column:
    """Render a timestamp as ``yyyy-MM-ddTHH:mm:ss.SSSZ`` (session zone UTC)."""
    return F.date_format(_col(ts), EVENT_TIME_FORMAT)


def shift_and_format(ts, unit: str, amount, fmt: str) -> Column:
    """Add ``amount`` of ``unit`` (MILLISECOND, SECOND, DAY...) and format the result."""
    amt = amount if isinstance(amount, Column) else F.lit(amount)
    return F.date_format(F.timestamp_add(unit, amt, _col(ts)), fmt)
