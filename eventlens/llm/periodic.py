"""Periodic runs of words: stretches that repeat one phrase at least three times in a row.

Periods are searched by octave, from a number up to its double.  For each octave a text is cut
into overlapping tiles as long as that octave needs.  A tile is solved by itself: at boundaries
a fraction of a period apart it is compared with itself one period on, by hashes first, and
from a match the reach of the period is followed word by word to both sides.  A run longer than
a tile leaves a fragment in each; the fragments are shuffled by text and period and stitched.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.llm.shingles import ODD, SHIFT, mix
from eventlens.llm.store import written

REPEATS = 3      # periods in a run, at least
LEAST_WORDS = 24  # words in a run, at least
# Runs with shorter periods than this are long enough to be found in one common octave.
SHORT = LEAST_WORDS // REPEATS
TILE_WORDS = 4096

RUN = "struct<start:bigint,length:bigint,period:bigint>"


def octaves(n: int) -> Iterator[tuple[int, int]]:
    """First period, and the one after the last, of each octave that a text of ``n`` words can hold."""
    low, high = 1, SHORT
    while n >= max(LEAST_WORDS, REPEATS * low):
        yield low, high
        low, high = high, 2 * high


def tiles(n: int, low: int, high: int, core: int = TILE_WORDS) -> Iterator[tuple[int, int, int, int]]:
    """``(from, to, first boundary, end of boundaries)`` of the tiles of an octave.

    Tiles overlap by three of the longest periods, so each run is found from its first boundary on.
    """
    core = max(core // high, 8) * high
    for at in range(0, n, core):
        yield max(0, at - high), min(n, at + core + REPEATS * high), at, min(n, at + core)


def doubled(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hashes of all stretches of ``2 * width`` words, from those of ``width`` words."""
    hashes = hashes[:-width] * ODD + hashes[width:]
    hashes ^= hashes >> SHIFT
    return hashes


def tile_fragments(codes: np.ndarray, hashes: np.ndarray, low: int, high: int, first: int, last: int) -> set[tuple[int, int, int]]:
    """``(period, from, to)``: maximal stretches within a tile where each word equals the one a period on.

    ``hashes`` has those of all stretches of ``max(low, SHORT)`` words.  Looks at boundaries between ``first`` and
    ``last`` only.  Multiples of a shorter period are left out.
    """
    size = max(low, SHORT)
    step = size if low == 1 else size // 2
    at = np.arange(first, min(last, len(hashes) - low), step)
    if not len(at):
        return set()
    # A row per boundary: the stretches that begin `low` to `high - 1` words on.  The last rows reach beyond the tile.
    longer = np.concatenate((hashes, np.zeros(high, np.uint64)))
    later = np.ndarray((len(at), high - low), np.uint64, longer, 8 * (first + low), (8 * step, 8))
    row, period = np.nonzero(later == hashes[at, None])
    if not len(row):
        return set()
    start, period = at[row], period + low
    # In a run, the first boundary is followed by at least one and a half periods of equal words.
    more = np.maximum(size, (3 * period + 1) // 2) - size
    inside = start + period + more < len(hashes)
    start, period, more = start[inside], period[inside], more[inside]
    same = hashes[start + more] == hashes[start + period + more]
    middle = start + np.minimum(more, size)
    same &= hashes[middle] == hashes[middle + period]
    start, period = start[same], period[same]
    if not len(start):
        return set()
    # The shortest distance at which the boundary's stretch returns; where it divides the period, that is no new one.
    places, back = np.unique(start, return_inverse=True)
    near = np.lib.stride_tricks.sliding_window_view(np.r_[hashes, np.zeros(size, np.uint64)], size - 1)
    again = near[places + 1] == hashes[places, None]
    root = np.where(again.any(axis=1), again.argmax(axis=1) + 1, 0)[back]
    tail = np.maximum(start + period - root - size, start)
    multiple = (root > 0) & (root < period) & (period % np.maximum(root, 1) == 0)
    multiple &= hashes[tail] == hashes[tail + root]
    found = set()
    for q in np.unique(period[~multiple]).tolist():
        breaks = np.r_[-1, np.flatnonzero(codes[:-q] != codes[q:]), len(codes) - q]
        after = np.searchsorted(breaks, start[~multiple & (period == q)])
        found |= {(q, a + 1, b) for a, b in zip(breaks[after - 1].tolist(), breaks[after].tolist()) if b > a + 1}
    return found


def fragments(words: list, core: int = TILE_WORDS) -> list[tuple[int, int, int]]:
    """``(period, from, to)`` of the fragments of all runs of ``words``; ``to`` is a period before the fragment's end."""
    found = []
    number = {word: i for i, word in enumerate(set(words))}
    if len(words) < LEAST_WORDS or len(number) == len(words):
        return found
    codes = np.array([number[word] for word in words], np.uint64)
    hashes, width = mix(codes + np.uint64(1)), 1
    while width < SHORT:
        hashes, width = doubled(hashes, width), 2 * width
    ordered = np.sort(hashes)
    if not np.any(ordered[1:] == ordered[:-1]):
        return found    # a run has the same eight words in two places
    for low, high in octaves(len(words)):
        while width < low:
            hashes, width = doubled(hashes, width), 2 * width
        for start, end, first, last in tiles(len(words), low, high, core):
            for period, a, b in tile_fragments(codes[start:end], hashes[start:end - width + 1], low, high, first - start, last - start):
                cut = a == 0 < start or b == end - start - period < len(words) - start - period
                if cut or b - a + period >= max(LEAST_WORDS, REPEATS * period):
                    found.append((period, start + a, start + b))
    return found


def _fragment_batches(batches):
    kind = pa.list_(pa.struct([("period", pa.int64()), ("low", pa.int64()), ("high", pa.int64())]))
    for batch in batches:
        split = [(text or b"").split() for text in batch.column(1).cast(pa.binary()).to_pylist()]
        found = [[dict(zip(("period", "low", "high"), part)) for part in fragments(words)] for words in split]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array([b" ".join(words) for words in split], pa.binary()).cast(pa.string()),
             pa.array([len(words) for words in split], pa.int64()), pa.array(found, kind)],
            names=["id", "text", "n_words", "fragments"])


def without_repeats(text: str, runs: list[dict]) -> str:
    """``text``, single-spaced words, without those that a run contains after its first period."""
    words = text.split(" ")
    edge = np.zeros(len(words) + 1, np.int64)
    for run in runs:
        edge[run["start"] + run["period"]] += 1
        edge[run["start"] + run["length"]] -= 1
    return " ".join([words[i] for i in np.flatnonzero(np.cumsum(edge[:-1]) == 0)])


def _collapse_batches(batches):
    for batch in batches:
        texts = [without_repeats(text, runs) if runs else text
                 for text, runs in zip(batch.column("text").to_pylist(), batch.column("runs").to_pylist())]
        yield batch.set_column(batch.schema.get_field_index("text"), "text", pa.array(texts, pa.string()))


def stitched(pieces: DataFrame, key: str) -> DataFrame:
    """``(key, start, length, period)``: the runs whose fragments ``(key, period, low, high)`` overlap or touch."""
    along = Window.partitionBy(key, "period").orderBy("low", "high")
    before = F.max("high").over(along.rowsBetween(Window.unboundedPreceding, -1))
    joined = (pieces.withColumn("new", F.when(F.col("low") <= before, 0).otherwise(1))
              .withColumn("run", F.sum("new").over(along.rowsBetween(Window.unboundedPreceding, 0))))
    length = F.max("high") - F.min("low") + F.col("period")
    return (joined.groupBy(key, "period", "run").agg(F.min("low").alias("start"), length.alias("length"))
            .where(F.col("length") >= F.greatest(F.lit(LEAST_WORDS), REPEATS * F.col("period")))
            .select(key, "start", "length", "period"))


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, n_words, runs, text)`` for every row of ``docs``; other columns are ignored, repeated rows stay.

    Words are separated by ASCII white space.  ``runs`` has ``start`` (number of the first word,
    from 0), ``length`` and ``period`` in words, by start and period, of each longest stretch
    with one smallest period that holds it three times and has 24 words.  ``text`` is what is left, joined by single
    spaces, when runs keep only their first period.  A null text counts as empty.

    Only texts that hold fragments are stored and shuffled.  The others are read again for the
    result, which costs less than storing them.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    solved = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        _fragment_batches, f"id {kind}, text string, n_words bigint, "
                           "fragments array<struct<period:bigint,low:bigint,high:bigint>>")
    periodic = written(solved.where(F.size("fragments") > 0).withColumn("row", F.monotonically_increasing_id()),
                       "periodic-texts")
    runs = (stitched(periodic.select("row", F.inline("fragments")), "row").groupBy("row")
            .agg(F.sort_array(F.collect_list(F.struct("start", "length", "period"))).alias("runs")))
    none = F.array().cast(f"array<{RUN}>")
    collapsed = periodic.join(runs, "row", "left").select("id", "n_words", F.coalesce("runs", none).alias("runs"), "text")
    plain = solved.where(F.size("fragments") == 0).select("id", "n_words", none.alias("runs"), "text")
    return (plain.unionByName(collapsed.mapInArrow(_collapse_batches, f"id {kind}, n_words bigint, runs array<{RUN}>, text string"))
            .withColumnRenamed("id", id_col))
