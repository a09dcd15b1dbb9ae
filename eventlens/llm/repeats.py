"""Long byte strings that occur more than once in a corpus, found with suffix arrays.

Every string of ``SIZE`` bytes is filed under the smallest hash among the shorter
strings in it, so equal ones are filed together wherever they stand.  Neighbouring
starts with the same file form one piece of text.  The pieces of a file are put into
a suffix array by two-stage sorting: only suffixes smaller than their successors are
compared, the others follow from them by scanning the buckets of first bytes.
Neighbours in that order that share ``SIZE`` bytes are repeats.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.shingles import ODD, mix
from eventlens.llm.store import written

SIZE = 400
GRAM = 128                      # bytes hashed together, a power of two
STARTS = SIZE - GRAM + 1        # such grams in a string of SIZE bytes
SORT_BYTES = 256 * 1024         # text put into one suffix array, apart from a single larger file
FILE_PIECES = 20_000            # different pieces of a file that one task sorts; larger files are counted by digest


def to_bytes(text) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass")


def file_runs(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of starts with the same file: file, first start, end, and how often its gram stands there."""
    if len(data) < SIZE:
        return (np.empty(0, np.int64),) * 4
    grams, step, factor = np.frombuffer(data, np.uint8).astype(np.uint64) + np.uint64(1), 1, ODD
    while step < GRAM:
        grams = grams[:-step] * factor + grams[step:]
        step, factor = step * 2, np.uint64(int(factor) ** 2 % 2 ** 64)
    grams = mix(grams)
    least, width = grams, 1
    while width * 2 <= STARTS:
        least, width = np.minimum(least[:-width], least[width:]), width * 2
    n = len(data) - SIZE + 1
    least = np.minimum(least[:n], least[STARTS - width:][:n])
    first = np.r_[0, np.flatnonzero(least[1:] != least[:-1]) + 1]
    end, file = np.r_[first[1:], n], least[first]
    times = np.ones(len(first), np.int64)
    known = np.unique(file)
    if np.isin(grams, known).sum() > len(known):
        times = np.array([np.count_nonzero(grams[a:b + STARTS - 1] == f) for a, b, f in zip(first, end, file)])
    return file.view(np.int64), first, end, times


def suffix_order(text: bytes) -> np.ndarray:
    """Starts of all suffixes in the order of their first ``SIZE`` bytes, by two-stage sorting."""
    codes = np.frombuffer(text, np.uint8)
    n = len(codes)
    # A suffix is smaller than its successor when the next different byte is larger; the last one is not.
    change = np.r_[np.flatnonzero(codes[1:] != codes[:-1]), n - 1]
    rises = np.r_[codes[change[:-1]] < codes[change[:-1] + 1], False]
    small = np.repeat(rises, np.diff(np.r_[-1, change]))
    order = np.full(n, -1)
    ends = np.cumsum(np.bincount(codes, minlength=256))
    direct = sorted(np.flatnonzero(small).tolist(), key=lambda i: text[i:i + SIZE])
    # Within a bucket of first bytes the directly sorted suffixes come last.
    direct = np.array(direct, int)
    counts = np.bincount(codes[direct], minlength=256)
    place = np.arange(len(direct)) - np.repeat(np.cumsum(counts) - counts, counts)
    order[np.repeat(ends - counts, counts) + place] = direct
    order, heads, small = order.tolist(), np.r_[0, ends[:-1]].tolist(), small.tolist()
    if n:
        order[heads[text[n - 1]]] = n - 1       # the last suffix follows from the end of the text
        heads[text[n - 1]] += 1
    for i in range(n):
        before = order[i] - 1
        if before >= 0 and not small[before]:
            order[heads[text[before]]] = before
            heads[text[before]] += 1
    return np.array(order, int)


def repeated_starts(pieces: list[bytes]) -> list[np.ndarray]:
    """For each piece, which of its starts begin a string of ``SIZE`` bytes that begins elsewhere in the pieces too."""
    text = b"".join(pieces)
    ends = np.cumsum([len(p) for p in pieces])
    order = suffix_order(text)
    # Strings that would reach into the next piece are none.
    order = order[order + SIZE <= ends[np.searchsorted(ends, order, "right")]]
    starts = order.tolist()
    same = np.array([text[a:a + SIZE] == text[b:b + SIZE] for a, b in zip(starts, starts[1:])], bool)
    found = np.zeros(len(text), bool)
    found[order[:-1][same]] = found[order[1:][same]] = True
    return [f[:len(p) - SIZE + 1] for f, p in zip(np.split(found, ends[:-1]), pieces)]


def ranges(flags: np.ndarray) -> list[dict[str, int]]:
    """First and end of each stretch of true flags."""
    edges = np.flatnonzero(np.diff(np.r_[0, flags.astype(np.int8), 0])).tolist()
    return [{"a": a, "b": b} for a, b in zip(edges[::2], edges[1::2])]


def _runs(batches):
    for batch in batches:
        rows = []
        for i, text in zip(batch.id, batch.text):
            data = to_bytes(text)
            file, first, end, times = file_runs(data if not pd.isna(i) else b"")
            rows.append((i, len(data), hashlib.sha256(data).hexdigest(), file, first, end, times))
        yield pd.DataFrame(rows, columns=["id", "n_bytes", "sha", "file", "first", "end", "times"]).astype({"id": "Int64"})


def _pieces(batches):
    for batch in batches:
        rows = []
        for i, text, runs in zip(batch.id, batch.text, batch.runs):
            data = to_bytes(text)
            for r in runs:
                piece = data[r["first"]:r["end"] + SIZE - 1]
                rows.append((r["file"], hashlib.md5(piece).digest(), i, r["first"], piece))
        yield pd.DataFrame(rows, columns=["file", "digest", "id", "first", "piece"])


def _sort_files(batches):
    """Repeated starts of the pieces of whole files, which arrive one after the other."""
    def judged(rows):
        marks = repeated_starts([r[2] for r in rows])
        return pd.DataFrame([(r[0], r[1], ranges(m)) for r, m in zip(rows, marks) if m.any()],
                            columns=["file", "digest", "found"])
    held, size = [], 0
    for batch in batches:
        for row in zip(batch.file, batch.digest, batch.piece):
            if size >= SORT_BYTES and row[0] != held[-1][0]:
                yield judged(held)
                held, size = [], 0
            held.append(row)
            size += len(row[2])
    if held:
        yield judged(held)


def _digest_strings(batches):
    for batch in batches:
        for file, digest, piece in zip(batch.file, batch.digest, batch.piece):
            n = len(piece) - SIZE + 1
            yield pd.DataFrame({"file": file, "digest": [digest] * n, "at": np.arange(n),
                                "string": [hashlib.md5(piece[i:i + SIZE]).digest() for i in range(n)]})


def _cut(batches):
    for batch in batches:
        rows = []
        for i, text, found in zip(batch.id, batch.text, batch.found):
            data = to_bytes(text)
            edge = np.zeros(len(data) + 1, np.int64)
            for r in found:
                edge[r["a"]] += 1
                edge[r["b"]] -= 1
            gone = np.cumsum(edge[:-1]) > 0
            kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
            rows.append((i, int(gone.sum()), len(ranges(gone)), hashlib.sha256(kept).hexdigest()))
        yield pd.DataFrame(rows, columns=["id", "n_removed", "n_spans", "kept_sha256"])


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, n_bytes, n_removed, n_spans, kept_sha256)``: what is left of every text without repeated strings.

    A byte goes when any string of 400 bytes over it also starts elsewhere, in
    another text or the same one; texts are taken as UTF-8, null as empty.  Ids are
    unique integers; rows without one match nothing and are reported whole.

    Equal texts take part once.  Equal pieces of a file are sorted once, and a file
    with very many different pieces is counted by the digests of its strings, so no
    passage, however common, lands in one task.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    read = written(texts.mapInPandas(_runs, "id long, n_bytes long, sha string, file array<long>, first array<long>, "
                                            "end array<long>, times array<long>"), "text-runs")
    equal = written(read.where(F.col("id").isNotNull() & (F.col("n_bytes") >= SIZE)).groupBy("sha")
                    .agg(F.min("id").alias("one"), F.count("*").alias("n")).where("n > 1").drop("n"), "equal-texts")
    copies = read.select("id", "sha").join(equal, "sha")
    runs = (read.join(copies.where("id > one").select("id"), "id", "left_anti")
            .select("id", F.inline(F.arrays_zip("file", "first", "end", "times"))))
    shared = runs.groupBy("file").agg(F.sum("times").alias("n")).where("n > 1").select("file")
    held = runs.join(shared, "file").groupBy("id").agg(F.collect_list(F.struct("file", "first", "end")).alias("runs"))
    held = written(texts.join(written(held, "shared-runs"), "id"), "shared-texts")

    pieces = held.mapInPandas(_pieces, "file long, digest binary, id long, first long, piece binary")
    places = written(pieces, "pieces")
    kinds = places.groupBy("file", "digest").agg(F.first("piece").alias("piece"), F.count("*").alias("n"))
    kinds = written(kinds, "different-pieces")
    # A piece that stands in several places is repeated from end to end.
    whole = kinds.where("n > 1").select("file", "digest", F.array(F.struct(
        F.lit(0).cast("long").alias("a"), (F.length("piece") - SIZE + 1).cast("long").alias("b"))).alias("found"))
    large = written(kinds.groupBy("file").count().where(F.col("count") > FILE_PIECES).select("file"), "large-files")
    found_type = "file long, digest binary, found array<struct<a: long, b: long>>"
    found = whole.union(kinds.join(large, "file", "left_anti").select("file", "digest", "piece").repartition("file")
                        .sortWithinPartitions("file").mapInPandas(_sort_files, found_type))
    if not large.isEmpty():
        strings = written(kinds.join(large, "file", "left_semi").mapInPandas(
            _digest_strings, "file long, digest binary, at long, string binary"), "strings")
        twice = strings.groupBy("string").agg(F.count("*").alias("n")).where("n > 1")
        found = found.union(strings.join(twice, "string").select("file", "digest", F.array(F.struct(
            F.col("at").alias("a"), (F.col("at") + 1).alias("b"))).alias("found")))

    spans = (places.select("id", "file", "digest", "first").join(found, ["file", "digest"])
             .select("id", F.explode(F.transform("found", lambda r: F.struct(
                 (F.col("first") + r["a"]).alias("a"), (F.col("first") + r["b"] + SIZE - 1).alias("b")))).alias("r"))
             .groupBy("id").agg(F.collect_set("r").alias("found")))
    cut = held.select("id", "text").join(spans, "id").mapInPandas(
        _cut, "id long, n_removed long, n_spans long, kept_sha256 string")
    gone = F.col("one").isNotNull()
    return (read.select("id", "n_bytes", "sha").join(copies.select("id", "one"), "id", "left").join(cut, "id", "left")
            .select(F.col("id").alias(id_col), "n_bytes",
                    F.when(gone, F.col("n_bytes")).otherwise(F.coalesce("n_removed", F.lit(0))).alias("n_removed"),
                    F.when(gone, 1).otherwise(F.coalesce("n_spans", F.lit(0))).cast("long").alias("n_spans"),
                    F.when(gone, F.sha2(F.lit("").cast("binary"), 256)).otherwise(F.coalesce("kept_sha256", "sha"))
                    .alias("kept_sha256")))
