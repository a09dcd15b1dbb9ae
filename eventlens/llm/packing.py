"""Best-fit packing into sequences of several permitted lengths.

Texts become pieces no longer than the largest permitted length.  A bin is
opened for the longest piece left: for every permitted length that holds it, the
rest of the bin is filled best-fit, each time with the longest piece that still
fits, and the length with the least cost per packed unit is kept.  At the end a
bin shrinks to the smallest permitted length that holds its contents.
"""

from __future__ import annotations

from bisect import bisect_right

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Permitted sequence lengths in units of the length column (UTF-8 bytes unless told otherwise).
LENGTHS = (2048, 4096, 8192, 16384)
# Pieces that are packed together; more fill the bins no better, fewer leave more padding.
GROUP_PIECES = 50_000


def sequence_cost(length: int) -> float:
    """Training cost of one sequence: linear layers, and attention that grows with the square."""
    return length * (1 + length / 65536)


def pack_lengths(sizes: list[int], lengths: tuple[int, ...], cost=sequence_cost) -> list[tuple[int, int, int]]:
    """``(bin, bin length, offset)`` for each size, in the order given; every size is 1 to ``max(lengths)``."""
    waiting: dict[int, list[int]] = {}
    for i in sorted(range(len(sizes)), reverse=True):
        waiting.setdefault(sizes[i], []).append(i)
    left, lengths, placed, number = sorted(waiting), sorted(lengths), [None] * len(sizes), 0

    def fill(room: int) -> list[int]:
        """Sizes of a bin of ``room``, the longest that fits taken each time."""
        taken, used = [], {}
        at = bisect_right(left, room) - 1
        while at >= 0:
            size = left[at]
            count = min(room // size, len(waiting[size]) - used.get(size, 0))
            taken += [size] * count
            used[size] = count
            room -= size * count
            at = min(at, bisect_right(left, room)) - 1
        return taken

    while left:
        largest = left[-1]
        options = []
        for length in lengths:
            if length >= largest:
                contents = fill(length)
                total = sum(contents)
                final = next(x for x in lengths if x >= total)
                options.append((cost(final) / total, final, contents))
        _, final, contents = min(options, key=lambda o: o[:2])
        offset = 0
        for size in contents:
            placed[waiting[size].pop()] = (number, final, offset)
            offset += size
            if not waiting[size]:
                del waiting[size]
                left.remove(size)
        number += 1
    return placed


def pack_documents(docs: DataFrame, id_col: str = "doc_id", length: Column | None = None,
                   text_col: str = "text", lengths: tuple[int, ...] = LENGTHS,
                   group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Where each piece of every text goes: one row per piece.

    Columns: the id, ``piece_start`` and ``piece_length`` in the text, ``bin_id``,
    ``bin_length`` and ``bin_offset``.  ``length`` measures a row (default: UTF-8
    bytes of ``text_col``); a text longer than the largest permitted length is cut
    into pieces of that length.  Null and empty texts have nothing to pack: one
    row with length 0 and null bin columns.  Only ids and lengths are shuffled, in
    groups of about ``group_pieces`` pieces dealt by a hash, so one task's work
    has the same bound at any input size.
    """
    top = max(lengths)
    size = F.coalesce(length if length is not None else F.octet_length(F.col(text_col)), F.lit(0)).cast("long")
    rows = docs.select(F.col(id_col).alias(id_col), size.alias("size"))
    starts = F.when(F.col("size") > 0, F.sequence(F.lit(0).cast("long"), F.col("size") - 1, F.lit(top).cast("long")))
    pieces = rows.select(id_col, "size", F.explode_outer(starts).alias("piece_start")).select(
        id_col, F.coalesce("piece_start", F.lit(0)).alias("piece_start"),
        F.least(F.lit(top), F.col("size") - F.coalesce("piece_start", F.lit(0))).cast("long").alias("piece_length"))
    groups = max(1, -(-rows.agg(F.sum(F.ceil(F.col("size") / top))).first()[0] // group_pieces)) if not rows.isEmpty() else 1
    id_type = docs.schema[id_col].dataType.simpleString()

    def pack(key, group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["piece_length", id_col, "piece_start"], ignore_index=True)
        full = group.piece_length > 0
        spots = pack_lengths(group.piece_length[full].tolist(), lengths)
        for i, name in enumerate(("bin_id", "bin_length", "bin_offset")):
            group[name] = pd.Series([(key[0] << 32) + s[i] if i == 0 else s[i] for s in spots],
                                    index=group.index[full], dtype="Int64")
        return group[[id_col, "piece_start", "piece_length", "bin_id", "bin_length", "bin_offset"]]

    return (pieces.withColumn("group", F.pmod(F.xxhash64(id_col, "piece_start"), F.lit(groups)).cast("long"))
            .groupBy("group").applyInPandas(
                pack, f"`{id_col}` {id_type}, piece_start long, piece_length long, bin_id long, bin_length long, "
                      "bin_offset long"))
