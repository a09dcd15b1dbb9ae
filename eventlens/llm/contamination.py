"""Benchmark items that stand in documents, whole or slightly changed.

A document is read through windows of an item's size.  Windows that share a
five-word shingle with an item get a SimHash fingerprint; fingerprints are looked
up by blocks of their bits, with two bits of a block allowed to differ, which finds
every item within the Hamming radius.  Each find is then confirmed by the exact
similarity of the shingles, weighted by how often they occur.  Everything runs as
DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.llm.store import written

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# Widths of the fingerprint's blocks.  Two fingerprints that differ in up to RADIUS = 3 x 6 - 1 bits have a block
# in which they differ in two bits at most.
BLOCKS = (11, 11, 11, 11, 10, 10)
RADIUS = 3 * len(BLOCKS) - 1
# Benchmark shingles that are sent to every task at a time (about 50 MB); a larger benchmark is taken in several parts.
BROADCAST_SHINGLES = 1_000_000


def words(text: Column) -> Column:
    """Lower-case runs of letters and digits."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def shingles(own: Column) -> Column:
    """Hashes of every five consecutive words; empty for fewer words."""
    last = F.size(own) - SHINGLE_WORDS + 1
    return F.when(last > 0, F.transform(F.sequence(F.lit(1), last),
                                        lambda i: F.xxhash64(F.slice(own, i, SHINGLE_WORDS)))).otherwise(
        F.array().cast("array<bigint>"))


def bit(i: int) -> Column:
    return F.lit(1 << i if i < 63 else -(1 << 63)).cast("long")


def fingerprints(rows: DataFrame, keys: list[str], own: str) -> DataFrame:
    """``(*keys, print)``: the 64-bit SimHash of the words in array column ``own`` of each row."""
    word = rows.select(*keys, F.explode(own).alias("w")).select(*keys, F.xxhash64("w").alias("h"))
    sums = word.groupBy(*keys).agg(*[F.sum(F.when(F.col("h").bitwiseAND(bit(i)) != 0, 1).otherwise(-1)).alias(f"b{i}")
                                     for i in range(64)])
    value = F.lit(0).cast("long")
    for i in range(64):
        value = value.bitwiseOR(F.when(F.col(f"b{i}") > 0, bit(i)).otherwise(F.lit(0).cast("long")))
    return sums.select(*keys, value.alias("print"))


def block_keys(value: Column, neighbours: bool) -> Column:
    """``block * 2^11 + bits`` for each block; with ``neighbours`` also for all values one or two bits away."""
    keys, low = [], 0
    for number, width in enumerate(BLOCKS):
        bits = F.shiftrightunsigned(value, low).bitwiseAND(F.lit((1 << width) - 1).cast("long"))
        low += width
        for flip in sorted({1 << i ^ 1 << j for i in range(width) for j in range(width)}
                           | {1 << i for i in range(width)}) if neighbours else [0]:
            keys.append(bits.bitwiseXOR(F.lit(flip).cast("long")) + number * 2048)
    return F.array(*keys)


def find_items(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_col: str = "item_id", item_text_col: str = "text", least: float = SIMILARITY) -> DataFrame:
    """``(id, item, first_word, n_words, similarity)``: each item found in a document, at its best window.

    Null texts and texts or items of fewer than five words match nothing; a
    repeated item is one item.  ``similarity`` is the weight of common shingles over
    the weight of all.  Only windows that share a shingle with an item can reach any
    similarity, so no other is looked at.
    """
    items = (benchmark.where(F.col(item_col).isNotNull() & F.col(item_text_col).isNotNull())
             .select(F.col(item_col).alias("item"), words(F.col(item_text_col)).alias("own"))
             .where(F.size("own") >= SHINGLE_WORDS).distinct())
    items = written(items.withColumn("size", F.size("own")), "benchmark-items")
    spots = written(items.select("size", F.posexplode(shingles(F.col("own"))).alias("at", "shingle")).distinct(),
                    "benchmark-shingles")
    parts = max(1, -(-spots.count() // BROADCAST_SHINGLES))
    read = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("doc"), words(F.col(text_col)).alias("own"))
    run = read.select("doc", F.posexplode(shingles(F.col("own"))).alias("place", "shingle"))
    hits = None
    for part in range(parts):
        some = spots.where(F.pmod("shingle", F.lit(parts)) == part)
        found = run.join(F.broadcast(some), "shingle").select(
            "doc", F.greatest(F.col("place") - F.col("at"), F.lit(0)).alias("start"), "size")
        hits = found if hits is None else hits.union(found)
    hits = written(hits.distinct(), "benchmark-windows")

    key = ["doc", "start", "size"]
    near = written(read.join(hits, "doc").select(*key, F.slice("own", F.col("start") + 1, F.col("size")).alias("own"))
                   .distinct(), "benchmark-window-words")
    window_keys = fingerprints(near, key, "own").select(*key, "print", F.explode(block_keys(F.col("print"), False)).alias("key"))
    item_keys = fingerprints(items, ["item"], "own").select(
        "item", F.col("print").alias("item_print"), F.explode(block_keys(F.col("print"), True)).alias("key"))
    pairs = (window_keys.join(item_keys, "key")
             .where(F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= RADIUS).select(*key, "item").distinct())

    weigh = lambda rows, by: rows.select(*by, F.explode(shingles(F.col("own"))).alias("shingle")).groupBy(
        *by, "shingle").agg(F.count("*").alias("n"))
    both = (pairs.join(weigh(near, key), key)
            .join(weigh(items, ["item"]).withColumnRenamed("n", "m"), ["item", "shingle"]))
    shared = both.groupBy(*key, "item").agg(F.sum(F.least("n", "m")).alias("common"))
    total = near.select(*key, (F.size("own") - SHINGLE_WORDS + 1).alias("n_window"))
    alike = F.col("common") / (F.col("n_window") + F.col("size_item") - SHINGLE_WORDS + 1 - F.col("common"))
    judged = (shared.join(total, key).join(items.select("item", F.col("size").alias("size_item")), "item")
              .withColumn("similarity", alike).where(F.col("similarity") >= least))
    best = judged.groupBy("doc", "item").agg(
        F.max(F.struct("similarity", (-F.col("start")).alias("before"), (F.col("n_window") + SHINGLE_WORDS - 1).alias("n"))).alias("b"))
    return best.select(F.col("doc").alias(id_col), F.col("item").alias(item_col), (-F.col("b.before")).alias("first_word"),
                       F.col("b.n").alias("n_words"), F.col("b.similarity").alias("similarity"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", **columns) -> DataFrame:
    """``docs`` without those in which a benchmark item stands."""
    found = find_items(docs, benchmark, id_col, **columns).select(id_col).distinct()
    return docs.join(written(found, "contaminated"), id_col, "left_anti").select(docs.columns)
