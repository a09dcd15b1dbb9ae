"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.session import cut_lineage

TASK_LINKS = 50_000     # links that a task follows at a time


def _follow_links(batches):
    """A link from every node to the smallest one that the links of its task lead to."""
    above: dict[int, int] = {}

    def top(node: int) -> int:
        while above.setdefault(node, node) != node:
            above[node] = above[above[node]]
            node = above[node]
        return node

    for batch in chain(batches, [None]):
        if batch is None or len(above) > TASK_LINKS:
            found = [(node, end) for node in above if (end := top(node)) != node]
            yield pa.RecordBatch.from_arrays([pa.array([f[0] for f in found], pa.int64()),
                                              pa.array([f[1] for f in found], pa.int64())], names=["u", "v"])
            above.clear()
        if batch is not None:
            for u, v in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                u, v = top(u), top(v)
                above[max(u, v)] = min(u, v)


def connected_components(links: DataFrame) -> DataFrame:
    """``(id, component)`` for every node of ``links (a, b)``; a component is named by its smallest id.

    Each task first follows the links that it holds.  Then, in each round, every node
    hands its neighbours the smallest one it knows, first the larger neighbours, then
    the smaller ones, until all links are stars.  The number of rounds grows with the
    logarithm of the largest distance, and the number of tasks that hold the links with
    the number of links, since every task leaves files behind in each shuffle.  Joins
    sort both sides, since a broadcast would hold the nodes whole on the driver.
    """
    follow = lambda df: cut_lineage(df.mapInArrow(_follow_links, "u long, v long"))
    mark = lambda df: df.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
    edges = follow(links.where("a <> b").select(F.col("a").cast("long").alias("u"), F.col("b").cast("long").alias("v")))
    before = mark(edges)
    while before[0]:
        tasks = 1 + before[0] // TASK_LINKS
        both = edges.coalesce(tasks).select(F.explode(F.array(F.struct("u", "v"), F.struct(F.col("v").alias("u"), F.col("u").alias("v"))))
                                            .alias("e")).select("e.*")
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(least.hint("merge"), "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least.hint("merge"), "u").select(
            F.explode(F.array(F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v"))))
            .alias("e")).select("e.*").where("u <> v").distinct()
        edges = follow(small.coalesce(tasks))
        after = mark(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("u").alias("id"), F.col("v").alias("component")).union(
        edges.select("v", "v").distinct())
