"""Nearest neighbours through learned partitions of the vector space.

A neighbour graph over a bounded sample is cut into equally large parts that
keep neighbours together, and a small classifier learns to tell a vector's part.
Every row of the table is indexed under its most probable part.  A query goes to
several most probable parts, whose rows are all compared exactly.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.session import cut_lineage

SAMPLE_ROWS = 4_096         # vectors the parts are learned from, chosen by a hash of the id
PARTS = 32
PROBES = 22                 # parts that a query is compared with
NEIGHBOURS = 16             # edges of a vector in the neighbour graph
BLOCK_ROWS, BLOCK_QUERIES = 16_384, 1_024   # rows and queries that meet in one task


@dataclass
class Router:
    """Linear classifier from a vector to the log-odds of the parts."""

    weights: np.ndarray
    bias: np.ndarray

    def scores(self, x: np.ndarray) -> np.ndarray:
        return unit(x) @ self.weights + self.bias


def unit(x: np.ndarray) -> np.ndarray:
    # Scaled by the largest component first, so that very large or small vectors keep their direction.
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def neighbour_graph(x: np.ndarray, k: int) -> np.ndarray:
    """Row numbers of the ``k`` nearest other rows of each row."""
    k, out, x = min(k, len(x) - 1), [], x.astype(np.float32)
    for at in range(0, len(x), 256):        # small blocks, as this runs in the driver's memory
        near = x[at:at + 256] @ x.T
        near[np.arange(len(near)), np.arange(at, at + len(near))] = -np.inf
        out.append(np.argpartition(-near, k - 1, axis=1)[:, :k] if k else np.empty((len(near), 0), int))
    return np.concatenate(out)


def balanced_parts(x: np.ndarray, graph: np.ndarray, parts: int, rounds: int = 15) -> np.ndarray:
    """Cut the graph into parts of equal size: rows move to where most of their neighbours are, if there is room."""
    rng = np.random.default_rng(7)
    centres = x[rng.choice(len(x), parts, replace=False)]
    room, part = -(-len(x) // parts), None
    for turn in range(rounds):
        if part is None or turn < rounds // 2:
            pull = x @ centres.T                     # first towards centres, for parts that hang together
        else:
            pull = np.zeros((len(x), parts))
            np.add.at(pull, (np.repeat(np.arange(len(x)), graph.shape[1]), part[graph].ravel()), 1.0)
            pull[np.arange(len(x)), part] += 0.5
        part, free = np.full(len(x), -1), np.full(parts, room)
        order = np.argsort(-pull, axis=1)
        sure = np.argsort(-(np.take_along_axis(pull, order[:, :1], 1) - pull.mean(axis=1, keepdims=True))[:, 0],
                          kind="stable")
        for row in sure:
            part[row] = choice = next(p for p in order[row] if free[p])
            free[choice] -= 1
        centres = unit(np.stack([x[part == p].sum(axis=0) if (part == p).any() else centres[p]
                                 for p in range(parts)]) + 1e-12)
    return part


def fit_router(x: np.ndarray, parts: int = PARTS, neighbours: int = NEIGHBOURS, steps: int = 300) -> Router:
    """Learn parts from sample vectors; the classifier's targets are the parts of a row and of its neighbours."""
    x = unit(x)
    parts = max(1, min(parts, len(x) // 8))
    if parts == 1:
        return Router(np.zeros((x.shape[1], 1)), np.zeros(1))
    graph = neighbour_graph(x, neighbours)
    part = balanced_parts(x, graph, parts)
    target = np.zeros((len(x), parts))
    np.add.at(target, (np.repeat(np.arange(len(x)), graph.shape[1]), part[graph].ravel()), 0.5 / graph.shape[1])
    target[np.arange(len(x)), part] += 0.5
    w, b = np.zeros((x.shape[1], parts)), np.zeros(parts)
    speed_w, speed_b = np.zeros_like(w), np.zeros_like(b)
    for _ in range(steps):
        z = x @ w + b
        p = np.exp(z - z.max(axis=1, keepdims=True))
        error = (p / p.sum(axis=1, keepdims=True) - target) / len(x)
        speed_w = 0.9 * speed_w - 8.0 * (x.T @ error + 1e-5 * w)
        speed_b = 0.9 * speed_b - 8.0 * error.sum(axis=0)
        w, b = w + speed_w, b + speed_b
    return Router(w, b)


def nearest(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, row_ids: np.ndarray, k: int):
    """The ``k`` rows with the largest inner product for each query, but for its own: query number, row number, score."""
    near = queries @ rows.T
    near[query_ids[:, None] == row_ids[None, :]] = -np.inf
    keep = min(k, len(rows))
    least = np.partition(near, len(rows) - keep, axis=1)[:, len(rows) - keep]
    slack = 1e-9 * (1 + np.abs(np.where(np.isfinite(least), least, 0)))
    q, r = np.nonzero((near >= (least - slack)[:, None]) & np.isfinite(near))
    # Summed again row by row, so that equal vectors get equal scores and ties are seen.
    score = (queries[q] * rows[r]).sum(axis=1)
    order = np.lexsort((row_ids[r], -score, q))
    q, r, score = q[order], r[order], score[order]
    first = np.searchsorted(q, np.arange(len(queries)))
    top = np.arange(len(q)) - first[q] < k
    return q[top], r[top], score[top]


def search(vectors: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "vec_id", vec_col: str = "embedding",
           parts: int = PARTS, probes: int = PROBES, sample_rows: int = SAMPLE_ROWS,
           block_rows: int = BLOCK_ROWS, block_queries: int = BLOCK_QUERIES) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` nearest rows found for every query, itself left out.

    Nearness is the inner product in double precision; ties go to the smaller id.
    Vectors that are null, zero, of another length than most, or hold a null or
    non-finite component take no part.  A query gets more parts than ``probes``
    where these hold fewer than ``k`` other rows, so it always has ``k`` answers if
    the table does.  Large parts are compared in blocks of bounded size, so a part
    that holds a third of the table is spread over many tasks.
    """
    spark = vectors.sparkSession

    def usable(df: DataFrame) -> DataFrame:
        v = F.col("v")
        return df.select(F.col(id_col).cast("long").alias("id"), F.col(vec_col).cast("array<double>").alias("v")).where(
            F.col("id").isNotNull() & v.isNotNull() & F.exists(v, lambda c: c != 0)
            & F.forall(v, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))))

    rows = usable(vectors)
    common = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    schema = "query_id long, rank int, vec_id long, score double"
    if common is None:
        return spark.createDataFrame([], schema)
    rows = rows.where(F.size("v") == common.n)
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(sample_rows).toPandas()
    router = fit_router(np.stack(sample.v.to_numpy()), parts)

    def assign(batches):
        for b in batches:
            if len(b):
                yield b.assign(part=router.scores(np.stack(b.v.to_numpy())).argmax(axis=1))

    indexed = cut_lineage(rows.mapInPandas(assign, "id long, v array<double>, part int"))
    sizes = np.zeros(len(router.bias), int)
    for r in indexed.groupBy("part").count().collect():   # one row a part
        sizes[r.part] = r["count"]
    blocks = np.maximum(1, -(-sizes // block_rows))

    def route(batches):
        """A row for every block that a query is compared with."""
        for b in batches:
            if not len(b):
                continue
            order = np.argsort(-router.scores(np.stack(b.v.to_numpy())), axis=1, kind="stable")
            before = np.cumsum(sizes[order], axis=1) - sizes[order]
            goes = (np.arange(order.shape[1]) < probes) | (before < k + 1)
            q, at = np.nonzero(goes & (sizes[order] > 0))
            part = order[q, at]
            q, part = np.repeat(q, blocks[part]), np.repeat(part, blocks[part])
            start = np.r_[True, (q[1:] != q[:-1]) | (part[1:] != part[:-1])] if len(q) else np.zeros(0, bool)
            block = np.arange(len(q)) - np.maximum.accumulate(np.where(start, np.arange(len(q)), 0))
            yield pd.DataFrame({"id": b.id.to_numpy()[q], "v": b.v.to_numpy()[q], "part": part, "block": block})

    asked = usable(queries).where(F.size("v") == common.n)
    groups = max(1, -(-asked.count() * min(probes, len(sizes)) // (len(sizes) * block_queries)))
    left = (asked.mapInPandas(route, "id long, v array<double>, part int, block int")
            .withColumn("turn", F.pmod(F.xxhash64("id"), F.lit(groups))))
    n_blocks = F.element_at(F.array(*[F.lit(int(n)) for n in blocks]), F.col("part") + 1)
    right = (indexed.withColumn("block", F.pmod(F.xxhash64("id"), n_blocks).cast("int"))
             .withColumn("turn", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long")))))

    def compare(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
        if not len(a) or not len(b):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        q, r, score = nearest(np.stack(a.v.to_numpy()), a.id.to_numpy(), np.stack(b.v.to_numpy()), b.id.to_numpy(), k)
        return pd.DataFrame({"query_id": a.id.to_numpy()[q], "vec_id": b.id.to_numpy()[r], "score": score})

    key = ("part", "block", "turn")
    found = left.groupBy(*key).cogroup(right.groupBy(*key)).applyInPandas(
        compare, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
