"""Binary classification of sparse points: seeded split, L2 logistic regression, scoring and ROC AUC.

The objective is mean log-loss plus ``reg/2 * ||w||^2`` with the intercept as an ordinary,
penalised weight.  L-BFGS runs on the driver over the weights alone; each of its steps is one pass of
Spark over the points, which serves all models that are fitted at the same time.  Points stay
sparse from the parser to the score, so the work follows their entries, not the number of features.
(Spark's own logistic regression rescales every feature by its deviation, which keeps it from
converging when most features are rare.)
"""

from __future__ import annotations

from collections import deque
from collections.abc import Generator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from eventlens.session import cut_lineage

# Weights, over all models, that are fitted at the same time.
WEIGHTS_AT_ONCE = 5_000_000
_MASK = 0x7FFFFFFFFFFFFFFF


def uniform_hash(key: Column, seed: int) -> Column:
    """A number in [0, 1) from a 64-bit hash of key and seed: stable under repartitioning."""
    return F.xxhash64(key, F.lit(seed)).bitwiseAND(F.lit(_MASK)) / float(2 ** 63)


def train_test_split(df: DataFrame, key: str = "point_id", weights=(0.6, 0.4), seed: int = 11,
                     names=("train", "test")) -> DataFrame:
    """Add ``split``: each row goes to one part by a seeded hash of its key."""
    total = float(sum(weights))
    u = uniform_hash(F.col(key), seed)
    expr, acc = None, 0.0
    for w, name in list(zip(weights, names))[:-1]:
        acc += w / total
        expr = (F.when(u < acc, name) if expr is None else expr.when(u < acc, name))
    return df.withColumn("split", expr.otherwise(names[-1]) if expr is not None else F.lit(names[-1]))


def log_loss(m: Column, label: Column) -> Column:
    """Logistic loss of margin ``m`` for a 0/1 label, computed stably."""
    y = (label > 0.5).cast("double")
    softplus = F.greatest(m, F.lit(0.0)) + F.log1p(F.exp(-F.abs(m)))
    return softplus - y * m


@dataclass
class FittedClassifier:
    weights: np.ndarray           # feature weights, then the intercept
    loss_history: list[float]     # objective after each iteration, starting point first


def _entries(batch: pa.RecordBatch, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, feature and value of every entry of a batch of points; features from ``size`` on are left out."""
    indices, values = batch.column("indices"), batch.column("values")
    row, feature = indices.value_parent_indices().to_numpy(), indices.flatten().to_numpy(zero_copy_only=False)
    known = feature < size
    return row[known], feature[known], values.flatten().to_numpy(zero_copy_only=False)[known]


def _margins(batch: pa.RecordBatch, weights: np.ndarray) -> np.ndarray:
    """``w . x + b`` of each point for each row of ``weights``."""
    row, feature, value = _entries(batch, weights.shape[1] - 1)
    return np.array([np.bincount(row, value * w[feature], batch.num_rows) + w[-1] for w in weights])


def _gradient_pass(weights: Broadcast, held: np.ndarray):
    """Sums over a task's points: for each model, loss and count (features -2 and -1), and the gradient by feature."""
    def sums(batches):
        w = weights.value
        totals, gradient = np.zeros((2, len(w))), np.zeros(w.shape)
        for batch in batches:
            y, fold = batch.column("y").to_numpy(zero_copy_only=False), batch.column("fold").to_numpy(zero_copy_only=False)
            m = _margins(batch, w)
            used = fold != held[:, None]
            totals += ((np.logaddexp(0, m) - y * m) * used).sum(axis=1), used.sum(axis=1)
            off = (1 / (1 + np.exp(-np.clip(m, -700, 700))) - y) * used
            row, feature, value = _entries(batch, w.shape[1] - 1)
            for own, model in zip(gradient, off):
                own += np.bincount(feature, value * model[row], w.shape[1])
            gradient[:, -1] += off.sum(axis=1)
        moved = np.flatnonzero(gradient.any(axis=0))
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.r_[-2, -1, moved]), *[pa.array(np.r_[t, g]) for t, g in zip(totals.T, gradient[:, moved])]],
            names=["feature", *[f"m{i}" for i in range(len(w))]])
    return sums


def lbfgs(size: int, max_iter: int, tol: float, memory: int = 7) -> Generator[np.ndarray, tuple[float, np.ndarray], FittedClassifier]:
    """Minimise a smooth convex function from zero: yields weights and is sent the value and gradient there."""
    w = np.zeros(size)
    value, gradient = yield w
    history, pairs = [value], deque(maxlen=memory)
    for _ in range(max_iter):
        step, parts = -gradient, []
        for s, y in reversed(pairs):
            parts.append((s @ step) / (s @ y))
            step = step - parts[-1] * y
        if pairs:
            s, y = pairs[-1]
            step = step * ((s @ y) / (y @ y))
        for (s, y), part in zip(pairs, reversed(parts)):
            step = step + (part - (y @ step) / (s @ y)) * s
        slope, length = gradient @ step, 1.0
        while length > 1e-10:
            new_value, new_gradient = yield w + length * step
            if new_value <= value + 1e-4 * length * slope:
                break
            length /= 2
        else:
            break
        s, y = length * step, new_gradient - gradient
        if s @ y > 0:
            pairs.append((s, y))
        gain = value - new_value
        w, value, gradient = w + s, new_value, new_gradient
        history.append(value)
        if gain <= tol * max(abs(value), 1e-12):
            break
    return FittedClassifier(w, [float(v) for v in history])


def fit_logistic_models(points: DataFrame, models: Sequence[tuple[float, int]], num_features: int, max_iter: int = 20,
                        tol: float = 1e-4) -> list[FittedClassifier]:
    """One fit for each ``(reg, held)`` of ``models``, to the labelled points whose ``fold`` isn't ``held``.

    The points are kept in memory for the fits and released afterwards.  The driver
    holds about 20 numbers for each model and feature, so wide models are fitted a few at a time.
    """
    spark, size = points.sparkSession, num_features + 1
    rows = points.select((F.col("label") > 0.5).cast("double").alias("y"), "fold", "indices", "values").where("y is not null").persist()
    at_once, fits = max(1, WEIGHTS_AT_ONCE // size), []
    try:
        for start in range(0, len(models), at_once):
            group = models[start:start + at_once]
            searches = [lbfgs(size, max_iter, tol) for _ in group]
            asked, done = {i: next(search) for i, search in enumerate(searches)}, {}
            while asked:
                weights = spark.sparkContext.broadcast(np.array(list(asked.values())))
                names = [f"m{i}" for i in range(len(asked))]
                sums = (rows.mapInArrow(_gradient_pass(weights, np.array([group[i][1] for i in asked])),
                                        "feature bigint, " + ", ".join(f"{n} double" for n in names))
                        .groupBy("feature").agg(*[F.sum(n).alias(n) for n in names]).toArrow())
                feature = sums["feature"].to_numpy()
                for name, (i, w) in zip(names, list(asked.items())):
                    gradient = np.zeros(size + 2)
                    gradient[feature] = sums[name].to_numpy()
                    loss, n = gradient[-2:]
                    reg, n = group[i][0], max(n, 1)
                    try:
                        asked[i] = searches[i].send((loss / n + 0.5 * reg * (w @ w), gradient[:size] / n + reg * w))
                    except StopIteration as end:
                        done[i] = end.value
                        del asked[i]
                weights.destroy()
            fits += [done[i] for i in range(len(group))]
    finally:
        rows.unpersist()
    return fits


def fit_logistic(train: DataFrame, num_features: int, reg: float = 0.1, max_iter: int = 20, tol: float = 1e-4) -> FittedClassifier:
    """The minimum of mean log-loss + ``reg/2 * ||w||^2`` over points ``(label, indices, values)``."""
    return fit_logistic_models(train.withColumn("fold", F.lit(0)), [(reg, -1)], num_features, max_iter, tol)[0]


def loss_history(spark, fit: FittedClassifier) -> DataFrame:
    """The objective after each iteration as ``(iteration, loss)`` rows, iteration 0 first."""
    return spark.createDataFrame(list(enumerate(fit.loss_history)), "iteration int, loss double")


def with_margins(points: DataFrame, fits: Sequence[FittedClassifier]) -> DataFrame:
    """``points`` with ``margins``, the array of ``w . x + b`` by each fit, in place of their entries."""
    weights = points.sparkSession.sparkContext.broadcast(np.array([fit.weights for fit in fits]))
    kept = [f for f in points.schema.fields if f.name not in ("indices", "values")]

    def apply(batches):
        for batch in batches:
            margins = pa.FixedSizeListArray.from_arrays(_margins(batch, weights.value).T.ravel(), len(weights.value))
            yield pa.RecordBatch.from_arrays([*[batch.column(f.name) for f in kept], margins.cast(pa.list_(pa.float64()))],
                                             names=[*[f.name for f in kept], "margins"])
    return points.mapInArrow(apply, StructType([*kept, StructField("margins", ArrayType(DoubleType()))]))


def objective(points: DataFrame, fit: FittedClassifier, reg: float = 0.1) -> float:
    """The training objective over ``points``."""
    loss = with_margins(points, [fit]).agg(F.avg(log_loss(F.col("margins")[0], F.col("label")))).first()[0] or 0.0
    return loss + 0.5 * reg * float(fit.weights @ fit.weights)


def score(points: DataFrame, fit: FittedClassifier) -> DataFrame:
    """``(point_id, label, score)`` with score the class-1 probability."""
    return with_margins(points, [fit]).select("point_id", "label", (1.0 / (1.0 + F.exp(-F.col("margins")[0]))).alias("score"))


def roc_auc(scored: DataFrame, score_col: str = "score", label_col: str = "label") -> float | None:
    """Exact (unbinned) ROC AUC, ties counting half; labels above 0.5 are positive.

    Spark's evaluator sorts the scores in a distributed range sort; nothing is
    collected but the curve's area.
    """
    data = scored.select(F.col(score_col).cast("double").alias("s"),
                         (F.col(label_col) > 0.5).cast("double").alias("y"))
    ev = BinaryClassificationEvaluator(rawPredictionCol="s", labelCol="y",
                                       metricName="areaUnderROC", numBins=0)
    counts = data.agg(F.sum("y").alias("p"), F.count(F.lit(1)).alias("n")).first()
    if not counts or counts["p"] in (None, 0) or counts["p"] == counts["n"]:
        return None
    return float(ev.evaluate(data))


def ordered_wins(counts: DataFrame) -> DataFrame:
    """``(f, w)``: per group ``f``, how many positive-negative pairs the positive wins by value; ties count half.

    ``counts`` has the positives ``np`` and negatives ``nn`` of each value ``v`` of each group.
    The negatives below a value are a distributed prefix sum: the counts are range-partitioned
    by (group, value) and stored; within each range partition a running sum
    covers the group's values there, and a small per-(group, partition)
    table of totals gives the negatives in earlier partitions.  A group with
    very many distinct values thus spans many tasks.
    """
    ordered = cut_lineage(counts.repartitionByRange("f", "v")
                          .withColumn("part", F.spark_partition_id()))
    offsets = (ordered.groupBy("f", "part").agg(F.sum("nn").alias("pn"))
               .select("f", "part", F.coalesce(F.sum("pn").over(
                   Window.partitionBy("f").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("offset")))
    earlier = Window.partitionBy("part", "f").orderBy("v").rowsBetween(Window.unboundedPreceding, -1)
    ranked = ordered.select("f", "part", "np", "nn",
                            F.coalesce(F.sum("nn").over(earlier), F.lit(0)).alias("nb"))
    return (ranked.join(offsets, ["f", "part"])
            .groupBy("f").agg(F.sum(F.col("np") * (F.col("offset") + F.col("nb") + 0.5 * F.col("nn")))
                              .alias("w")))


def cross_validate(points: DataFrame, regs: Sequence[float], folds: int, num_features: int,
                   max_iter: int = 200, tol: float = 1e-9) -> DataFrame:
    """``(reg, loss, auc, chosen)``: how well each penalty does on points that were held out from the fit.

    A point of ``fold`` k (0 to ``folds - 1``) is scored by the models fitted to the other folds.  ``loss`` is the mean log-loss over all
    points, ``auc`` the mean of the folds' exact ROC AUCs, folds with one label only left out (null if all are).  The
    lowest loss is chosen, ties going to the larger penalty.
    """
    regs = sorted(map(float, regs))
    rows = points.where("label is not null")
    fits = fit_logistic_models(rows, [(reg, k) for reg in regs for k in range(folds)], num_features, max_iter, tol)
    own = F.transform(F.sequence(F.lit(0), F.lit(len(regs) - 1)), lambda i: F.get("margins", i * folds + F.col("fold").cast("int")))
    scored = cut_lineage(with_margins(rows, fits).select("fold", "label", F.posexplode(own).alias("i", "margin")))
    positive = (F.col("label") > 0.5).cast("long")
    losses = scored.groupBy("i").agg(F.avg(log_loss(F.col("margin"), F.col("label"))).alias("loss"))
    counts = scored.groupBy((F.col("i") * folds + F.col("fold")).alias("f"), F.col("margin").alias("v")).agg(
        F.sum(positive).alias("np"), F.sum(1 - positive).alias("nn"))
    pairs = counts.groupBy("f").agg((F.sum("np") * F.sum("nn")).alias("pairs")).where("pairs > 0")
    aucs = (ordered_wins(counts).join(pairs, "f").groupBy(F.floor(F.col("f") / folds).cast("int").alias("i"))
            .agg(F.avg(F.col("w") / F.col("pairs")).alias("auc")))
    best = losses.agg(F.max_by("i", F.struct(-F.col("loss"), "i"))).scalar()
    return losses.join(aucs, "i", "left").select(
        F.get(F.array(*map(F.lit, regs)), F.col("i")).alias("reg"), "loss", "auc", (F.col("i") == best).alias("chosen"))


def feature_auc(points: DataFrame) -> DataFrame:
    """Exact ROC AUC of every present feature used alone as the score.

    Rows are folded into positive and negative counts per (feature, value);
    absent entries are added back as value 0.  For each feature the AUC is
    ``sum_v pos(v) * (neg(< v) + neg(v) / 2) / (P * N)``.
    """
    pos = (F.col("label") > 0.5)
    labelled = points.select(pos.alias("pos"), "indices", "values")
    totals = labelled.agg(F.sum(F.col("pos").cast("long")).alias("P"),
                          F.sum((~F.col("pos")).cast("long")).alias("N"))
    p_tot = totals.select("P").scalar()
    n_tot = totals.select("N").scalar()
    entries = labelled.select("pos", F.inline(F.arrays_zip(F.col("indices").alias("f"),
                                                           F.col("values").alias("v"))))
    per_value = entries.groupBy("f", "v").agg(
        F.sum(F.col("pos").cast("long")).alias("np"),
        F.sum((~F.col("pos")).cast("long")).alias("nn"))
    per_feature = per_value.groupBy("f").agg(F.sum("np").alias("fp"), F.sum("nn").alias("fn"))
    absent = per_feature.select("f", F.lit(0.0).alias("v"), (p_tot - F.col("fp")).alias("np"),
                                (n_tot - F.col("fn")).alias("nn"))
    merged = per_value.unionByName(absent).groupBy("f", "v").agg(
        F.sum("np").alias("np"), F.sum("nn").alias("nn"))
    wins = ordered_wins(merged)
    denom = p_tot * n_tot
    return wins.select(F.col("f").cast("int").alias("feature_index"),
                       F.when(denom > 0, F.col("w") / denom).alias("auc"))
