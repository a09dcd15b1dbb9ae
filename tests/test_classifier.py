"""Classifier jobs against exact NumPy solutions and brute-force AUCs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventlens.operators import ml as M
from eventlens.plans import classifier as J
from eventlens.sources.libsvm import parse_libsvm


def dense(rows, n):
    x = np.zeros((len(rows), n + 1))
    for k, r in enumerate(rows):
        x[k, r["indices"]] = r["values"]
        x[k, n] = 1.0
    return x


def newton(x, y, reg=0.1, iters=50):
    w = np.zeros(x.shape[1])
    for _ in range(iters):
        p = 1 / (1 + np.exp(-x @ w))
        g = x.T @ (p - y) / len(y) + reg * w
        h = (x.T * (p * (1 - p))) @ x / len(y) + reg * np.eye(len(w))
        w -= np.linalg.solve(h, g)
    return w


def objective(x, y, w, reg=0.1):
    m = x @ w
    return float(np.mean(np.logaddexp(0, m) - y * m) + 0.5 * reg * w @ w)


def brute_auc(scores, labels):
    pos = [s for s, l in zip(scores, labels) if l > 0.5]
    neg = [s for s, l in zip(scores, labels) if l <= 0.5]
    wins = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg)
    return wins / (len(pos) * len(neg))


def test_parse_libsvm(spark):
    lines = spark.createDataFrame([(0, "1 2:0.5 7:1.25"), (1, "0"), (2, "1  3:2")], "point_id bigint, line string")
    got = {r["point_id"]: (r["label"], r["indices"], r["values"], r["num_features"])
           for r in parse_libsvm(lines).collect()}
    assert got == {0: (1.0, [1, 6], [0.5, 1.25], 7), 1: (0.0, [], [], 7), 2: (1.0, [2], [2.0], 7)}


def test_split_is_reproducible_and_near_its_weights(spark):
    df = spark.range(20000).withColumnRenamed("id", "point_id")
    a = M.train_test_split(df.repartition(3), seed=11)
    b = M.train_test_split(df.repartition(17), seed=11)
    assert a.exceptAll(b).count() == 0
    n_train = a.where(F.col("split") == "train").count()
    assert abs(n_train - 12000) < 3 * (0.24 * 20000) ** 0.5


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_fit_reaches_the_minimum(spark, data_root, scale):
    base = f"{data_root}/{scale}"
    data = J.split_points(spark, base)
    train = data.where(F.col("split") == "train").collect()
    n = train[0]["num_features"]
    x, y = dense(train, n), np.array([r["label"] for r in train])
    best = objective(x, y, newton(x, y))
    result = J.train_logistic_classifier(spark, base).first()
    assert result["n_train"] == len(train) and result["num_features"] == n
    assert abs(result["final_loss"] - best) <= 0.01 * best
    history = [r["loss"] for r in J.logistic_loss_history(spark, base).orderBy("iteration").collect()]
    assert abs(history[0] - np.log(2)) < 1e-9 and len(history) <= 21
    assert all(b <= a + 1e-12 for a, b in zip(history, history[1:]))
    assert abs(history[-1] - best) <= 0.01 * best
    test = data.where(F.col("split") == "test").collect()
    exact = newton(x, y)
    xt = dense(test, n)
    want = 1 / (1 + np.exp(-xt @ exact))
    scored = {r["point_id"]: r["score"] for r in J.score_test_points(spark, base).collect()}
    got = np.array([scored[r["point_id"]] for r in test])
    assert np.all((got >= 0) & (got <= 1)) and np.max(np.abs(got - want)) < 0.01
    assert abs(result["auc"] - brute_auc(list(got), [r["label"] for r in test])) < 1e-9
    if len(train) + len(test) >= 5000:
        assert result["auc"] >= 0.80


def test_wide_sparse_points(spark):
    """A million features, fifty entries a point: the gradient of the whole objective vanishes at the fitted weights."""
    rng = np.random.default_rng(3)
    width, entries, n, reg = 1_000_000, 50, 600, 0.01
    indices = np.sort(np.stack([rng.choice(width // 2 if i % 2 else width, entries, replace=False) for i in range(n)]), axis=1)
    indices[:, 0] = np.arange(n) % 20
    values = rng.normal(size=(n, entries))
    labels = ((indices[:, 0] % 5 > 0) ^ (rng.random(n) < 0.1)).astype(float)
    rows = [(i, float(labels[i]), indices[i].tolist(), values[i].tolist(), width) for i in range(n)]
    points = spark.createDataFrame(rows, "point_id long, label double, indices array<int>, values array<double>, num_features int")
    fit = M.fit_logistic(points, width, reg, max_iter=100, tol=1e-10)
    w = fit.weights
    margin = (values * w[indices]).sum(axis=1) + w[-1]
    off = (1 / (1 + np.exp(-margin)) - labels) / n
    gradient = reg * w
    np.add.at(gradient, indices, off[:, None] * values)
    gradient[-1] += off.sum()       # the intercept is penalised like any weight
    assert len(w) == width + 1 and w[-1] > 0.1 and np.linalg.norm(gradient) < 1e-4
    scored = {r["point_id"]: r["score"] for r in M.score(points, fit).collect()}
    np.testing.assert_allclose([scored[i] for i in range(n)], 1 / (1 + np.exp(-margin)), atol=1e-9)


def test_cross_validation_against_exact_fits(spark, data_root):
    rows = J.points(spark, f"{data_root}/sf0.01").collect()
    n = rows[0]["num_features"]
    x, y = dense(rows, n), np.array([r["label"] for r in rows])
    fold = np.array([r["point_id"] % 5 for r in rows])
    got = {r["reg"]: r for r in J.tune_logistic_classifier(spark, f"{data_root}/sf0.01").collect()}
    assert sorted(got) == [0.0001, 0.001, 0.01, 0.1, 1.0]
    for reg, row in got.items():
        losses, aucs = np.zeros(len(y)), []
        for k in range(5):
            out = fold == k
            m = x[out] @ newton(x[~out], y[~out], reg)
            losses[out] = np.logaddexp(0, m) - y[out] * m
            aucs.append(brute_auc(list(m), list(y[out])))
        assert abs(row["loss"] - losses.mean()) <= 0.01 * losses.mean()
        assert abs(row["auc"] - np.mean(aucs)) <= 0.01 * np.mean(aucs)
    assert [r for r, row in got.items() if row["chosen"]] == [min(got, key=lambda r: (got[r]["loss"], -r))]


def test_feature_auc_matches_brute_force(spark):
    rows = [(i, f"{i % 2} 1:{(i * 7) % 5} 3:{(i * 3) % 4 + i / 1000}" if i % 5 else f"{i % 2} 2:1.5")
            for i in range(600)]
    points = parse_libsvm(spark.createDataFrame(rows, "point_id bigint, line string"))
    got = {r["feature_index"]: r["auc"] for r in M.feature_auc(points).collect()}
    local = points.collect()
    labels = [r["label"] for r in local]
    for f in (0, 1, 2):
        scores = [dict(zip(r["indices"], r["values"])).get(f, 0.0) for r in local]
        assert abs(got[f] - brute_auc(scores, labels)) < 1e-12
    assert sorted(got) == [0, 1, 2]
