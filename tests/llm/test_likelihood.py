"""Word-pair likelihoods against plain counting."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventlens.llm import likelihood
from eventlens.llm.store import written
from tests.conftest import plan_text

COLUMNS = "doc_id long, text string, train boolean, score string"


def plain_scores(rows, weights):
    """The result columns from dictionaries of counts; the weights are given."""
    split = lambda text: [w.decode() for w in (text or "").encode().lower().split()] + [""]
    learned = [split(text) for _, text, train, _ in rows if train]
    words, pairs = Counter(w for t in learned for w in t), Counter(p for t in learned for p in zip([""] + t, t))
    n, v = sum(words.values()), len(words)
    for key, text, _, _ in rows:
        own = split(text)
        base = sum(math.log10((words[w] + 0.1) / (n + 0.1 * (v + 1))) for w in own)
        score = 0.0
        for before, w in zip([""] + own, own):
            high, middle, low = weights[math.ceil(math.log2(words[before] + 1))]
            pair = pairs[before, w] / words[before] if words[before] else 0
            score += math.log10(high * pair + middle * words[w] / max(n, 1) + low / (v + 1))
        yield key, len(own), sum(words[w] > 0 for w in own), n, base, score


def texts(draw, n):
    """Texts in which each word is mostly followed by one of two others."""
    out = []
    for _ in range(n):
        word, words = draw.randrange(60), []
        for _ in range(draw.randrange(1, 60)):
            words.append(f"w{word}")
            word = (word * 7 + draw.randrange(2)) % 60 if draw.random() < 0.9 else draw.randrange(60)
        out.append(" ".join(words))
    return out


@pytest.mark.parametrize("block_bytes", [200, 1 << 24])
def test_scores_equal_plain_counts(spark, monkeypatch, block_bytes):
    draw = random.Random(2)
    weights = np.array([[0, 0.7, 0.3]] + [[0.5 + c / 200, 0.3 - c / 200, 0.2] for c in range(1, 65)])
    monkeypatch.setattr(likelihood, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(likelihood, "learn_weights", lambda cells: weights)
    rows = [(i, text, i % 7 != 0, "extra") for i, text in enumerate(
        [None, "", " \t ", "Unknown w1\x0bW1  É é", "w1 " * 3000, *texts(draw, 60)])]
    rows += [rows[3], rows[6]]
    found = likelihood.likelihoods(spark.createDataFrame(rows, COLUMNS), F.col("train")).collect()
    got, want = sorted(map(tuple, found)), sorted(plain_scores(rows, weights))
    assert [g[:4] for g in got] == [w[:4] for w in want]
    np.testing.assert_allclose([g[4:] for g in got], [w[4:] for w in want], rtol=1e-9)


def test_odd_tables(spark):
    table = spark.createDataFrame([(1, "a b", None, None), (2, None, False, None)], COLUMNS)
    got = {r["doc_id"]: r for r in likelihood.likelihoods(table, F.col("train")).collect()}
    assert (got[1]["n_tokens"], got[1]["n_known"], got[1]["train_tokens"], got[1]["base_score"]) == (3, 0, 0, 0)
    assert got[1]["score"] <= 0
    assert got[2]["n_tokens"] == 1
    assert likelihood.likelihoods(table.where("doc_id > 5"), F.col("train")).count() == 0


def test_weights_are_learned(spark):
    """Held-out texts are likelier with word pairs than without, and weights follow the draw they come from."""
    draw = random.Random(4)
    rows = [(i, text, i % 5 != 0, None) for i, text in enumerate(texts(draw, 800))]
    got = likelihood.likelihoods(spark.createDataFrame(rows, COLUMNS), F.col("train")).where("doc_id % 5 = 0")
    base, score = got.agg(F.sum("base_score"), F.sum("score")).first()
    assert score > 0.75 * base
    generator = np.random.default_rng(1)
    chances = 2.0 ** generator.integers(-40, 80, (400, 2))
    # Tokens in proportion to a mixture of the three chances, over cells that each even chance covers alike.
    mixture = chances @ [0.6, 0.3] / chances.mean(axis=0).sum() + 0.1
    cells = np.c_[np.full(400, 5), 8 * np.log2(chances), 1e6 * mixture]
    weights = likelihood.learn_weights(cells)
    assert weights.shape == (65, 3) and np.allclose(weights.sum(axis=1), 1) and weights[0, 0] == 0
    value = lambda w: cells[:, 3] @ np.log(np.c_[chances, np.ones(400)] @ w)
    for other in generator.dirichlet(np.ones(3), 500):
        assert value(weights[5]) >= value(other) - 1e-3 * abs(value(other))


def test_tasks_hold_few_blocks_and_the_answers_of_one(spark):
    few = written(spark.range(10).coalesce(1), "few-rows", 4)
    assert len(few.inputFiles()) == 3 and few.count() == 10
    docs = spark.createDataFrame([(1, "a b a"), (2, "b a")], "doc_id long, text string")
    plan = plan_text(likelihood.likelihoods(docs, F.lit(True)))
    assert "CoGroup" in plan and "collect_list" not in plan
