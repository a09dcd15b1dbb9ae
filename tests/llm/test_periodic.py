"""Periodic runs against a plain search over all periods."""

import random

import pytest


from eventlens.llm.periodic import LEAST_WORDS, REPEATS, fragments, periodic_runs


def plain_runs(words: list) -> list[tuple[int, int, int]]:
    """All (start, length, period), by comparing the words with themselves at every distance."""
    found = {}
    for period in range(1, len(words) // REPEATS + 1):
        start = 0
        for i in range(len(words) - period + 1):
            if i == len(words) - period or words[i] != words[i + period]:
                length = i - start + period
                if length >= max(LEAST_WORDS, REPEATS * period):
                    found.setdefault((start, length), period)
                start = i + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def plain_text(words: list, runs: list) -> str:
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(word for i, word in enumerate(words) if i not in gone)


def drawn_text(draw: random.Random, size: int) -> list[str]:
    """Words of a small vocabulary with phrases repeated now and then, some of them with a slip."""
    words = []
    while len(words) < size:
        phrase = draw.choices("abc", k=draw.choice([1, 1, 2, 3, 5, 8, 13, 30, 70]))
        part = phrase * draw.choice([1, 1, 2, 3, 4, 9, 40])
        words += part[:draw.randrange(len(part)) + 1]
    return words[:size]


@pytest.mark.parametrize("core", [1, 64, 4096])
def test_tiles_find_every_run(core):
    draw = random.Random(core)
    for _ in range(150):
        words = drawn_text(draw, draw.randrange(0, 700))
        reach = {}
        for period, low, high in sorted(fragments(words, core)):
            parts = reach.setdefault(period, [])
            if parts and low <= parts[-1][1]:
                parts[-1][1] = max(parts[-1][1], high)
            else:
                parts.append([low, high])
        found = sorted((low, high - low + period, period) for period, parts in reach.items() for low, high in parts
                       if high - low + period >= max(LEAST_WORDS, REPEATS * period))
        assert found == plain_runs(words)


def test_runs_of_a_table(spark):
    draw = random.Random(3)
    texts = [None, "", " \t ", "one", "la " * 23, "la " * 24, "  x y " * 12, "so " * 30_000,
             *[" ".join(drawn_text(draw, draw.randrange(3_000))) for _ in range(12)]]
    texts += [texts[5], texts[-1]]
    rows = [(i % 20, text, "extra") for i, text in enumerate(texts)]
    table = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    got = sorted((r["doc_id"], r["n_words"], [tuple(x) for x in r["runs"]], r["text"]) for r in periodic_runs(table).collect())
    want = []
    for key, text, _ in rows:
        words = [w.decode() for w in (text or "").encode().split()]
        runs = [(0, 30_000, 1)] if words[:1] == ["so"] else plain_runs(words)
        want.append((key, len(words), runs, plain_text(words, runs)))
    assert got == sorted(want)
    assert periodic_runs(table.where("doc_id < 0")).count() == 0
