"""The string kernel against its plain definition, and insults in disguise.  All insults and texts are made up."""

import random
from itertools import combinations

import numpy as np
import pytest

from eventlens.llm import toxicity


def plain_kernel(a: str, b: str) -> float:
    """Sum over all common subsequences of three letters, each weighted by the letters that it spans in both words."""
    places = lambda w: [("".join(w[i] for i in at), at[-1] - at[0] + 1)
                        for at in combinations(range(len(w)), toxicity.ORDER)]
    return sum(toxicity.DECAY ** (m + n) for u, m in places(a) for v, n in places(b) if u == v)


def test_kernel_equals_its_definition():
    rng = random.Random(3)
    words = ["".join(rng.choice("abcé") for _ in range(rng.randrange(1, 11))) for _ in range(60)]
    for landmark in words[:12]:
        got = toxicity.subsequence_kernel(toxicity.letters(words), landmark)
        assert got == pytest.approx([plain_kernel(w, landmark) for w in words], rel=1e-4, abs=1e-6)


@pytest.fixture(scope="module")
def machine():
    texts = ["blockhead here"] * 9 + ["some plain words of text"] * 9
    return toxicity.train(texts, np.array([True] * 9 + [False] * 9))


@pytest.mark.parametrize("text", [
    "blockhead", "BLOCKHEAD!", "blxxockhead", "bl.ock-head", "you,blockhead", "you/blockhead/you", "blockheads",
    "x" * 5000 + "blockhead" + "y" * 70, "这是一个很长的句子" * 9 + "blockhead" + "没有空格" * 9, "没有blockhead",
    "calm words. " * 4000 + "blockhead"])
def test_insults_are_seen_wherever_they_stand(machine, text):
    assert machine.scores([text])[0] >= 0.3


def test_insults_are_seen_at_every_place_of_a_long_token(machine):
    assert (machine.scores(["q" * n + "blockhead" + "z" * (90 - n) for n in range(26, 90)]) >= 0.3).all()


def test_other_words_stay_clean(machine):
    texts = ["block", "head", "plain", "", "...", "^", "~" * 60, "ab" * 4000, "a block ahead", "oblockhed", "blackboard"]
    assert (machine.scores(texts) < 0.3).all()


def test_emptied_caches_change_no_score(machine, monkeypatch):
    texts = [f"word{i} blockhead{i % 3} x{i}" for i in range(1200)] + ["nothing"]
    before = machine.scores(texts)
    monkeypatch.setattr(toxicity, "CACHED_WORDS", 10)
    assert (machine.scores(texts) == before).all()
