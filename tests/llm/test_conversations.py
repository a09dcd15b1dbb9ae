"""Conversation repair against a plain search through all edits.  All turns are made up for the tests."""

import random
from functools import lru_cache

from eventlens.llm.conversations import FOLLOWS, cheapest_edits, repair_conversations


def plain_edits(turns: str) -> tuple[int, str]:
    """The smallest (cost, letters) over all edits, at most two insertions in a row."""
    @lru_cache(None)
    def best(at, state, inserted):
        options = [(0, "")] if at == len(turns) and state in (0, 3) else []
        after = 3 if state == 2 else 2
        if inserted < 2:
            cost, rest = best(at, after, inserted + 1)
            options.append((cost + 5, "I" + rest))
        if at < len(turns):
            turn = turns[at]
            extra = 5 if turn.isupper() else 0
            steps = [("D", state, 2)]
            if turn != "-":
                steps.append(("R", after, 1 + extra))
                if (state, turn.lower()) in FOLLOWS:
                    steps.append(("K", FOLLOWS[state, turn.lower()], extra))
            for letter, then, paid in steps:
                cost, rest = best(at + 1, then, 0)
                options.append((cost + paid, letter + rest))
        return min(options, default=(10 ** 6, ""))
    return best(0, 0, 0)


def test_edits_equal_a_plain_search():
    draw = random.Random(5)
    for _ in range(1500):
        turns = "".join(draw.choices("suauaSUAx-", k=draw.randrange(0, 12)))
        want = plain_edits(turns)
        assert cheapest_edits(turns) == want, turns
        assert cheapest_edits(turns, section=3) == want, turns


def test_long_conversation():
    draw = random.Random(6)
    turns = "".join(draw.choices("uaUA-x", [9, 9, 1, 1, 1, 1], k=200))
    assert cheapest_edits(turns) == plain_edits(turns)
    cost, edits = cheapest_edits("ua" * 20_000)
    assert cost == 0 and edits == "K" * 40_000


def test_faults_and_repaired_turns(spark):
    rows = [(1, 0, "system", "Be brief."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hi."), (1, 2, "assistant", "Hi."),
            (1, 5, "user", "And"), (1, 6, "assistant", " \t"),
            (2, None, None, None), (2, None, "tool", "Done!\n"), (2, 4, "user", "x."), (3, 7, "assistant", "Only me.")]
    table = spark.createDataFrame([(*r, "extra") for r in rows], "conv_id long, turn int, role string, text string, code string")
    got = {r["conv_id"]: r for r in repair_conversations(table).collect()}
    one = got[1]
    assert (one["gaps"], one["blank"], one["duplicate"], one["truncated"], one["illegal"]) == (2, 1, 1, 1, 1)
    assert (one["cost"], one["audit"]) == (6, "KKKDDD")
    assert [tuple(t) for t in one["repaired"]] == [("system", "Be brief."), ("user", "Hello?"), ("assistant", "Hi.")]
    two = got[2]
    assert (two["gaps"], two["blank"], two["illegal"], two["audit"], two["cost"]) == (0, 1, 2, "DRR", 4)
    assert [tuple(t) for t in two["repaired"]] == [("user", "Done!\n"), ("assistant", "x.")]
    assert (got[3]["audit"], got[3]["cost"], got[3]["repaired"]) == ("D", 2, [])
    assert repair_conversations(table.where("conv_id > 9")).count() == 0
