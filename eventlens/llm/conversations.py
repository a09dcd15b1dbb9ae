"""Repair of damaged conversations by the cheapest edits.

A sound conversation is an optional system turn followed by user and assistant turns in
alternation, the last one by the assistant.  A damaged one is put right by an
iterative-deepening A* search: depth first, in ASCII order of the edits' letters, under a cost
bound that grows until a path is accepted, which is then the answer.  A table of states
that failed, and with how much cost left, keeps the search from trying them again.
"""

from __future__ import annotations

from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# What an edit costs.  A kept or relabelled turn that breaks off costs TRUNCATED more.
DELETE, INSERT, RELABEL, TRUNCATED = 2, 5, 1, 5
# Turns searched at a time; longer conversations are solved from their end in sections of so many.
SECTION = 64

# What stands before a turn: nothing, a system, a user or an assistant turn; and the turns that may follow.
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = {(EMPTY, "s"): SYSTEM, (EMPTY, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
# The turns to insert at the end after each state, to close the conversation.
CLOSING = ("", "II", "I", "")


def wanted(state: int) -> tuple[str, int]:
    """The role that an inserted or relabelled turn must have after ``state``, and the state it leads to."""
    return ("assistant", ASSISTANT) if state == USER else ("user", USER)


def least_cost(turn: str) -> int:
    """What a turn costs at least, whatever stands around it."""
    return DELETE if turn == "-" or turn.isupper() else RELABEL if turn == "x" else 0


def search(turns: str, start: int, rest: list[int]) -> tuple[int, str, int]:
    """Cost, edits and last state of the cheapest path through ``turns``; ``rest`` is what each last state costs later.

    Of equally cheap paths the first in ASCII order is taken.  A turn is its role's initial
    (x: any other role), in upper case if it breaks off, or ``-`` if it must go.
    """
    least = [min(rest)]
    for turn in reversed(turns):
        least.append(least[-1] + least_cost(turn))
    least.reverse()
    failed: dict[tuple[int, int], int] = {}

    def visit(at: int, state: int, left: int) -> tuple[str, int] | None:
        if left < least[at] or failed.get((at, state), -1) >= left:
            return None
        if at == len(turns):
            return ("", state) if rest[state] <= left else None
        turn = turns[at]
        new = wanted(state)[1]
        options = [("D", at + 1, state, DELETE), ("I", at, new, INSERT)]
        if turn != "-":
            extra = TRUNCATED if turn.isupper() else 0
            kept = FOLLOWS.get((state, turn.lower()))
            if kept is not None:
                options.append(("K", at + 1, kept, extra))
            options.append(("R", at + 1, new, RELABEL + extra))
        for letter, place, then, cost in options:
            found = visit(place, then, left - cost)
            if found:
                return letter + found[0], found[1]
        failed[at, state] = left
        return None

    bound = least[0]
    while not (found := visit(0, start, bound)):
        bound += 1
    return bound, *found


@lru_cache(maxsize=50_000)
def cheapest_edits(turns: str, section: int = SECTION) -> tuple[int, str]:
    """Cost and edits (D delete, I insert, K keep, R relabel) that make a conversation sound; ties go to the ASCII-least."""
    rest = [INSERT * len(tail) for tail in CLOSING]
    sections = []
    for at in reversed(range(0, max(1, len(turns)), section)):
        found = [search(turns[at:at + section], state, rest) for state in (range(4) if at else [EMPTY])]
        rest = [cost for cost, _, _ in found]
        sections.append(found)
    state, edits = EMPTY, ""
    for found in reversed(sections):
        edits += found[state][1]
        state = found[state][2]
    return rest[EMPTY], edits + CLOSING[state]


def applied(edits: str) -> tuple[list[int | None], list[str | None]]:
    """For each turn after ``edits``: its place before (None: inserted), for the turns in order, and whether its role is new."""
    places, at = [], 0
    for letter in edits:
        if letter == "I":
            places.append(None)
        else:
            if letter != "D":
                places.append(at)
            at += 1
    return places, [letter in "IR" for letter in edits if letter != "D"]


def plan_repairs(turns: pd.Series) -> pd.DataFrame:
    rows = []
    for codes in turns:
        cost, edits = cheapest_edits(codes)
        places, new = applied(edits)
        # Roles alternate after the optional system turn, so a turn's role follows from how many come after it.
        roles = [("assistant" if (len(new) - i) % 2 else "user") if changed else None for i, changed in enumerate(new)]
        rows.append((cost, edits, places, roles))
    return pd.DataFrame(rows, columns=["cost", "audit", "places", "roles"])


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row per ``conv_id`` of ``turns (conv_id, turn, role, text)``: its faults, the cheapest edits and the repaired turns.

    ``gaps`` counts missing turn numbers, ``illegal`` neighbouring turns whose roles may not
    follow each other.  A turn is ``blank`` without any text, ``duplicate`` if an earlier one has
    its role and text, ``truncated`` if it doesn't end in ``.``, ``!`` or ``?``; its first fault
    counts.  Blank and duplicate turns are always deleted.  ``audit`` has a letter for each
    edit, ``repaired`` the turns that result (inserted ones have empty texts).  Turns are taken
    by number, those without one first, then by role and text; null roles and texts count as
    empty.  Other columns of ``turns`` are ignored.  A conversation is held whole by one task.
    """
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text")).repartition("conv_id")
    earlier = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn")) > 1
    initial = F.substring("role", 1, 1)
    initial = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    fault = (F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "blank").when(F.col("seen"), "duplicate")
             .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated").otherwise(""))
    code = (F.when(F.col("fault").isin("blank", "duplicate"), "-").when(F.col("fault") == "truncated", F.upper("initial"))
            .otherwise(F.col("initial")))
    rows = (rows.withColumn("seen", earlier).withColumn("fault", fault).withColumn("initial", initial)
            .withColumn("code", code))
    count = lambda name: F.count_if(F.col("fault") == name).alias(name)
    whole = rows.groupBy("conv_id").agg(
        (F.max("turn") - F.min("turn") + 1).alias("span"), count("blank"), count("duplicate"), count("truncated"),
        F.sort_array(F.collect_list(F.struct("turn", "role", "text", "seen", "initial", "code"))).alias("turns"))
    gaps = F.col("span") - F.size(F.array_distinct(F.filter("turns.turn", lambda turn: turn.isNotNull())))
    pairs = F.zip_with(F.slice("turns.initial", 1, F.size("turns") - 1), F.slice("turns.initial", 2, F.size("turns")),
                       lambda one, next_one: F.concat(one, next_one))
    plan = F.pandas_udf(plan_repairs, "cost long, audit string, places array<int>, roles array<string>")
    planned = whole.withColumn("plan", plan(F.array_join("turns.code", "")))
    text = lambda place: F.when(place.isNull(), "").otherwise(F.get(F.col("turns.text"), place))
    role = lambda place, new: F.coalesce(new, F.get(F.col("turns.role"), place))
    return planned.select(
        "conv_id", F.coalesce(gaps, F.lit(0)).cast("long").alias("gaps"), "blank", "duplicate", "truncated",
        F.size(F.filter(pairs, lambda pair: ~pair.isin("su", "ua", "au"))).cast("long").alias("illegal"),
        "plan.cost", "plan.audit",
        F.zip_with("plan.places", "plan.roles", lambda place, new: F.struct(
            role(place, new).alias("role"), text(place).alias("text"))).alias("repaired"))
