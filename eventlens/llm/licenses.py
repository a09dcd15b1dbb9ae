"""Licence scan: matching statistics against a generalised suffix automaton of licence templates.

The templates' words form one suffix automaton.  A text is streamed through it
word by word, which gives for each word the longest run ending there that also
stands in some template.  Long runs are chained, in order and with small gaps,
into spans, and a template's label is given where a chain covers enough of it.
Fixed phrases are counted beside it, as exact word sequences.
"""

from __future__ import annotations

from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Phrases that name a licence on their own, and their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# Short notices by which files declare their licence, and their labels.
TEMPLATES = [
    ("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the "
                   "License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
            "General Public License as published by the Free Software Foundation"),
    ("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
]
# Words of a run that a chain may use, words that may lie between two runs, and the share of a template to cover.
MIN_RUN, MAX_GAP, MIN_COVER = 3, 6, 0.7

# ASCII letters and digits stay (lower-cased), all other ASCII bytes part words, bytes of other characters stay.
WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())


def words(text: str | None) -> list[bytes]:
    """The text's words in UTF-8, A-Z lower-cased; every non-ASCII character belongs to a word."""
    return (text or "").encode("utf-8", "surrogatepass").translate(WORD_BYTES).split()


class TemplateAutomaton:
    """Suffix automaton over the words of several templates.

    Every state stands for the word runs that occur at the same places; it keeps
    those places as ``(template, position of the last word)``.
    """

    def __init__(self, templates: list[tuple[str, str]]):
        self.labels = [label for label, _ in templates]
        self.sizes = []
        self.step, self.link, self.length, self.places = [{}], [-1], [0], [set()]
        for number, (_, text) in enumerate(templates):
            last, own = 0, words(text)
            self.sizes.append(len(own))
            for position, word in enumerate(own):
                last = self._append(last, word)
                state = last
                while state > 0:
                    self.places[state].add((number, position))
                    state = self.link[state]

    def _state(self, length: int, step: dict, link: int, places: set) -> int:
        self.length.append(length)
        self.step.append(step)
        self.link.append(link)
        self.places.append(places)
        return len(self.length) - 1

    def _split(self, parent: int, word: bytes, target: int) -> int:
        """A copy of ``target`` for the shorter runs that reach it from ``parent``."""
        copy = self._state(self.length[parent] + 1, dict(self.step[target]), self.link[target],
                           set(self.places[target]))
        self.link[target] = copy
        while parent >= 0 and self.step[parent].get(word) == target:
            self.step[parent][word] = copy
            parent = self.link[parent]
        return copy

    def _append(self, last: int, word: bytes) -> int:
        known = self.step[last].get(word)
        if known is not None:
            return known if self.length[known] == self.length[last] + 1 else self._split(last, word, known)
        new, parent = self._state(self.length[last] + 1, {}, 0, set()), last
        while parent >= 0 and word not in self.step[parent]:
            self.step[parent][word] = new
            parent = self.link[parent]
        if parent >= 0:
            target = self.step[parent][word]
            exact = self.length[target] == self.length[parent] + 1
            self.link[new] = target if exact else self._split(parent, word, target)
        return new

    def runs(self, text: list[bytes], start: int, end: int):
        """Maximal runs ``(first, size, state)`` of ``text[start:end]`` that stand in a template."""
        state = size = 0
        for i in range(start, end):
            word = text[i]
            if word not in self.step[state] and size:
                yield i - size, size, state
            while state and word not in self.step[state]:
                state = self.link[state]
                size = self.length[state]
            if word in self.step[state]:
                state, size = self.step[state][word], size + 1
            else:
                size = 0
        if size:
            yield end - size, size, state


@lru_cache(maxsize=4)
def automaton(templates: tuple) -> TemplateAutomaton:
    return TemplateAutomaton(list(templates))


def template_spans(text: list[bytes], stretches: list[tuple[int, int]], templates: tuple,
                   min_run: int = MIN_RUN, max_gap: int = MAX_GAP, min_cover: float = MIN_COVER):
    """``(label, first word, end word, cover)`` of each chain that covers enough of its template.

    ``stretches`` are the parts of ``text`` made of template words only.
    """
    machine, chains, done = automaton(templates), {}, []
    for start, end in stretches:
        for first, size, state in machine.runs(text, start, end):
            if size < min_run:
                continue
            for number, last in machine.places[state]:
                at = last - size + 1
                chain = chains.get(number)
                if chain and 0 <= first - chain[1] <= max_gap and 0 <= at - chain[2] <= max_gap:
                    chain[1:] = [first + size, last + 1, chain[3] + size]
                elif not chain or size >= chain[3] or first - chain[1] > max_gap:
                    if chain:
                        done.append((number, chain))
                    chains[number] = [first, first + size, last + 1, size]
    for number, (first, end, _, matched) in [*done, *chains.items()]:
        cover = matched / machine.sizes[number]
        if cover >= min_cover:
            yield machine.labels[number], first, end, cover


def scan_text(text: str | None, phrases: dict[str, str], templates: tuple) -> tuple:
    """``(n_words, n_base, first_word, last_word, base_labels, labels, spans, score)`` of one text."""
    own = words(text)
    parts = [(tuple(p.encode().split()), label) for p, label in phrases.items()]
    known = set(automaton(templates).step[0])
    heads = {p[0] for p, _ in parts}
    starts, base, stretches = [], set(), []
    for i in [i for i, w in enumerate(own) if w in known or w in heads]:
        for phrase, label in parts:
            if own[i] == phrase[0] and tuple(own[i:i + len(phrase)]) == phrase:
                starts.append(i)
                base.add(label)
        if own[i] in known:
            if stretches and stretches[-1][1] == i:
                stretches[-1][1] = i + 1
            else:
                stretches.append([i, i + 1])
    spans = sorted(template_spans(own, stretches, templates))
    labels = base | {s[0] for s in spans}
    score = 1.0 if base else max([0.0, *(s[3] for s in spans)])
    return (len(own), len(starts), min(starts, default=None), max(starts, default=None), ",".join(sorted(base)),
            ",".join(sorted(labels)), ",".join(f"{s[0]}:{s[1]}:{s[2]}" for s in spans), min(1.0, score))


COLUMNS = ("n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
           "spans string, score double")


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  phrases: dict[str, str] = PHRASES, templates: list = TEMPLATES) -> DataFrame:
    """Licence labels of every text, one row per input row; nothing is shuffled.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` tell where the
    fixed ``phrases`` stand (word positions from 0; null where there is none).
    ``labels`` adds those of covered templates, whose word ranges are in
    ``spans`` as ``label:first:end``.  ``score`` is 1 where a phrase stands, else
    the largest covered share of a template.  Null and empty texts have no words
    and no labels.
    """
    fixed = tuple(tuple(t) for t in templates)
    names = [c.split()[0] for c in COLUMNS.split(", ")]
    id_type = docs.schema[id_col].dataType.simpleString()

    def scan(batches):
        for batch in batches:
            found = pd.DataFrame([scan_text(t, phrases, fixed) for t in batch.iloc[:, 1]], columns=names)
            for name in ("first_word", "last_word"):
                found[name] = found[name].astype("Int64")
            found.insert(0, id_col, batch.iloc[:, 0].array)
            yield found

    return docs.select(F.col(id_col), F.col(text_col)).mapInPandas(scan, f"`{id_col}` {id_type}, {COLUMNS}")
