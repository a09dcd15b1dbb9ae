"""Toxicity scores from a subsequence string kernel and a linear support vector machine.

Two words are alike in this kernel when they hold the same letters in the same
order; letters in between only weaken the match, so stretched, inflected and
disguised insults stay close to the plain ones.  The kernel is taken against a few
landmark strings found in labelled texts, which turns every sentence into a short
vector (Nyström approximation) for the machine.  Words are compared piece by piece
to their ends, so an insult is also seen behind a comma or in a text without spaces.
A text is as toxic as its worst sentence.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TRAIN_TEXTS = 1_500     # labelled texts of each class that are learned from, chosen by a hash of the id
LANDMARKS = 32
ORDER, DECAY, POWER = 3, 0.8, 4     # letters of a shared subsequence, weight of each letter it spans, sharpening
LEAST_SHARE = 0.6       # kernel values under this share of a landmark's own count as 0
LETTERS = 13            # of the longest landmark, start mark included
INSERTED = 3            # letters that may be inserted into an insult without fail
WINDOW = 25             # letters looked at together; a longer token is text without spaces, and has several windows
CACHED_WORDS = 500_000
MARKS = "".join(chr(c) for c in range(33, 127) if not chr(c).isalnum())
NO_MARKS = str.maketrans("", "", MARKS)
# Between words of a token: punctuation, and where Latin letters follow those of other scripts.
WORD_BREAK = re.compile(rf"[{re.escape(MARKS)}]+|(?<=[^\0-\u024F])(?=[^\W\u0250-\U0010FFFF])")


def bare(word: str) -> str:
    """A lower-case token without ASCII punctuation, ``^`` marking its start."""
    return "^" + (word if word.isalnum() else word.translate(NO_MARKS))


def windows(word: str) -> list[str]:
    """The forms of a token that are compared with landmarks.

    Punctuation within a token may split words or hide one, so it is read both ways.
    Text without spaces is cut into overlapping windows that hold every stretched insult
    whole; ``~`` before them says that words may start anywhere.
    """
    forms = [bare(word)]
    if not (word.isascii() and word.isalnum()):
        parts = "^" + WORD_BREAK.sub("^", word.strip(MARKS))
        if parts != forms[0] and parts != "^":
            forms.append(parts)
    step = WINDOW - LETTERS - INSERTED
    return [piece for form in forms for piece in (
        [form] if len(form) <= WINDOW else
        ["~" + form[at:at + WINDOW - 1] for at in range(0, len(form) - WINDOW + 1 + step, step)])]


def letters(words: list[str]) -> np.ndarray:
    """Character codes, one row per window or landmark, 0 after its end."""
    return np.array(words, dtype=f"U{WINDOW}").view(np.uint32).reshape(len(words), WINDOW)


def subsequence_kernel(codes: np.ndarray, landmark: str) -> np.ndarray:
    """Gap-weighted count of the common subsequences of ``ORDER`` letters of each word and the landmark."""
    target = np.array([ord(c) for c in landmark], np.uint32)
    n = len(target)
    # From a landmark letter to each later one: the weight of the letters spanned on the way.
    apart = np.arange(n)[None, :] - np.arange(n)[:, None] - 1
    span = np.where(apart >= 0, DECAY ** np.maximum(apart, 0), 0).astype(np.float32)
    size = (codes > 0).sum(axis=1)
    order, total = np.argsort(size, kind="stable"), np.zeros(len(codes), np.float32)
    for at in range(0, len(codes), 4096):       # words of like length together
        rows = order[at:at + 4096]
        part = codes[rows]
        found = np.zeros(len(rows), np.float32)
        partial = [None, *(np.zeros((len(rows), n), np.float32) for _ in range(ORDER - 1))]
        for letter in part.T[:size[rows[-1]]]:
            same = (letter[:, None] == target[None, :]) * np.float32(DECAY ** 2)
            found += np.einsum("ij,ij->i", same, partial[ORDER - 1])
            for i in range(ORDER - 1, 0, -1):
                partial[i] *= np.float32(DECAY)
                partial[i] += (same * partial[i - 1] if i > 1 else same) @ span
        total[rows] = found
    return total


def letter_set(codes: np.ndarray) -> np.ndarray:
    """Bits of the letters that each word holds."""
    bits = np.left_shift(np.uint64(1), (codes % 61).astype(np.uint64))
    return np.bitwise_or.reduce(np.where(codes > 0, bits, np.uint64(0)), axis=1)


@dataclass
class Scorer:
    """A trained machine: landmarks with their weights, and the scale from margins to probabilities."""

    landmarks: list[str]
    weights: np.ndarray = None
    slope: float = 1.0
    offset: float = 0.0
    own: np.ndarray = None      # kernel of each landmark with itself, and with itself without its start mark
    inner: np.ndarray = None
    plain: set = field(default_factory=set)     # words without any likeness, not looked at again
    marked: dict = field(default_factory=dict)  # kernel values of the others

    def __post_init__(self):
        codes = letters(self.landmarks)
        self.sets = letter_set(codes)
        self.own = np.array([subsequence_kernel(codes[i:i + 1], w)[0] for i, w in enumerate(self.landmarks)])
        self.inner = np.array([subsequence_kernel(codes[i:i + 1, 1:], w)[0] for i, w in enumerate(self.landmarks)])

    def kernels(self, words: list[str]) -> np.ndarray:
        """Sharpened, normalised kernel of each landmark with the stretch of each window that is most like it."""
        codes = letters(words)
        held, out = letter_set(codes), np.zeros((len(words), len(self.landmarks)))
        for j, landmark in enumerate(self.landmarks):
            # Without all but one of the landmark's letters the value is small, and counts as 0.
            near = np.flatnonzero(np.bitwise_count(held & self.sets[j]) >= np.bitwise_count(self.sets[j]) - 1)
            # No stretch of a window is more like the landmark than the window before normalising.
            # In text without spaces the start mark is missing.
            most = np.where(codes[near, 0] == ord("~"), self.inner[j], self.own[j])
            for i in near[subsequence_kernel(codes[near], landmark) >= LEAST_SHARE * most]:
                out[i, j] = self.best_stretch(words[i], j) ** POWER
        return out

    def best_stretch(self, word: str, j: int) -> float:
        """Normalised kernel of landmark ``j`` with the best stretch of ``word``, 0 for a small one.

        It begins with the same letter, or ``closer`` would be a disguise of ``loser``.  Letters that the
        landmark doesn't have were inserted: they widen gaps, but don't count as the word's own.
        """
        landmark, n = self.landmarks[j], len(self.landmarks[j])
        starts = [at for at in range(1, len(word)) if word[at] == landmark[1] and (word[0] == "~" or word[at - 1] == "^")]
        stretches = sorted({"^" + word[at:at + size] for at in starts for size in range(n - 2, n + INSERTED)})
        if not stretches:
            return 0.0
        share = subsequence_kernel(letters(stretches), landmark) / self.own[j]
        kept = ["".join(c for c in stretch if c in landmark) for stretch in stretches]
        best = int(np.argmax(share / np.sqrt([len(k) for k in kept])))
        if share[best] < LEAST_SHARE:
            return 0.0
        own = subsequence_kernel(letters([kept[best]]), kept[best])[0]
        return min(1.0, share[best] * np.sqrt(self.own[j] / own))

    def learn_words(self, words: set[str]) -> None:
        """Fill the caches for words not met before."""
        new = [w for w in words if w not in self.plain and w not in self.marked]
        if len(self.plain) + len(self.marked) + len(new) > CACHED_WORDS:
            self.plain.clear()
            self.marked.clear()
            new = list(words)
        for at in range(0, len(new), 20_000):
            part = new[at:at + 20_000]
            pieces = [windows(w) for w in part]
            rows = self.kernels([piece for own in pieces for piece in own])
            begins = np.cumsum([0, *map(len, pieces[:-1])])
            rows = np.maximum.reduceat(rows, begins) if rows.size else np.zeros((len(part), len(self.landmarks)))
            some = rows.any(axis=1)
            for i in np.flatnonzero(some):
                self.marked[part[i]] = rows[i]
            self.plain.update(w for w, s in zip(part, some.tolist()) if not s)

    def sentences(self, words: list[str]) -> np.ndarray:
        """For each sentence with a marked word, the largest kernel value of its words with each landmark."""
        rows, fresh = [], True
        for word in words:
            row = self.marked.get(word)
            if row is not None:
                if fresh:
                    rows.append(row)
                    fresh = False
                else:
                    rows[-1] = np.maximum(rows[-1], row)
            if word[-1] in ".!?":
                fresh = True
        return np.array(rows).reshape(-1, len(self.landmarks))

    def scores(self, texts: list[str]) -> np.ndarray:
        """Probability of the toxic label for every text."""
        margins = np.zeros(len(texts))
        for at in range(0, len(texts), 500):
            words = [t.lower().split() for t in texts[at:at + 500]]
            self.learn_words(set().union(*words))
            for i, own in enumerate(words, at):
                if not self.marked.keys().isdisjoint(own):
                    margins[i] = (self.sentences(own) @ self.weights).max(initial=0.0)
        return 1 / (1 + np.exp(-np.clip(self.slope * margins + self.offset, -30, 30)))


def choose_landmarks(texts: list[str], toxic: np.ndarray, most: int = LANDMARKS) -> list[str]:
    """Word beginnings that tell toxic texts from others, each chosen for texts that the earlier ones miss."""
    def stems(text: str) -> set[str]:
        words = {bare(w) for w in text.lower().split()}
        return {w[:n] for w in words for n in range(5, min(len(w), LETTERS) + 1)}

    held: dict[str, set[int]] = {}
    for i in np.flatnonzero(toxic):
        for stem in stems(texts[i]):
            held.setdefault(stem, set()).add(int(i))
    least = max(3, int(toxic.sum()) // 100)
    held = {s: own for s, own in held.items() if len(own) >= least}
    clean = Counter(s for i in np.flatnonzero(~toxic) for s in stems(texts[i]) if s in held)
    rate = toxic.sum() / max(1, (~toxic).sum())
    held = {s: held[s] for s in sorted(held, key=lambda s: (-len(held[s]), s))
            if len(held[s]) >= 10 * rate * (clean[s] + 0.1)}
    # A text counts a third as much with every landmark it holds, so that texts with several insults show them all.
    chosen, weight = [], toxic.astype(float)
    while held and len(chosen) < most:
        gain = {s: sum(weight[i] for i in own) - 5 * rate * clean[s] for s, own in held.items()}
        top = max(gain.values())
        if top < least:
            break
        # Of beginnings that tell about as much, the longest says best what it means.
        best = max((s for s in gain if gain[s] >= 0.95 * top), key=lambda s: (len(s), gain[s], s))
        chosen.append(best)
        weight[list(held[best])] /= 3
        held = {s: own for s, own in held.items() if s[:5] != best[:5]}
    return chosen


def train_svm(x: np.ndarray, y: np.ndarray, steps: int = 2000, penalty: float = 1e-3) -> tuple[np.ndarray, float]:
    """Weights and bias of a linear machine with squared hinge loss; both classes weigh the same."""
    sign = np.where(y, 1.0, -1.0)
    share = np.where(y, 0.5 / max(1, y.sum()), 0.5 / max(1, (~y).sum()))
    w, b = np.zeros(x.shape[1]), 0.0
    rate = 0.5 / (1 + np.square(x).sum(axis=1).max(initial=1.0))
    for _ in range(steps):
        pull = share * sign * np.maximum(0, 1 - sign * (x @ w + b))
        w, b = w + 2 * rate * (x.T @ pull - penalty * w), b + 2 * rate * pull.sum()
    return w, b


def train(texts: list[str], toxic: np.ndarray) -> Scorer:
    """Learn from labelled texts: of each one, the sentence most like the landmarks stands for it."""
    toxic = np.asarray(toxic, bool)
    scorer = Scorer(choose_landmarks(texts, toxic))
    n = len(scorer.landmarks)
    rows = np.zeros((len(texts), n))
    if n:
        for at in range(0, len(texts), 500):
            words = [t.lower().split() for t in texts[at:at + 500]]
            scorer.learn_words(set().union(*words))
            for i, own in enumerate(words, at):
                rows[i] = max(scorer.sentences(own), key=np.sum, default=rows[i])
        # Nyström: whiten by the landmarks' own kernel matrix.
        own = scorer.kernels(scorer.landmarks)
        value, vector = np.linalg.eigh((own + own.T) / 2)
        whiten = vector @ np.diag(np.maximum(value, 0.05) ** -0.5) @ vector.T
        w, _ = train_svm(rows @ whiten, toxic)
        weights = whiten @ w
    else:
        weights = np.zeros(0)
    # Logistic scale from the margin to a probability, with one imagined text of each class.
    margin = np.r_[rows @ weights, 0.0, 0.0]
    label, slope, offset = np.r_[toxic, True, False].astype(float), 1.0, 0.0
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(slope * margin + offset, -30, 30)))
        q = p * (1 - p) + 1e-9
        g = np.array([((label - p) * margin).sum() - 1e-2 * slope, (label - p).sum()])
        h = np.array([[(q * margin ** 2).sum() + 1e-2, (q * margin).sum()], [(q * margin).sum(), q.sum()]])
        step = np.linalg.solve(h, g)
        slope, offset = slope + np.clip(step[0], -2, 2), offset + np.clip(step[1], -2, 2)
    return Scorer(scorer.landmarks, weights, float(slope), float(offset))


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
        label_col: str = "toxic", train_texts: int = TRAIN_TEXTS) -> Scorer:
    """Train on up to ``train_texts`` labelled texts of each class; rows without a label or text are left out."""
    known = labels.where(F.col(id_col).isNotNull() & F.col(label_col).isin(0, 1)).select(id_col, label_col)
    order = (F.xxhash64(id_col), F.col(id_col))
    picked = [known.where(F.col(label_col) == c).orderBy(*order).limit(train_texts) for c in (0, 1)]
    rows = (docs.select(id_col, text_col).join(F.broadcast(picked[0].union(picked[1])), id_col)
            .where(F.col(text_col).isNotNull()).orderBy(*order).select(text_col, label_col).toPandas())
    return train(rows[text_col].tolist(), rows[label_col].to_numpy() == 1)


def score(docs: DataFrame, scorer: Scorer, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, score)`` for every row; null and empty texts get the score of a text without any marked word."""
    id_type = docs.schema[id_col].dataType.simpleString()

    def run(batches):
        for batch in batches:
            yield pd.DataFrame({id_col: batch.iloc[:, 0].array, "score": scorer.scores(
                [t or "" for t in batch.iloc[:, 1]])})

    return docs.select(F.col(id_col), F.col(text_col)).mapInPandas(run, f"`{id_col}` {id_type}, score double")


def keep_below(docs: DataFrame, scorer: Scorer, limit: float, text_col: str = "text") -> DataFrame:
    """Rows of ``docs`` whose text scores below ``limit``, unchanged; repeated rows stay repeated.

    Null and empty texts count as texts without any insult.
    """
    rate = F.pandas_udf(lambda texts: pd.Series(scorer.scores([t or "" for t in texts])), "double")
    return docs.where(rate(F.col(text_col)) < limit)
