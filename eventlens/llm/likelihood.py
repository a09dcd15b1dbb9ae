"""Likelihood of texts under a word-pair model with deleted interpolation.

A word's probability after another one is a mixture of three estimates: how often the pair
occurs after that word, how often the word occurs, and the same for every word.  The weights
depend on how often the word before occurs.  Expectation-maximisation learns them from
texts whose counts are deleted from the estimates meanwhile.

Texts are handled in blocks.  Each block sends the hashes of its different words and pairs, with
their counts, to the tasks that own these hashes, and gets the corpus totals back in the same
order.  So no task holds the counts of the whole corpus, and a common word is sent once a block.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.llm.shingles import ODD, mix
from eventlens.llm.store import written

# Text in a block, and about as much behind the hashes of one owner.  A block takes about 20 times as much memory.
# Messages between blocks and owners grow with the square of their number: beyond some terabytes, raise this.
BLOCK_BYTES = 3 * 1024 * 1024
FILE_BLOCKS = 4      # blocks in a stored file, which a task decodes at once
TUNING = 20          # one in so many training texts teaches the weights
ADDED = 0.1          # added to every count in the plain word model
STEPS = 8            # steps in which probabilities double, when tokens are counted for the weights
END = np.uint64(xxhash.xxh3_64_intdigest(b""))  # the token after a text's last word; words are never empty
ONE = np.uint64(1)


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the tokens of all texts in a row, and the place of each text's end token; null counts as empty."""
    split = pc.ascii_split_whitespace(texts)
    words = split.flatten()
    parents = split.value_parent_indices().to_numpy()
    coded = words.dictionary_encode()
    known = np.array([xxhash.xxh3_64_intdigest(word.lower()) for word in coded.dictionary.cast(pa.binary()).to_pylist()], np.uint64)
    hashes = known[coded.indices.to_numpy()]
    full = hashes != END
    ends = np.cumsum(np.bincount(parents[full], minlength=len(texts)) + 1) - 1
    out = np.full(len(texts) + int(full.sum()), END)
    inside = np.ones(len(out), bool)
    inside[ends] = False
    out[inside] = hashes[full]
    return out, ends


def keyed(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted different keys of words (odd) and pairs (even), and where each token and its pair stand among them.

    The first word of a text follows the end token of the text before.
    """
    before = np.r_[END, words[:-1]]
    keys, places = np.unique(np.r_[words | ONE, mix(before * ODD + words) & ~ONE], return_inverse=True)
    return keys, places[:len(words)], places[len(words):]


def packed(values: np.ndarray) -> bytes:
    """Numbers as bytes: how many each takes, then the lowest bytes of all, and so on; sorted and small ones compress well."""
    used = (int(values.max()).bit_length() + 7) // 8 or 1
    return bytes([used]) + values.view(np.uint8).reshape(len(values), -1).T[:used].tobytes()


def unpacked(data: bytes, kind: type) -> np.ndarray:
    parts = np.frombuffer(data, np.uint8, offset=1).reshape(data[0], -1)
    out = np.zeros((parts.shape[1], np.dtype(kind).itemsize), np.uint8)
    out[:, :data[0]] = parts.T
    return out.view(kind).ravel()


def _blocks(size: int):
    def make(batches):
        task, made = TaskContext.get().partitionId() << 32, 0
        held = {True: [[], 0], False: [[], 0]}

        def row(tuning):
            nonlocal made
            rows = pa.concat_tables(held[tuning][0]).combine_chunks()
            held[tuning] = [[], 0]
            made += 1
            as_list = lambda name: pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), rows[name].combine_chunks())
            return pa.RecordBatch.from_arrays(
                [pa.array([task + made], pa.int64()), pa.array([tuning]), *map(as_list, ("id", "train", "text"))],
                names=["block", "tuning", "ids", "trains", "texts"])

        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = pa.Table.from_batches([batch.slice(at, 500)])
                for tuning in (True, False):
                    chosen = part.filter(pc.equal(part["tuning"], tuning))
                    if chosen.num_rows:
                        held[tuning][0].append(chosen)
                        held[tuning][1] += pc.sum(pc.binary_length(chosen["text"])).as_py() or 0
                        if held[tuning][1] >= size:
                            yield row(tuning)
        for tuning in (True, False):
            if held[tuning][0]:
                yield row(tuning)
    return make


def _requests(bits: int):
    def ask(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                block, tuning, trains = (batch.column(name)[row] for name in ("block", "tuning", "trains"))
                words, ends = tokens(batch.column("texts")[row].values)
                train = np.repeat(np.array(trains.as_py(), bool), np.diff(np.r_[-1, ends]))
                keys, own, pair = keyed(words)
                counts = (np.bincount(own[train], minlength=len(keys)) + np.bincount(pair[train], minlength=len(keys))).astype(np.uint32)
                owner = (keys >> np.uint64(64 - bits)).astype(np.int64)
                edges = np.r_[np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]]), len(keys)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(owner[edges[:-1]]), pa.array([block.as_py()] * (len(edges) - 1), pa.int64()),
                     pa.array([tuning.as_py()] * (len(edges) - 1)),
                     pa.array([packed(keys[a:b]) for a, b in zip(edges, edges[1:])], pa.binary()),
                     pa.array([packed(counts[a:b]) for a, b in zip(edges, edges[1:])], pa.binary())],
                    names=["owner", "block", "tuning", "keys", "counts"])
    return ask


def _totals(asked: pa.Table) -> pa.Table:
    """The corpus totals of all keys of one owner, for each block that asked."""
    keys = [unpacked(x.as_py(), np.uint64) for x in asked["keys"]]
    counts = [unpacked(x.as_py(), np.uint32) for x in asked["counts"]]
    tuning = asked["tuning"].to_numpy()
    unique, places = np.unique(np.concatenate(keys), return_inverse=True)
    total = np.bincount(places, np.concatenate(counts), len(unique)).astype(np.uint64)
    held = np.concatenate([c if t else np.zeros_like(c) for c, t in zip(counts, tuning)])
    others = total - np.bincount(places, held, len(unique)).astype(np.uint64)
    each = np.split(places, np.cumsum([len(k) for k in keys])[:-1])
    words = (unique & ONE) == ONE
    seen = lambda values: pa.array([int(np.count_nonzero(values[words]))] * len(each), pa.int64())
    size = lambda values: pa.array([int(values[words].sum())] * len(each), pa.int64())
    return pa.table({
        "owner": asked["owner"], "block": asked["block"], "tuning": asked["tuning"],
        "totals": pa.array([packed(total[at]) for at in each], pa.binary()),
        "others": pa.array([packed(others[at]) if t else None for at, t in zip(each, tuning)], pa.binary()),
        "n_words": size(total), "n_other_words": size(others), "vocabulary": seen(total), "other_vocabulary": seen(others)})


TOTALS = ("owner bigint, block bigint, tuning boolean, totals binary, others binary, n_words bigint, "
          "n_other_words bigint, vocabulary bigint, other_vocabulary bigint")


def estimates(totals: np.ndarray, own: np.ndarray, pair: np.ndarray, size: int, vocabulary: int):
    """For each token: the class of how often the one before occurs, and its pair, word and even probability."""
    word = totals[own].astype(float)
    ends = np.r_[-1, np.arange(len(own))[:-1]]
    before = word[ends]
    chance = np.divide(totals[pair], before, out=np.zeros(len(own)), where=before > 0)
    return np.ceil(np.log2(before + 1)).astype(int), chance, word / max(size, 1), 1 / (vocabulary + 1)


def _answered(block: pa.Table, answers: pa.Table, name: str):
    """For a block its tokens' ends, their keys' places, and the totals that came back."""
    pa.default_memory_pool().release_unused()
    words, ends = tokens(block["texts"].combine_chunks().flatten())
    _, own, pair = keyed(words)
    return ends, own, pair, np.concatenate([unpacked(x.as_py(), np.uint64) for x in answers.sort_by("owner")[name]])


def _count_chances(size: int, vocabulary: int):
    def count(block: pa.Table, answers: pa.Table) -> pa.Table:
        _, own, pair, totals = _answered(block, answers, "others")
        context, chance, word, even = estimates(totals, own, pair, size, vocabulary)
        with np.errstate(divide="ignore"):
            steps = [np.where(p > 0, np.round(STEPS * np.log2(np.maximum(p, 1e-300) / even)), -9999) for p in (chance, word)]
        cells, n = np.unique(np.stack([context, *steps]).astype(int), axis=1, return_counts=True)
        return pa.table([*map(pa.array, cells), pa.array(n)], names=["context", "pair", "word", "n"])
    return count


def learn_weights(cells: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Mixture weights by context class, from ``cells``: rows of context class, pair and word chance in steps, tokens.

    Classes with few tokens lean towards the weights of all tokens together.
    """
    context, n = cells[:, 0].astype(int), cells[:, 3]
    chances = np.c_[np.where(cells[:, 1:3] > -9999, 2.0 ** (cells[:, 1:3] / STEPS), 0), np.ones(len(cells))]

    def fit(chances, n, start, lean):
        weights = start
        for _ in range(rounds):
            shares = chances * weights
            shares *= (n / shares.sum(axis=1))[:, None]
            weights = shares.sum(axis=0) + lean * start
            weights = weights / weights.sum()
        return weights

    general = fit(chances, n, np.full(3, 1 / 3), 1.0)
    table = np.array([fit(chances[context == c], n[context == c], general, 10.0) for c in range(65)])
    table[0, 0] = 0     # a word that never occurs before another tells nothing about pairs
    return table / table.sum(axis=1, keepdims=True)


def _score(size: int, vocabulary: int, weights: np.ndarray):
    def score(block: pa.Table, answers: pa.Table) -> pa.Table:
        ends, own, pair, totals = _answered(block, answers, "totals")
        context, chance, word, even = estimates(totals, own, pair, size, vocabulary)
        mixed = np.log10((weights[context] * np.c_[chance, word, np.full(len(word), even)]).sum(axis=1))
        plain = np.log10((totals[own] + ADDED) / (size + ADDED * (vocabulary + 1)))
        starts = np.r_[0, ends[:-1] + 1]
        return pa.table(
            [block["ids"].combine_chunks().flatten(), pa.array(ends - starts + 1),
             pa.array(np.add.reduceat((totals[own] > 0).astype(np.int64), starts)),
             pa.array(np.full(len(ends), size, np.int64)),
             pa.array(np.add.reduceat(plain, starts)), pa.array(np.add.reduceat(mixed, starts))],
            names=["id", "n_tokens", "n_known", "train_tokens", "base_score", "score"])
    return score


def likelihoods(docs: DataFrame, train: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, n_tokens, n_known, train_tokens, base_score, score)`` for every row; repeated rows are scored each time.

    The model learns from the rows where ``train`` holds.  A text's tokens are its words, between
    ASCII white space and with A-Z in lower case, and one end; a null text has only the end.
    ``score`` is the model's log10 probability of the text, ``base_score`` that of single words with a little added to
    every count, ``n_known`` the number of tokens that occur in training texts.
    """
    # A block is one large row, so Python takes few at a time.
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BLOCK_BYTES)
    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(train, F.lit(False)).alias("train"), F.col(text_col).alias("text"))
    tuning = F.col("train") & (F.pmod(F.xxhash64("text"), F.lit(TUNING)) == 0)
    blocks = written(rows.withColumn("tuning", tuning).mapInArrow(
        _blocks(BLOCK_BYTES), f"block bigint, tuning boolean, ids array<{kind}>, trains array<boolean>, texts array<string>"),
        "text-blocks", FILE_BLOCKS)
    bits = max(3, math.ceil(math.log2(max(1, blocks.select("block").count()))))
    totals = written(blocks.mapInArrow(_requests(bits), "owner bigint, block bigint, tuning boolean, keys binary, counts binary")
                     .groupBy("owner").applyInArrow(_totals, TOTALS), "word-totals")
    sizes = ["n_words", "n_other_words", "vocabulary", "other_vocabulary"]
    size, other_size, vocabulary, other_vocabulary = (
        n or 0 for n in totals.groupBy("owner").agg(*[F.max(c).alias(c) for c in sizes]).agg(*map(F.sum, sizes)).first())

    def answered(blocks: DataFrame, answers: DataFrame):
        # Each block meets its answers alone, so a task never holds those of all its blocks.
        return blocks.select("block", "ids", "texts").groupBy("block").cogroup(answers.groupBy("block"))

    cells = (answered(blocks.where("tuning"), totals.where("tuning").select("block", "owner", "others"))
             .applyInArrow(_count_chances(other_size, other_vocabulary), "context bigint, pair bigint, word bigint, n bigint")
             .groupBy("context", "pair", "word").agg(F.sum("n")))
    weights = learn_weights(np.array(cells.collect(), float).reshape(-1, 4))
    return answered(blocks, totals.select("block", "owner", "totals")).applyInArrow(
        _score(size, vocabulary, weights), f"id {kind}, n_tokens bigint, n_known bigint, train_tokens bigint, "
                                           "base_score double, score double").withColumnRenamed("id", id_col)
