"""Word and shingle hashes of whole batches of texts, as numpy arrays.

Words are runs of ASCII letters, digits and non-ASCII characters; A-Z count as a-z.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
# Bytes of text hashed at a time; temporary arrays take about 60 times as much.
SLICE_BYTES = 2 * 1024 * 1024
ODD = np.uint64(0x9E3779B97F4A7C15)
SHIFT = np.uint64(32)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all bits depend on all others."""
    x = (x ^ (x >> SHIFT)) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> SHIFT)) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> SHIFT)


def _byte_values() -> np.ndarray:
    folded = np.frombuffer(bytes(range(256)).lower(), np.uint8)
    word = np.array([b > 127 or chr(b).isalnum() for b in range(256)])
    return np.where(word, mix(folded.astype(np.uint64) + np.uint64(1)), np.uint64(0))


BYTE_VALUES = _byte_values()


def powers(n: int) -> np.ndarray:
    return np.cumprod(np.r_[np.uint64(1), np.full(max(0, n - 1), ODD)])


def hash_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in UTF-8 bytes, and where each text's words begin; ``offsets`` bound the texts."""
    values = BYTE_VALUES[data]
    inside = values != 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    begins[edges] = inside[edges]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.empty(0, np.uint64), np.zeros(len(offsets), int)
    place = np.arange(len(data)) - starts[np.maximum(np.cumsum(begins) - 1, 0)]
    place[~inside] = 0
    values *= powers(int(place.max()) + 1)[place]
    return mix(np.add.reduceat(values, starts)), np.searchsorted(starts, offsets)


def word_hashes(texts: pa.Array) -> Iterator[np.ndarray]:
    """The word hashes of each text of an Arrow string column; none for null."""
    column = texts.cast(pa.large_string()).fill_null("")
    _, where, held = column.buffers()
    ends = np.frombuffer(where, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(held, np.uint8) if held is not None else np.empty(0, np.uint8)
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(ends, ends[at] + SLICE_BYTES, "right")) - 1)
        hashes, bounds = hash_words(data[ends[at]:ends[to]], ends[at:to + 1] - ends[at])
        for i in range(to - at):
            yield hashes[bounds[i]:bounds[i + 1]]
        at = to


def shingles(words: np.ndarray, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Hashes of every ``size`` consecutive words; none for a shorter text."""
    n = len(words) - size + 1
    if n < 1:
        return np.empty(0, np.uint64)
    out = words[:n].copy()
    for i in range(1, size):
        out *= ODD
        out += words[i:n + i]
    return mix(out)
