"""Word statistics over free text, one text per line."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.functions import strip_punctuation, tokenize
from eventlens.operators.relational import top_k


def words(texts: DataFrame, col: str = "text") -> DataFrame:
    """One row per token, punctuation ``- + . ^ : ,`` deleted; case and Unicode form kept."""
    cleaned = F.transform(tokenize(F.col(col)), strip_punctuation)
    return texts.select(F.explode(cleaned).alias("word"))


def word_count(texts: DataFrame, col: str = "text") -> DataFrame:
    """Occurrences per distinct word (hash aggregate with map-side combine)."""
    return words(texts, col).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def top_words(texts: DataFrame, k: int = 3, col: str = "text") -> DataFrame:
    """The ``k`` most frequent words, ties by word in code-point order."""
    ranked = top_k(word_count(texts, col), [F.col("count").desc(), F.col("word").asc()], k)
    return ranked.select(F.col("rank").cast("int"), "word", "count")
