"""Property checks of the column functions against plain-Python statements of their rules."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from eventlens.functions import split_fields, strip_punctuation, tokenize, whole_days


def java_split(text: str, sep: str) -> list[str]:
    """Split at every separator, dropping trailing empty fields; '' gives ['']."""
    if text == "":
        return [""]
    parts = text.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


TEXT = st.text(alphabet=st.sampled_from(list("ab ,-+.^:!é")), max_size=14)


@settings(max_examples=6, deadline=None)
@given(st.lists(TEXT, min_size=60, max_size=60))
def test_tokens_and_fields_follow_the_split_rule(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r["i"]: (r["tok"], r["words"], r["fields"]) for r in df.select(
        "i", tokenize(F.col("t")).alias("tok"),
        F.transform(tokenize(F.col("t")), strip_punctuation).alias("words"),
        split_fields(F.col("t"), ",").alias("fields")).collect()}
    for i, t in enumerate(texts):
        tokens = java_split(t, " ")
        words = [w.translate(str.maketrans("", "", "-+.^:,")) for w in tokens]
        assert got[i] == (tokens, words, java_split(t, ",")), repr(t)


@settings(max_examples=6, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**11, 10**11), st.integers(-10**11, 10**11)), min_size=80, max_size=80))
def test_whole_days_truncate_toward_zero(spark, pairs):
    base = dt.datetime(2024, 1, 1)
    rows = [(i, base + dt.timedelta(milliseconds=a), base + dt.timedelta(milliseconds=b))
            for i, (a, b) in enumerate(pairs)]
    df = spark.createDataFrame(rows, "i int, s timestamp, e timestamp")
    got = {r["i"]: r["d"] for r in df.select("i", whole_days("s", "e").alias("d")).collect()}
    for i, (a, b) in enumerate(pairs):
        ms = b - a
        assert got[i] == (abs(ms) // 86_400_000) * (1 if ms >= 0 else -1)
