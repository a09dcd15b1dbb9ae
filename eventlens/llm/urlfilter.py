"""URL filter lists: host-suffix and path-prefix expressions matched by short hash prefixes.

A rule is a host and a path prefix.  It fits a URL when the URL's host is the
rule's host or one of its subdomains and the URL's path starts with the rule's
path.  Every URL is expanded into the expressions that could be rules; a rule
table of any length is then one equi-join on the first hex digits of the
expressions' SHA-256, confirmed on the full digest.  The longest fitting rule
decides; of two equally long ones, the one with the longer host, and then
``block`` before ``allow``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Hex digits of a digest that the join compares; the rest confirms the match.
PREFIX_DIGITS = 8
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def ascii_lower(col: Column) -> Column:
    """``col`` with only the letters A-Z lower-cased."""
    return F.translate(col, UPPER, UPPER.lower())


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host and path of a URL; both are empty for null or text without ``://``.

    The host reaches from the first ``://`` to the next ``/``, ``?``, ``#`` or the
    end, lower-cased; the path goes on to the next ``?``, ``#`` or the end.
    """
    rest = r"(?s)\A.*?://([^/?#]*)([^?#]*)"
    text = F.coalesce(url, F.lit(""))
    return ascii_lower(F.regexp_extract(text, rest, 1)), F.regexp_extract(text, rest, 2)


def rule_table(rules: DataFrame) -> DataFrame:
    """Rules ``(verdict, host, path)`` with their digest; incomplete and repeated rules are dropped."""
    rule = F.concat("host", "path")
    digest = F.sha2(F.concat_ws("\n", "host", "path"), 256)
    return (rules.where(F.col("verdict").isin("allow", "block") & F.col("host").isNotNull()
                        & F.col("path").isNotNull())
            .select(ascii_lower(F.col("host")).alias("host"), "path", "verdict").distinct()
            .select(digest.alias("rule_digest"), digest.substr(1, PREFIX_DIGITS).alias("prefix"),
                    F.struct(F.length(rule).alias("length"), F.length("host").alias("host_length"),
                             F.col("verdict").alias("verdict"), rule.alias("rule")).alias("found")))


def judge_urls(urls: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url",
               default: str = "allow") -> DataFrame:
    """``(id, host, path, rule, verdict)`` for every row of ``urls``.

    ``rules`` has columns ``verdict`` (``allow`` or ``block``), ``host`` and
    ``path``.  A URL that no rule fits has a null rule and the verdict
    ``default``.  Repeated rows and null ids are kept as they are.  Only the path
    lengths that some rule has are expanded, so a URL gives at most (labels of
    its host) x (those lengths) expressions, and they are folded back to one row
    per URL before the only shuffle.
    """
    table = rule_table(rules)
    lengths = F.broadcast(rules.where(F.col("path").isNotNull()).agg(
        F.coalesce(F.collect_set(F.length("path")), F.array().cast("array<int>")).alias("lengths")))
    host, path = url_parts(F.col(url_col))
    rows = urls.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias(id_col),
                       host.alias("host"), path.alias("path")).join(lengths)
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)),
                           lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    prefixes = F.transform(F.filter("lengths", lambda n: n <= F.length("path")),
                           lambda n: F.substring(F.col("path"), F.lit(1), n))
    expressions = F.flatten(F.transform(suffixes, lambda h: F.transform(
        prefixes, lambda p: F.sha2(F.concat_ws("\n", h, p), 256))))
    spread = rows.select("row", id_col, "host", "path", F.explode_outer(expressions).alias("digest"))
    hits = spread.withColumn("prefix", F.col("digest").substr(1, PREFIX_DIGITS)).join(table, "prefix", "left")
    found = F.when(F.col("digest") == F.col("rule_digest"), F.col("found"))
    best = hits.groupBy("row", id_col, "host", "path").agg(F.max(found).alias("best"))
    return best.select(id_col, "host", "path", F.col("best.rule").alias("rule"),
                       F.coalesce("best.verdict", F.lit(default)).alias("verdict"))
