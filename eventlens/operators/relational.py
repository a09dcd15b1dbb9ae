"""Relational building blocks: projections, filters, joins, keyed aggregates, sorts, top-k."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.session import cut_lineage

# Rows of one key that a single join task takes before the key is split.
ROWS_PER_SALT = 200_000
# Pairs of rows of one key that a single join task makes before the key is split.
PAIRS_PER_SALT = 4_000_000


def conform(df: DataFrame, schema) -> DataFrame:
    """Bind a table to a record type by field name (columns reordered and cast).

    ``DataFrame.to`` fills a missing nullable field with null, so names are
    checked first: a field absent from the table is an error here.
    """
    from pyspark.sql.types import _parse_datatype_string
    st = _parse_datatype_string(schema) if isinstance(schema, str) else schema
    missing = [f.name for f in st.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"columns missing for {missing}")
    return df.to(st)


def rename_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Rename every column by position."""
    return df.toDF(*names)


def filter_between(df: DataFrame, col: str, lo, hi) -> DataFrame:
    """Inclusive range filter; pushed to the scan when ``col`` is a stored column."""
    return df.where(F.col(col).between(lo, hi))


def count_where(df: DataFrame, cond: Column, name: str = "count") -> DataFrame:
    """One row: the number of rows matching ``cond``."""
    return df.where(cond).agg(F.count(F.lit(1)).alias(name))


def group_avg(df: DataFrame, keys: Sequence[str], col: str, name: str) -> DataFrame:
    """Mean per key; an all-null group gives null."""
    return df.groupBy(*keys).agg(F.avg(col).alias(name))


def group_sum_count(df: DataFrame, keys: Sequence[str], col: str,
                    sum_name: str = "sum", count_name: str = "count") -> DataFrame:
    """``(sum, count)`` per key over non-null values; never divides."""
    v = F.col(col)
    return (df.where(v.isNotNull())
            .groupBy(*keys)
            .agg(F.sum(v).alias(sum_name), F.count(v).alias(count_name)))


def combine_sum_count(df: DataFrame, keys: Sequence[str], col: str,
                      sum_name: str = "sum", count_name: str = "count") -> DataFrame:
    """``(sum, count)`` per key built from partial results that merge.

    Each input partition first folds its own rows into one partial ``(sum, count)``
    per key (create and add); the partials are then shuffled by key and merged by
    adding them.  Only partials cross the network, and the merge is associative
    and commutative, so any partitioning or row order gives the same totals.
    """
    v = F.col(col)
    partials = (df.where(v.isNotNull())
                .groupBy(*keys, F.spark_partition_id().alias("_part"))
                .agg(F.sum(v).alias("_sum"), F.count(v).alias("_count")))
    return (partials.groupBy(*keys)
            .agg(F.sum("_sum").alias(sum_name), F.sum("_count").cast("long").alias(count_name)))


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order``, numbered 1..k in ``rank_col``.

    ``orderBy().limit()`` plans as a per-partition top-k merged on one node
    (TakeOrderedAndProject), so no global sort happens; the rank is then taken
    over at most ``k`` rows.  ``order`` must end in a unique key for ties.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def salted_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner",
                cond: Column | None = None, rows_per_salt: int = ROWS_PER_SALT,
                pairs_per_salt: int = PAIRS_PER_SALT) -> DataFrame:
    """Equi-join on ``keys`` that spreads the rows of hot keys on either side over several tasks.

    A key with more than ``rows_per_salt`` rows on a side has that side's rows
    dealt into parts by their position, so equal rows spread too.  A key whose rows make
    more than ``pairs_per_salt`` pairs has its larger side dealt into more parts.  Every part of
    one side meets every part of the other in a task of its own.  How the short
    list of hot keys is joined in is left to Spark, by its size.
    ``how`` is ``inner`` or ``left``; ``cond`` is an extra condition over both
    sides' columns, for inner joins.  The sides are named ``_l`` and ``_r``; they
    should be stored tables, whose rows keep their positions when a task is repeated.
    """
    if how not in ("inner", "left") or (how == "left" and cond is not None):
        raise ValueError("salted_join does inner joins, and left joins without a further condition")
    on = [F.col(f"_l.{k}") == F.col(f"_r.{k}") for k in keys]
    extra = [cond] if cond is not None else []
    # Null keys match nothing.  Only the kept side of a left join needs their rows; elsewhere they would count as hot.
    named = _and([F.col(k).isNotNull() for k in keys])
    left, right = left if how == "left" else left.where(named), right.where(named)

    def counts(side: DataFrame, name: str) -> DataFrame:
        n = lambda own: F.count(F.lit(1)) if own == name else F.lit(0).cast("long")
        return side.groupBy(*keys).agg(n("_left").alias("_left"), n("_right").alias("_right"))

    both = counts(left, "_left").unionByName(counts(right, "_right")).groupBy(*keys).agg(
        F.sum("_left").alias("_left"), F.sum("_right").alias("_right"))
    by_rows = lambda side: F.greatest(F.ceil(F.col(side) / rows_per_salt), F.lit(1))
    # As doubles, since the pairs of two very hot sides exceed a long.
    more = F.ceil(F.col("_left").cast("double") * F.col("_right") / pairs_per_salt / by_rows("_left") / by_rows("_right"))
    more = F.greatest(more, F.lit(1))
    left_larger = F.col("_left") >= F.col("_right")
    hot = both.select(*keys, (by_rows("_left") * F.when(left_larger, more).otherwise(1)).cast("int").alias("_left_parts"),
                      (by_rows("_right") * F.when(left_larger, 1).otherwise(more)).cast("int").alias("_right_parts")
                      ).where("_left_parts > 1 or _right_parts > 1")
    hot = cut_lineage(hot)
    if hot.isEmpty():
        return left.alias("_l").join(right.alias("_r"), _and(on + extra), how)

    def dealt(side: DataFrame, own: str, other: str) -> DataFrame:
        # A left join keeps the left side's rows with null keys, so they are spread as well.
        same = _and([F.col(f"_s.{k}").eqNullSafe(F.col(f"_h.{k}")) for k in keys])
        count = lambda name: F.coalesce(F.col(f"_h.{name}_parts"), F.lit(1))
        return (side.withColumn("_row", F.monotonically_increasing_id()).alias("_s").join(hot.alias("_h"), same, "left")
                .select("_s.*", F.pmod("_s._row", count(own)).cast("int").alias(f"{own}_part"),
                        count(other).alias("_copies"))
                .withColumn(f"{other}_part", F.explode(F.sequence(F.lit(0), F.col("_copies") - 1))))

    on += [F.col(f"_l.{part}") == F.col(f"_r.{part}") for part in ("_left_part", "_right_part")]
    joined = (dealt(left, "_left", "_right").alias("_l")
              .join(dealt(right, "_right", "_left").alias("_r"), _and(on + extra), how))
    if how == "left":
        # A copied row has matches for certain; where its copy met an empty part, that is no lack of a match.
        joined = joined.where((F.col("_l._copies") == 1) | F.col("_r._copies").isNotNull())
    return joined


def _and(conds: Sequence[Column]) -> Column:
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return out
