"""Nested data: struct flattening, array explosion and nested field selection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def flat_columns(schema: T.StructType, sep: str = "_", prefix: str = "",
                 path: list[str] | None = None) -> list[Column]:
    """Columns lifting every struct leaf to the top level, named by field path.

    Arrays and maps are kept whole.  Names with backticks are escaped.
    """
    out: list[Column] = []
    path = path or []
    for f in schema.fields:
        here = path + [f.name]
        if isinstance(f.dataType, T.StructType):
            out += flat_columns(f.dataType, sep, prefix, here)
        else:
            ref = F.col(".".join(_quote(p) for p in here))
            out.append(ref.alias(prefix + sep.join(here)))
    return out


def flatten_schema(df: DataFrame, sep: str = "_") -> DataFrame:
    """One ``select`` that lifts all struct leaves to columns named ``a<sep>b<sep>c``."""
    return df.select(*flat_columns(df.schema, sep))


def explode_array(df: DataFrame, col: str, keep: list[str], alias: str = "col",
                  with_pos: bool = True) -> DataFrame:
    """One row per array element (null or empty arrays give none), with its 0-based pos."""
    gen = F.posexplode(col).alias("pos", alias) if with_pos else F.explode(col).alias(alias)
    return df.select(*keep, gen)


def select_nested(df: DataFrame, **paths: str) -> DataFrame:
    """Select struct fields or one field across an array of structs (giving an array)."""
    return df.select(*[F.col(p).alias(n) for n, p in paths.items()])
