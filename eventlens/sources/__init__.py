"""Scans and parsers that turn raw lines into typed tables, and the sinks that write them back."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REASON = "reject_reason"
SKIP = "_skip"


@dataclass
class Parsed:
    """A parse result: the typed rows and the input lines set aside, with a reason."""

    rows: DataFrame
    rejects: DataFrame
    tagged: DataFrame | None = None
    row_cols: list | None = None
    raw_cols: list | None = None

    def strict(self, sample: int = 5) -> DataFrame:
        """The rows, or an error naming some rejected lines when any line was set aside.

        For callers that treat unreadable input as a failure rather than data
        to review; it runs one pass over the rejects first.
        """
        bad = self.rejects.limit(sample).collect()
        if bad:
            shown = "; ".join(f"{r[0]}: {r[-1]}" for r in bad)
            raise ValueError(f"input has lines that cannot be read, e.g. {shown}")
        return self.rows

    def write(self, rows_path: str, rejects_path: str, mode: str = "overwrite") -> None:
        """Write rows and rejects as Parquet tables, parsing the input once.

        The tagged parse is stored once on shared storage, from where both are taken.
        """
        from eventlens.session import new_run_dir
        if self.tagged is None:
            self.rows.write.mode(mode).parquet(rows_path)
            self.rejects.write.mode(mode).parquet(rejects_path)
            return
        spark = self.tagged.sparkSession
        path = new_run_dir(spark, "tagged-parse")
        self.tagged.write.parquet(path)
        again = split_tagged(spark.read.schema(self.tagged.schema).parquet(path), self.row_cols, self.raw_cols)
        again.rows.write.mode(mode).parquet(rows_path)
        again.rejects.write.mode(mode).parquet(rejects_path)


def _emit_if(cond: Column, cols: list) -> Column:
    cols = [F.col(c) if isinstance(c, str) else c for c in cols]
    return F.inline(F.when(cond, F.array(F.struct(*cols))))


def split_tagged(tagged: DataFrame, row_cols: list, raw_cols: list) -> Parsed:
    """Split a table tagged with a nullable ``reject_reason`` into rows and rejects.

    Rows whose optional ``_skip`` column is true go to neither side.  The split
    emits each side through a generator instead of a filter: a filter on the
    reason would be pushed below the projection that computes it, and Spark
    would then evaluate the parse expressions (regexes, JSON) twice per line.
    """
    reason = F.col(REASON)
    keep = ~F.col(SKIP) if SKIP in tagged.columns else F.lit(True)
    return Parsed(rows=tagged.select(_emit_if(keep & reason.isNull(), row_cols)),
                  rejects=tagged.select(_emit_if(keep & reason.isNotNull(), [*raw_cols, REASON])),
                  tagged=tagged, row_cols=list(row_cols), raw_cols=list(raw_cols))
