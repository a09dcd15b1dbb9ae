"""An upsert table on plain Parquet: one folder of changed rows per micro-batch.

Each batch writes the rows whose keys changed to ``<table>/batch=<id>``,
overwriting that folder, so replaying a batch after a failure rewrites the
same rows.  Reading takes, per key, the row from the latest batch; ``compact``
rewrites that view as a single snapshot.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_COL = "batch"


def batch_writer(table_dir: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that stores each batch's changed rows."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table_dir}/{BATCH_COL}={batch_id}")
    return write


def read_latest(spark: SparkSession, table_dir: str, keys: Sequence[str],
                schema: str | None = None) -> DataFrame:
    """The current table: for every key, its row from the latest batch."""
    reader = spark.read
    if schema:
        reader = reader.schema(f"{schema}, {BATCH_COL} bigint")
    raw = reader.parquet(table_dir)
    cols = [c for c in raw.columns if c != BATCH_COL]
    values = [c for c in cols if c not in keys]
    latest = raw.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH_COL)).alias("_v"))
    return latest.select(*keys, *[F.col("_v")[c].alias(c) for c in values]).select(*cols)


def compact(spark: SparkSession, table_dir: str, keys: Sequence[str], target_dir: str) -> None:
    """Write the current table as one snapshot to ``target_dir``."""
    read_latest(spark, table_dir, keys).write.mode("overwrite").parquet(target_dir)
