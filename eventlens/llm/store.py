"""Intermediate tables on shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame

from eventlens.session import new_run_dir


def written(df: DataFrame, name: str, file_rows: int = 0) -> DataFrame:
    """``df`` as a Parquet table in a new folder of the cluster's shared checkpoint folder.

    The table survives lost executors, is computed once however often it is
    read, and has a known size, so Spark broadcasts it only where it is small.
    Readers decode thousands of rows of a file at once; ``file_rows`` limits a file
    to so many rows, for tables whose rows are megabytes each.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.option("maxRecordsPerFile", file_rows).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
