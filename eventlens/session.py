"""Session helpers shared by the jobs: time zone, table paths, shared work folders."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def use_utc(spark: SparkSession) -> None:
    """Pin the session zone to UTC.

    Log and feed times are UTC instants; day boundaries, text rendering and the
    parsing of zone-less times all follow the session zone, so every job sets it.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def table_path(base_dir: str, name: str) -> str:
    """Path of one Parquet table in an input folder."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one Parquet input table by name."""
    return spark.read.parquet(table_path(base_dir, name))


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Jobs cut lineage and keep streaming state and outputs there, so they survive
    the loss of executors.  Only a local session without a configured folder gets
    a private one; a cluster session without it is a configuration error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="eventlens-ckpt-"))
        return sc.getCheckpointDir()
    raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never-reused folder under the shared folder for one run's outputs."""
    return f"{shared_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


# Columns of the raw-text input tables; declaring them skips schema inference.
LINE_TABLES = {
    "order_log_lines": "line_id bigint, line string",
    "order_json_lines": "line_id bigint, json string",
    "app_log_lines": "line_id bigint, line string",
    "service_log_lines": "line_id bigint, line string",
    "visit_lines": "line_id bigint, line string",
    "purchase_lines": "line_id bigint, line string",
    "paragraphs": "para_id bigint, text string",
    "people_lines": "line_id bigint, line string",
    "people_json": "line_id bigint, json string",
    "labelled_points": "point_id bigint, line string",
}


def read_lines(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read a raw-text table (one line per row) for parsing."""
    schema = LINE_TABLES.get(name)
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(table_path(base_dir, name))


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and continue from there.

    For an intermediate read by several branches of one plan: it is computed
    once, later stages read the stored copy, and a lost executor costs a re-read
    rather than a recomputation from the raw input.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(parsed, out_dir: str | None):
    """The rows of a parse, written together with their rejects.

    Rows go to ``<out_dir>/rows`` and rejected lines to ``<out_dir>/rejects``
    (one parse for both); the stored rows are returned.  Without ``out_dir`` both
    go to a new folder under the shared folder.
    """
    out_dir = out_dir or new_run_dir(parsed.rows.sparkSession, "parsed")
    parsed.write(f"{out_dir}/rows", f"{out_dir}/rejects")
    return parsed.rows.sparkSession.read.parquet(f"{out_dir}/rows")
