"""Streaming order reports: running event counts and the per-order lifecycle table.

Both read a folder of arriving ``(line_id, line)`` Parquet files, decode them
exactly as the batch decoder does and keep their aggregates in checkpointed
state with no watermark, so an event is merged into its order however late it
arrives.  Rejected lines stream to their own folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventlens.operators.orders import order_facts
from eventlens.sources.orderlog import decode_order_log
from eventlens.streaming.upsert import batch_writer, read_latest

LINES_SCHEMA = "line_id bigint, line string"
FACTS_SCHEMA = ("orderId string, customerId string, created timestamp, validated timestamp, "
                "approved timestamp, shipped timestamp, completed timestamp, event_count bigint, "
                "distinct_events bigint, item_count int, order_value double, last_stage string")


def _lines(spark: SparkSession, source_dir: str, files_per_batch: int | None) -> DataFrame:
    return (spark.readStream.schema(LINES_SCHEMA)
            .options(**({"maxFilesPerTrigger": files_per_batch} if files_per_batch else {})).parquet(source_dir))


def _start(df: DataFrame, out_dir: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    w = (df.writeStream.outputMode("update").foreachBatch(batch_writer(out_dir))
         .option("checkpointLocation", checkpoint))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


def _rejects(parsed, rejects_dir: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    w = (parsed.rejects.writeStream.format("parquet").option("path", rejects_dir)
         .option("checkpointLocation", checkpoint))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


def order_event_counts_stream(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                              rejects_dir: str | None = None, files_per_batch: int | None = None,
                              available_now: bool = True) -> list[StreamingQuery]:
    """Start the running event-count queries; counts upsert into ``out_dir`` by eventName."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    parsed = decode_order_log(_lines(spark, source_dir, files_per_batch))
    counts = parsed.rows.groupBy("eventName").agg(F.count(F.lit(1)).alias("count"))
    queries = [_start(counts, out_dir, f"{checkpoint_dir}/counts", available_now)]
    if rejects_dir:
        queries.append(_rejects(parsed, rejects_dir, f"{checkpoint_dir}/rejects", available_now))
    return queries


def read_event_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_latest(spark, out_dir, ["eventName"], "eventName string, count bigint")


def order_facts_stream(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                       rejects_dir: str | None = None, files_per_batch: int | None = None,
                       available_now: bool = True) -> list[StreamingQuery]:
    """Start the per-order lifecycle queries; changed orders upsert into ``out_dir`` by orderId."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    parsed = decode_order_log(_lines(spark, source_dir, files_per_batch))
    facts = order_facts(parsed.rows, streaming=True)
    queries = [_start(facts, out_dir, f"{checkpoint_dir}/facts", available_now)]
    if rejects_dir:
        queries.append(_rejects(parsed, rejects_dir, f"{checkpoint_dir}/rejects", available_now))
    return queries


def read_order_facts(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_latest(spark, out_dir, ["orderId"], FACTS_SCHEMA)


def run_until_idle(queries: list[StreamingQuery]) -> None:
    """Wait for available-now queries to drain their input, raising any failure."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
