"""Command-line runner: ``python -m eventlens.jobs NAME --input DIR --output DIR``.

Runs one batch job over the tables in ``--input`` (``<table>.parquet`` each)
and writes its result as Parquet to ``<output>/<NAME>``.  Parsing jobs write their
rows to ``<output>/<NAME>/rows`` and the lines they set aside to
``<output>/<NAME>/rejects``.  Streaming jobs (``stream_*``) read landing
folders (``--source``, ``--purchases``), keep state in ``--checkpoint`` and run
until the folders are drained, or keep running with ``--continuous``.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from eventlens.plans import classifier, clickstream, generators, logs, orders, people, rosters, stores
from eventlens.session import use_utc

_MODULES = [orders, clickstream, logs, rosters, people, stores, classifier, generators]
_HELPERS = {"log_events", "json_events", "visits", "purchases", "people", "people_json", "addresses",
            "ratings", "points", "split_points", "teenagers"}

# Jobs that store their rows together with the lines they set aside.
WRITES_OUTPUTS = {"decode_order_log", "decode_order_json", "parse_visit_lines", "parse_purchase_lines",
                  "parse_app_log", "count_adults", "order_lifecycle_facts", "item_sales", "order_reports"}


def batch_jobs() -> dict:
    """Every batch job by name: public functions of the plan modules taking (spark, base_dir)."""
    found = {}
    for mod in _MODULES:
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ == mod.__name__ and not name.startswith("_") and name not in _HELPERS \
                    and not name.endswith("_rejects"):
                found[name] = fn
    return found


def run(spark: SparkSession, name: str, input_dir: str, output_dir: str) -> None:
    """Run one job; parsing jobs write rows and rejects under ``<output>/<name>``."""
    use_utc(spark)
    job = batch_jobs()[name]
    if name in WRITES_OUTPUTS:
        result = job(spark, input_dir, out_dir=f"{output_dir}/{name}")
        if name in ("count_adults", "order_reports"):
            result.write.mode("overwrite").parquet(f"{output_dir}/{name}/result")
        return
    job(spark, input_dir).write.mode("overwrite").parquet(f"{output_dir}/{name}")


STREAMS = ["stream_order_event_counts", "stream_order_facts", "stream_visits_before_purchase"]


def run_stream(spark: SparkSession, name: str, source: str, output: str, checkpoint: str,
               purchases: str | None = None, available_now: bool = True,
               files_per_batch: int | None = None) -> None:
    """Start a streaming job over landing folders; drain them or keep running."""
    from eventlens.streaming import clickstream as sc
    from eventlens.streaming import orders as so
    rejects = f"{output}/rejects"
    if name == "stream_order_event_counts":
        queries = so.order_event_counts_stream(spark, source, f"{output}/counts", checkpoint, rejects,
                                               available_now=available_now, files_per_batch=files_per_batch)
    elif name == "stream_order_facts":
        queries = so.order_facts_stream(spark, source, f"{output}/orders", checkpoint, rejects,
                                        available_now=available_now, files_per_batch=files_per_batch)
    else:
        if not purchases:
            raise SystemExit("--purchases is required for stream_visits_before_purchase")
        queries = sc.visits_before_purchase_stream(spark, source, purchases, f"{output}/pairs", checkpoint,
                                                   rejects, available_now=available_now, files_per_batch=files_per_batch)
    so.run_until_idle(queries)


def main(argv=None) -> None:
    ap = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    ap.add_argument("name", choices=sorted(batch_jobs()) + STREAMS)
    ap.add_argument("--input", help="folder holding <table>.parquet inputs (batch jobs)")
    ap.add_argument("--output", required=True, help="folder for result tables")
    ap.add_argument("--source", help="landing folder of (line_id, line) Parquet files (streams)")
    ap.add_argument("--purchases", help="landing folder of purchase lines (visit stream)")
    ap.add_argument("--checkpoint", help="checkpoint folder (streams)")
    ap.add_argument("--continuous", action="store_true", help="keep a stream running")
    ap.add_argument("--files-per-batch", type=int, help="most new files that one micro-batch reads (streams)")
    args = ap.parse_args(argv)
    spark = SparkSession.builder.appName(f"eventlens-{args.name}").getOrCreate()
    if args.name in STREAMS:
        if not (args.source and args.checkpoint):
            raise SystemExit("streams need --source and --checkpoint")
        run_stream(spark, args.name, args.source, args.output, args.checkpoint, args.purchases,
                   available_now=not args.continuous, files_per_batch=args.files_per_batch)
    else:
        if not args.input:
            raise SystemExit("batch jobs need --input")
        run(spark, args.name, args.input, args.output)


if __name__ == "__main__":
    main()
