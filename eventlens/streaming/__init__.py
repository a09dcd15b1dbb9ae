"""Structured Streaming jobs that keep reports current while input lines keep arriving.

Inputs are folders where new Parquet files of ``(line_id, line)`` land.  State
lives in the query checkpoint; outputs are written per micro-batch with
``foreachBatch`` into an upsert table (see ``upsert``), idempotently by batch
id, so a stop and restart neither loses nor double-counts lines.
"""
