"""Order events exported as JSON lines, one folder a day, for readers outside."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens import schemas as S
from eventlens.sources.commits import CommitLog
from eventlens.sources.sinks import event_json

NO_DAY = "__HIVE_DEFAULT_PARTITION__"    # the folder name that Spark gives to rows without a day


def export_days(events: DataFrame, export_dir: str, days: Iterable[date | None] | None = None) -> None:
    """Write the lines of ``events (feed, line_id, ...)`` for ``days``; None stands for events without a date.

    A day's lines replace those that earlier runs wrote for it, also where no events are left; other days stay.
    Without ``days`` all days of the events are exported.  Readers see a day's former lines until the run has finished.
    """
    own = F.coalesce(*[F.when(F.col("eventName") == name, F.col(field)) for name, _, field in S.STAGES])
    rows = events.withColumn("day", F.to_date(own))
    if days is None:
        days = [r["day"] for r in rows.select("day").distinct().collect()]
    days = set(days)
    wanted = F.col("day").isin([d for d in days if d]) if days - {None} else F.lit(False)
    rows = rows.where(wanted | F.col("day").isNull() if None in days else wanted)
    log = CommitLog(events.sparkSession, export_dir)
    done = log.records()
    with log.run() as (name, folder):
        lines = rows.select("day", event_json("feed", "line_id").alias("json"))
        lines.hint("rebalance", "day").write.partitionBy("day").text(folder)
        log.add({"run": name, "days": sorted(d.isoformat() if d else NO_DAY for d in days)}, len(done) + 1)


def read_export(spark: SparkSession, export_dir: str) -> DataFrame:
    """``(day, feed, line_id, json)``: every line of the latest finished export of each day."""
    log = CommitLog(spark, export_dir)
    latest = {day: record["run"] for record in log.records() for day in record["days"]}
    folders = [f"{run}/day={day}" for day, run in latest.items() if log.exists(f"{run}/day={day}")]
    if not folders:
        return spark.createDataFrame([], "day date, feed string, line_id bigint, json string")
    lines = spark.read.text([f"{log.folder}/{folder}" for folder in folders])
    key = F.from_json("value", "feed string, line_id bigint")
    return lines.select(F.regexp_extract("_metadata.file_path", r"/day=([^/]+)/[^/]+\z", 1).try_cast("date").alias("day"),
                        key["feed"].alias("feed"), key["line_id"].alias("line_id"), F.col("value").alias("json"))
