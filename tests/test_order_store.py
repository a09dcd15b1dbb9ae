"""Order reports that grow with deliveries of log files, against one pass over all files."""

import pytest

from eventlens.operators import order_store
from eventlens.plans.orders import order_reports, update_order_reports
from eventlens.sources.commits import CommitLog
from eventlens.sources.orderlog import decode_order_log
from eventlens.testing import spark_rows
from tests.conftest import plan_text


def test_deliveries_add_up_and_failed_runs_leave_nothing(spark, data_root, tmp_path):
    lines = spark.read.parquet(f"{data_root}/sf0.001/order_log_lines.parquet")
    logs, store = f"{tmp_path}/logs", f"{tmp_path}/store"
    deliver = lambda part, parts: lines.where(f"line_id % {parts} = {part}").select("line").write.mode("append").text(logs)
    deliver(0, 3)
    assert spark_rows(update_order_reports(spark, logs, store)) == spark_rows(order_reports(spark, logs))
    deliver(1, 3)
    deliver(1, 3)       # the same lines in other files count again

    def stopped(new):
        raise KeyboardInterrupt

    with pytest.raises(KeyboardInterrupt):
        order_store.add_new_files(spark, logs, store, stopped)
    late = lambda new: [decode_order_log(new), (_ for _ in ()).throw(OSError())][0]
    with pytest.raises(OSError):
        order_store.add_new_files(spark, logs, store, late)
    assert len(CommitLog(spark, store).records()) == 1
    assert spark_rows(update_order_reports(spark, logs, store)) == spark_rows(order_reports(spark, logs))
    deliver(2, 3)
    seen = []
    assert order_store.add_new_files(spark, logs, store, lambda new: seen.append(new.count()) or decode_order_log(new)) > 0
    assert seen == [lines.where("line_id % 3 = 2").count()]
    want = spark_rows(order_reports(spark, logs))
    assert len(want) > 20 and spark_rows(order_store.stored_reports(spark, store)) == want
    assert order_store.add_new_files(spark, logs, store, stopped) == 0      # nothing new, nothing decoded
    assert len(CommitLog(spark, store).records()) == 3
    assert not [t for t in spark.catalog.listTables() if not t.isTemporary]
    rejects = [spark.read.parquet(f"{store}/{r['run']}/rejects").count() for r in CommitLog(spark, store).records()]
    assert sum(rejects) > 0


def test_stored_orders_are_merged_and_read_without_a_shuffle(spark, tmp_path):
    rows = [("a", None, None, None, None, 2), ("b", None, None, None, None, 1)]
    schema = order_store.TABLES["orders"][1]
    table = order_store._bucketed(spark, "orders", f"{tmp_path}/orders", 8)
    spark.createDataFrame(rows, schema).write.insertInto(table)
    new = spark.createDataFrame([("b", None, None, None, None, 4), ("c", None, None, None, None, 1)], schema)
    both = order_store.merged(spark.table(table), new.hint("merge"), "orderId")
    assert {r["orderId"]: r["event_count"] for r in both.collect()} == {"a": 2, "b": 5, "c": 1}
    assert plan_text(both, "simple").split("== Initial Plan ==")[0].count("Exchange hashpartitioning") == 1
    spark.sql(f"drop table {table}")


def test_a_commit_number_is_taken_once(spark, tmp_path):
    log = CommitLog(spark, str(tmp_path))
    log.add({"a": "é"}, 1)
    with pytest.raises(RuntimeError):
        log.add({"a": 2}, 1)
    assert log.records() == [{"a": "é"}]
