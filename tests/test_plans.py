"""Physical plans stay JVM-side, avoid all-pairs joins, prune columns and rank without a global sort."""

import re

import pytest

from eventlens.plans import orders, people, rosters, stores
from eventlens.plans.oracles import ORACLE_SQL
from tests.conftest import plan_text
from tests.test_oracles import plan

EXTRA = [orders.decode_order_log, orders.decode_order_json, orders.union_order_feeds,
         orders.longest_orders_warsaw, orders.approx_distinct_customers_daily,
         orders.approx_fulfilment_percentiles, people.teenager_value_maps,
         rosters.roster_selected_fields, rosters.roster_flat_schema]
PYTHON_NODE = re.compile(r"\b\w*(Python|InPandas)\w*\b")


def jobs():
    fns = [plan(n) for n in sorted(ORACLE_SQL) if n != "mean_salary_sql_function"] + EXTRA
    return [pytest.param(f, id=f.__name__) for f in dict.fromkeys(fns)]


@pytest.mark.parametrize("job", jobs())
def test_no_python_and_no_all_pairs(spark, data_root, job):
    text = plan_text(job(spark, f"{data_root}/sf0.001"))
    assert not PYTHON_NODE.search(text)
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_mean_salary_by_name_runs_no_python(spark, data_root):
    text = plan_text(people.mean_salary_sql_function(spark, f"{data_root}/sf0.001"))
    assert "partial_avg" in text and "Python" not in text


@pytest.mark.parametrize("job", [orders.longest_orders_text, orders.slowest_shipments_json,
                                 orders.top_customers_text])
def test_top_k_without_global_sort(spark, data_root, job):
    text = plan_text(job(spark, f"{data_root}/sf0.001"))
    assert "TakeOrderedAndProject" in text
    assert "RangePartitioning" not in text


def test_scans_read_only_needed_columns(spark, data_root):
    base = f"{data_root}/sf0.001"
    text = plan_text(rosters.roster_selected_fields(spark, base))
    assert "ReadSchema: struct<roster_id:bigint,department:struct<name:string>,employees:array<struct<email:string>>>" in text
    text = plan_text(stores.store_rating_sum_count(spark, base))
    assert "ReadSchema: struct<store:struct<name:string>,rating:double>" in text
    text = plan_text(rosters.department_salary_stats(spark, base))
    assert "PushedFilters: [IsNotNull(department.id)]" in text
    text = plan_text(orders.longest_orders_text(spark, base))
    assert "ReadSchema: struct<line:string>" in text


def test_event_counts_build_neither_items_nor_dates(spark, data_root):
    text = plan_text(orders.order_event_counts_text(spark, f"{data_root}/sf0.001"))
    assert "gettimestamp" not in text.lower()
    emitted = re.findall(r"inline\(.*", text)
    assert emitted and not any("customerId" in e or "createdDate" in e for e in emitted)
