"""Nested flattening and explosion; store joins and partition-independent combining."""

import pytest
from pyspark.sql import functions as F

from tests.conftest import plan_text
from eventlens.operators.nested import explode_array, flat_columns, flatten_schema
from eventlens.operators.relational import (combine_sum_count, group_sum_count,
                                            salted_join, top_k)

ROSTER = ("roster_id bigint, department struct<id:string, name:string>, "
          "employees array<struct<firstName:string, lastName:string, email:string, salary:int>>")


def test_flatten_keeps_arrays_and_escapes_names(spark):
    df = spark.createDataFrame([(1, ("d1", "Ops"), [("A", None, "a@x", 10)])], ROSTER)
    assert flatten_schema(df).columns == ["roster_id", "department_id", "department_name", "employees"]
    odd = spark.createDataFrame([((1, 2),)], "`we.ird` struct<`a``b`:int, c:int>")
    assert odd.select(*flat_columns(odd.schema, ".")).columns == ["we.ird.a`b", "we.ird.c"]


def test_explode_gives_one_row_per_element(spark):
    df = spark.createDataFrame([(1, None, [("A", "B", None, 1), None]), (2, ("d", None), []), (3, None, None)],
                               ROSTER)
    rows = explode_array(df, "employees", ["roster_id"]).collect()
    assert [(r["roster_id"], r["pos"], r["col"]) for r in rows] == [
        (1, 0, ("A", "B", None, 1)), (1, 1, None)]


def test_combine_is_independent_of_partitioning(spark):
    data = [(f"s{i % 7}", (i * 37 % 50) / 10.0) for i in range(500)] + [("s1", None), (None, 1.0)]
    df = spark.createDataFrame(data, "store_name string, rating double").where(F.col("store_name").isNotNull())
    plain = sorted(tuple(r) for r in group_sum_count(df, ["store_name"], "rating").collect())
    for parts in (1, 7, 31):
        got = sorted(tuple(r) for r in combine_sum_count(df.repartition(parts), ["store_name"], "rating").collect())
        assert [(k, round(s, 9), c) for k, s, c in got] == [(k, round(s, 9), c) for k, s, c in plain]


def test_top_k_ranks_without_a_global_sort(spark):
    df = spark.range(1000).select((F.col("id") % 97).alias("v"), F.col("id"))
    got = top_k(df, [F.col("v").desc(), F.col("id").asc()], 3).collect()
    assert [(r["rank"], r["v"], r["id"]) for r in got] == [(1, 96, 96), (2, 96, 193), (3, 96, 290)]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_equals_plain_join(spark, how):
    big = spark.createDataFrame([("hot", f"a{i}") for i in range(300)] + [("cold", "c"), (None, "n"), ("hot", "a1")],
                                "k string, a string")
    small = spark.createDataFrame([("hot", 1.0), ("hot", 2.0), ("cold", 3.0), ("none", 4.0), (None, 5.0)],
                                  "k string, r double")
    plain = (big.alias("x").join(small.alias("y"), F.col("x.k") == F.col("y.k"), how)
             .select("x.k", "x.a", "y.r"))
    salted = salted_join(big, small, ["k"], how, rows_per_salt=50).select("_l.k", "_l.a", "_r.r")
    assert "Expand" in plan_text(salted) or "Generate" in plan_text(salted)
    assert sorted(map(tuple, salted.collect()), key=str) == sorted(map(tuple, plain.collect()), key=str)


def test_key_with_few_rows_but_many_pairs_is_dealt_over_tasks(spark):
    left = spark.range(300).selectExpr("'hot' k", "id a")
    right = spark.range(40).selectExpr("'hot' k", "id r")
    joined = salted_join(left, right, ["k"], pairs_per_salt=1_000)
    assert joined.select("_l.a", "_r.r").distinct().count() == joined.count() == 12_000
    assert joined.groupBy("_l._left_part").count().agg({"count": "max"}).first()[0] <= 1_500
