"""File scans and the small relational helpers."""

import pytest
from pyspark.sql import functions as F

from eventlens.operators import relational as R
from eventlens.sources import files
from eventlens.sources.people import scan_delimited


def test_scan_text_feeds_the_parsers(spark, tmp_path):
    path = tmp_path / "people.txt"
    path.write_text("Ann, 19\nBo, 30\nCy\n")           # made-up people for the test
    lines = files.scan_text(spark, str(path))
    parsed = scan_delimited(lines)
    assert sorted((r["name"], r["age"]) for r in parsed.rows.collect()) == [("Ann", 19), ("Bo", 30)]
    assert parsed.rejects.count() == 1
    assert lines.select("line_id").distinct().count() == 3


def test_scan_json_and_libsvm(spark, tmp_path):
    (tmp_path / "p.json").write_text('{"name":"A","age":3}\n{"name":"B"}\n')
    df = files.scan_json(spark, str(tmp_path / "p.json"), "name string, age long")
    assert sorted(map(tuple, df.collect()), key=str) == [("A", 3), ("B", None)]
    (tmp_path / "p.svm").write_text("1 1:0.5 3:2\n0 2:1\n")
    pts = files.scan_libsvm(spark, str(tmp_path / "p.svm")).collect()
    assert [r["label"] for r in pts] == [1.0, 0.0] and pts[0]["features"].size == 3


def test_conform_checks_names(spark):
    df = spark.createDataFrame([(1, "a", 2)], "age int, name string, salary long")
    bound = R.conform(df, "name string, age bigint")
    assert bound.columns == ["name", "age"] and bound.schema["age"].dataType.simpleString() == "bigint"
    with pytest.raises(ValueError):
        R.conform(df, "name string, height double")


def test_count_where_skips_nulls(spark):
    df = spark.createDataFrame([("a", 1), ("a", 2), ("b", 5), (None, None)], "k string, v int")
    assert R.count_where(df, F.col("v") >= 2).first()[0] == 2


def test_parsing_jobs_store_rows_and_rejects(spark, data_root, tmp_path):
    from eventlens.plans import clickstream, orders
    base = f"{data_root}/sf0.001"
    out = str(tmp_path / "events")
    rows = orders.decode_order_log(spark, base, out_dir=out)
    assert rows.count() == orders.decode_order_log(spark, base).count()
    assert spark.read.parquet(f"{out}/rejects").count() == orders.decode_order_log_rejects(spark, base).count()
    visits = clickstream.parse_visit_lines(spark, base, out_dir=str(tmp_path / "visits"))
    assert visits.count() + spark.read.parquet(str(tmp_path / "visits" / "rejects")).count() == \
        read_lines_count(spark, base, "visit_lines")


def read_lines_count(spark, base, name):
    from eventlens.session import read_table
    return read_table(spark, base, name).count()


def test_strict_parse_fails_on_bad_lines(spark):
    good = spark.createDataFrame([(0, "Ann, 19")], "line_id bigint, line string")
    assert scan_delimited(good).strict().count() == 1
    bad = spark.createDataFrame([(0, "Ann, 19"), (7, "Bo, x")], "line_id bigint, line string")
    with pytest.raises(ValueError, match="7: bad_age"):
        scan_delimited(bad).strict()
