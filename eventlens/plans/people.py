"""Jobs over the people files: ``people_lines`` (``<name>, <age>``) and ``people_json``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlens.functions import prefix_label, row_to_map
from eventlens.operators.aggregates import register_average, typed_average
from eventlens.operators.relational import conform, count_where, filter_between, group_avg
from eventlens.session import read_lines, stored
from eventlens.sources.people import PERSON, scan_delimited, scan_named_fields, scan_people_json

# The grouped count that people_count_by_age runs over the registered view.
PEOPLE_COUNT_BY_AGE_SQL = "SELECT age, COUNT(*) AS count FROM people GROUP BY age"
# The by-name aggregate call that mean_salary_sql_function runs.
MEAN_SALARY_SQL = "SELECT myAverage(salary) AS average_salary FROM people"


def people(spark: SparkSession, base_dir: str) -> DataFrame:
    return scan_delimited(read_lines(spark, base_dir, "people_lines")).rows


def people_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    return scan_delimited(read_lines(spark, base_dir, "people_lines")).rejects


def people_json(spark: SparkSession, base_dir: str) -> DataFrame:
    return scan_people_json(read_lines(spark, base_dir, "people_json")).rows


def count_adults(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """People aged 18 or more; the parsed people and rejected lines are written out too."""
    rows = stored(scan_delimited(read_lines(spark, base_dir, "people_lines")), out_dir)
    return count_where(rows, F.col("age") >= 18, "adults")


def teenagers(spark: SparkSession, base_dir: str) -> DataFrame:
    return filter_between(people(spark, base_dir), "age", 13, 19)


def teenager_names(spark: SparkSession, base_dir: str) -> DataFrame:
    return teenagers(spark, base_dir).select("line_id", prefix_label(F.col("name")).alias("value"))


def teenager_value_maps(spark: SparkSession, base_dir: str) -> DataFrame:
    return teenagers(spark, base_dir).select(
        "line_id", row_to_map(name=F.col("name"), age=F.col("age")).alias("person"))


def people_names_runtime_schema(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = scan_named_fields(read_lines(spark, base_dir, "people_lines"), "name age").rows
    return rows.select("line_id", prefix_label(F.col("name")).alias("value"))


def people_age_plus_one(spark: SparkSession, base_dir: str) -> DataFrame:
    return people_json(spark, base_dir).select("line_id", "name",
                                               (F.col("age") + 1).alias("age_plus_one"))


def people_count_by_age(spark: SparkSession, base_dir: str) -> DataFrame:
    """Grouped count through SQL over a view named ``people``."""
    people_json(spark, base_dir).createOrReplaceTempView("people")
    return spark.sql(PEOPLE_COUNT_BY_AGE_SQL)


def people_avg_age_by_age(spark: SparkSession, base_dir: str) -> DataFrame:
    return group_avg(people_json(spark, base_dir), ["age"], "age", "avg_age")


def people_typed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bind the JSON people to the (name, age) record by field name."""
    record = T.StructType([T.StructField("line_id", T.LongType())] + PERSON.fields)
    return conform(people_json(spark, base_dir), record)


def mean_salary_sql_function(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean salary through ``myAverage``, registered by name and called from SQL."""
    people_json(spark, base_dir).createOrReplaceTempView("people")
    register_average(spark, "myAverage")
    return spark.sql(MEAN_SALARY_SQL)


def mean_salary_typed(spark: SparkSession, base_dir: str) -> DataFrame:
    return people_json(spark, base_dir).agg(typed_average("salary", "average_salary"))
