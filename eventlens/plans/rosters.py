"""Jobs over nested department rosters (``dept_rosters``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators.nested import explode_array, flat_columns, flatten_schema, select_nested
from eventlens.operators.relational import rename_columns
from eventlens.session import read_table


def roster_employees_flat(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per listed employee, element fields lifted to ``col_<field>`` columns."""
    r = read_table(spark, base_dir, "dept_rosters")
    exploded = explode_array(r, "employees", ["roster_id"], alias="col")
    return exploded.select("roster_id", F.col("pos").cast("int"),
                           *flat_columns(exploded.select("col").schema, sep="_"))


def roster_employees_renamed(spark: SparkSession, base_dir: str) -> DataFrame:
    return rename_columns(roster_employees_flat(spark, base_dir),
                          ["roster_id", "pos", "firstName", "lastName", "email", "salary"])


def roster_selected_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    r = read_table(spark, base_dir, "dept_rosters")
    return select_nested(r, roster_id="roster_id", name="department.name", email="employees.email")


def roster_flat_schema(spark: SparkSession, base_dir: str) -> DataFrame:
    return flatten_schema(read_table(spark, base_dir, "dept_rosters"), sep="_")


def department_salary_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Head count and salary figures per department id over all its roster rows.

    Each roster row is reduced to its own partial figures with array functions
    (no explode), then rows of a department merge in one keyed aggregation, so
    a department with a very long roster is never expanded or collected.
    """
    r = read_table(spark, base_dir, "dept_rosters").where(F.col("department.id").isNotNull())
    emps = F.coalesce(F.col("employees"), F.array())
    salaries = F.filter(F.transform(emps, lambda e: e["salary"]), lambda s: s.isNotNull())
    per_row = r.select(
        F.col("department.id").alias("department_id"),
        F.size(emps).cast("long").alias("n"),
        F.size(salaries).cast("long").alias("k"),
        F.aggregate(salaries, F.lit(0).cast("long"), lambda acc, s: acc + s).alias("s"),
        F.array_max(salaries).alias("m"))
    agg = per_row.groupBy("department_id").agg(
        F.sum("n").cast("long").alias("employees"), F.sum("k").cast("long").alias("salaried"),
        F.sum("s").alias("_sum"), F.max("m").alias("max_salary"))
    return agg.select("department_id", "employees", "salaried",
                      F.when(F.col("salaried") > 0, F.col("_sum") / F.col("salaried")).alias("avg_salary"),
                      F.col("max_salary").cast("int"))
