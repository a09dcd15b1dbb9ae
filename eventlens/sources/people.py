"""Readers for the people files: delimited ``<name>, <age>`` lines and JSON lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlens.functions import one_json_object, split_fields, whole_number
from eventlens.sources import REASON, Parsed, split_tagged

PERSON_JSON = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("age", T.LongType()),
    T.StructField("salary", T.LongType()),
])

PERSON = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("age", T.LongType()),
])


def scan_delimited(lines: DataFrame, line_col: str = "line", sep: str = ",") -> Parsed:
    """Typed people: name as written, age = second field trimmed, a whole number.

    Lines with fewer than two fields or a non-numeric age are rejected.
    """
    f = F.col("_f")
    age = whole_number(F.get(f, 1))
    tagged = (lines.select("line_id", line_col, split_fields(F.col(line_col), sep).alias("_f"))
              .select("line_id", line_col, F.get(f, 0).alias("name"), age.alias("age"),
                      F.when(F.size(f) < 2, "too_few_fields")
                       .when(age.isNull(), "bad_age").alias(REASON)))
    return split_tagged(tagged, ["line_id", "name", "age"], ["line_id", line_col])


def runtime_schema(field_list: str) -> T.StructType:
    """A schema of nullable string columns built from a space-separated field list."""
    return T.StructType([T.StructField(n, T.StringType(), True) for n in field_list.split()])


def scan_named_fields(lines: DataFrame, field_list: str = "name age",
                      line_col: str = "line", sep: str = ",") -> Parsed:
    """Delimited lines read through a schema built at run time, all strings.

    Field i of the schema takes split field i, surrounding spaces removed except
    for the first; lines with fewer fields than the schema are rejected.
    """
    schema = runtime_schema(field_list)
    f = F.col("_f")
    cols = []
    for i, field in enumerate(schema.fields):
        v = F.get(f, i)
        cols.append((v if i == 0 else F.trim(v)).cast(field.dataType).alias(field.name))
    tagged = (lines.select("line_id", line_col, split_fields(F.col(line_col), sep).alias("_f"))
              .select("line_id", line_col, *cols,
                      F.when(F.size(f) < len(schema.fields), "too_few_fields").alias(REASON)))
    return split_tagged(tagged, ["line_id", *schema.fieldNames()], ["line_id", line_col])


def scan_people_json(lines: DataFrame, json_col: str = "json") -> Parsed:
    """People from JSON lines: name, age, salary by exact key.

    A field of another type than declared is null; a line that is not one JSON
    object is rejected.
    """
    p = F.from_json(F.col(json_col), PERSON_JSON, {"mode": "PERMISSIVE"})
    tagged = (lines.select("line_id", json_col, p.alias("_p"))
              .select("line_id", json_col,
                      *[F.col("_p")[c].alias(c) for c in PERSON_JSON.fieldNames()],
                      F.when(~one_json_object(json_col), "invalid_json").alias(REASON)))
    return split_tagged(tagged, ["line_id", *PERSON_JSON.fieldNames()], ["line_id", json_col])
