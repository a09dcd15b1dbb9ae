"""Word tokenisation, delimited and JSON people, and the mean aggregates."""

from pyspark.sql import functions as F

from eventlens.operators.aggregates import register_average, typed_average
from eventlens.operators.text import top_words, word_count
from eventlens.sources.people import scan_delimited, scan_named_fields, scan_people_json


def counts(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    return {r["word"]: r["count"] for r in word_count(df).collect()}


def test_tokens_follow_single_space_splitting(spark):
    assert counts(spark, [""]) == {"": 1}
    assert counts(spark, ["   "]) == {}
    assert counts(spark, [" a  b  "]) == {"": 2, "a": 1, "b": 1}
    assert counts(spark, ["a-b+c. ^:, - The the!"]) == {"abc": 1, "": 2, "The": 1, "the!": 1}
    # Composed and decomposed accents stay distinct words.
    assert counts(spark, ["café café"]) == {"café": 1, "café": 1}


def test_top_words_break_ties_by_code_point(spark):
    df = spark.createDataFrame([("b a B c b a",)], "text string")
    assert [tuple(r) for r in top_words(df).collect()] == [(1, "a", 2), (2, "b", 2), (3, "B", 1)]


def lines(spark, rows):
    return spark.createDataFrame(list(enumerate(rows)), "line_id bigint, line string")


def test_delimited_people(spark):
    rows = ["Ann, 19", "Bo,", "Cy, unknown", "Di", "", "Ed, Jr., 33", " Flo , +015 ", "Gus,,,", "Hal, 18,"]
    parsed = scan_delimited(lines(spark, rows))
    got = {r["line_id"]: (r["name"], r["age"]) for r in parsed.rows.collect()}
    assert got == {0: ("Ann", 19), 6: (" Flo ", 15), 8: ("Hal", 18)}
    assert {r["line_id"] for r in parsed.rejects.collect()} == {1, 2, 3, 4, 5, 7}
    named = scan_named_fields(lines(spark, rows), "name age").rows
    assert {r["line_id"]: r["age"] for r in named.collect()} == {
        0: "19", 2: "unknown", 5: "Jr.", 6: "+015", 8: "18"}


def test_json_people_and_means(spark):
    rows = ['{"name":"A","age":30}', '{"name":"B","salary":100}', '{"name":"C","age":null,"salary":300}',
            '{"name":"D","age":', '{"name":null,"age":5,"salary":null}', '{"name":"A","age":30}']
    df = spark.createDataFrame(list(enumerate(rows)), "line_id bigint, json string")
    people = scan_people_json(df).rows
    assert people.count() == 5
    assert people.agg(typed_average("salary", "m")).first()["m"] == 200.0
    people.createOrReplaceTempView("people")
    register_average(spark, "myAverage")
    assert spark.sql("SELECT myAverage(salary) AS m FROM people").first()["m"] == 200.0
    none = people.where(F.col("salary").isNull())
    assert none.agg(typed_average("salary", "m")).first()["m"] is None
    none.createOrReplaceTempView("nobody")
    assert spark.sql("SELECT myAverage(salary) AS m FROM nobody").first()["m"] is None
