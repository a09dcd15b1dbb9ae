"""Jobs without SQL statements against plain-Python computations over the same input rows."""

import pytest

from eventlens.plans import generators, people, rosters
from eventlens.session import read_table


def python_people(lines):
    """The delimited-people rules restated in Python."""
    out = {}
    for r in lines:
        fields = r["line"].split(",")
        while fields and fields[-1] == "":      # trailing empty fields are dropped
            fields.pop()
        if len(fields) < 2:
            continue
        age = fields[1].strip(" ")
        digits = age[1:] if age[:1] in "+-" else age
        if digits.isdigit() and digits.isascii() and len(digits) <= 18:
            out[r["line_id"]] = (fields[0], int(age))
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_teenager_value_maps(spark, data_root, scale):
    base = f"{data_root}/{scale}"
    valid = python_people(read_table(spark, base, "people_lines").collect())
    want = {i: {"name": n, "age": str(a)} for i, (n, a) in valid.items() if 13 <= a <= 19}
    got = {r["line_id"]: r["person"] for r in people.teenager_value_maps(spark, base).collect()}
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_roster_selected_fields_and_flat_schema(spark, data_root, scale):
    base = f"{data_root}/{scale}"
    raw = {r["roster_id"]: r for r in read_table(spark, base, "dept_rosters").collect()}
    sel = {r["roster_id"]: (r["name"], r["email"]) for r in rosters.roster_selected_fields(spark, base).collect()}
    flat = {r["roster_id"]: r for r in rosters.roster_flat_schema(spark, base).collect()}
    assert set(sel) == set(raw) == set(flat)
    for rid, r in raw.items():
        dept, emps = r["department"], r["employees"]
        name = None if dept is None else dept["name"]
        emails = None if emps is None else [None if e is None else e["email"] for e in emps]
        assert sel[rid] == (name, emails)
        f = flat[rid]
        assert (f["department_id"], f["department_name"]) == ((None, None) if dept is None else tuple(dept))
        assert f["employees"] == emps


def test_generated_clickstream_size_follows_visit_lines(spark, data_root, tmp_path):
    base = f"{data_root}/sf0.001"
    rows = generators.generate_clickstream(spark, base, out_dir=str(tmp_path))
    n = read_table(spark, base, "visit_lines").count()
    assert rows.where("kind = 'visit'").count() == n
    assert spark.read.text(f"{tmp_path}/visits").count() == n
    assert spark.read.text(f"{tmp_path}/purchases").count() == rows.where("kind = 'purchase'").count()
