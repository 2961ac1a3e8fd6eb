"""Column rules: stripping, folding, wildcard terms, strict parsing, display text."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from matricula.functions import text


@pytest.fixture(scope="module")
def words(spark):
    # Made-up values: padding with tabs, no-break and ideographic spaces, decomposed accents.
    rows = [(1, "　José\t"), (2, "JOSE"), (3, "José"), (4, "jose "), (5, None), (6, "Quiñones"),
            (7, " ")]
    return spark.createDataFrame(rows, "id int, s string")


def test_strip_and_fold(words):
    got = {r["id"]: (r["stripped"], r["key"]) for r in words.select(
        "id", text.strip_text("s").alias("stripped"), text.fold(text.strip_text("s")).alias("key")).collect()}
    assert got[1] == ("José", "jose") and got[2][1] == got[3][1] == "jose"
    assert got[4] == ("jose", "jose") and got[5] == (None, None) and got[6][1] == "quinones"
    assert got[7] == ("", "")
    assert text.fold_py("Quiñones") == "quinones" == text.fold_py("QUIÑONES")


def test_blank_rules(words):
    got = {r["id"]: (r["blank"], r["null"]) for r in words.select(
        "id", text.is_blank("s").alias("blank"), text.blank_to_null("s").alias("null")).collect()}
    assert got[5] == (True, None) and got[7] == (True, None) and got[2] == (False, "JOSE")


@pytest.mark.parametrize("term,value,hit", [
    ("pena", "José Peña", True), ("_", "a", True), ("_", "", False), ("a%b", "axxb", True),
    ("\\%", "100%", True), ("\\%", "100", False), ("\\_", "a_b", True), ("\\_", "ab", False),
    ("x\\", "x\\y", True), ("a.b", "axb", False), ("(", "f(x)", True), ("ñ", "NIÑO", True),
])
def test_like_terms(spark, term, value, hit):
    df = spark.createDataFrame([(value,)], "v string")
    assert df.select(text.matches_term("v", term)).first()[0] is hit


@pytest.mark.parametrize("raw,bits,value", [
    (" 12 ", 32, 12), ("+5", 32, 5), ("-3", 32, -3), ("", 32, None), ("abc", 32, None), ("12.5", 32, None),
    ("1_0", 32, None), ("99999999999", 32, None), ("99999999999", 64, 99999999999), ("١٢", 32, None),
    ("007", 32, 7), ("-", 32, None),
])
def test_parse_int(spark, raw, bits, value):
    df = spark.createDataFrame([(raw,)], "v string")
    assert df.select(text.parse_int("v", bits)).first()[0] == value


@pytest.mark.parametrize("raw,value", [
    ("2024-02-29", dt.date(2024, 2, 29)), (" 2024-01-05\t", dt.date(2024, 1, 5)), ("2024-02-30", None),
    ("2024", None), ("04/03/2025", None), ("2024-1-1", None), ("", None),
])
def test_parse_date(spark, raw, value):
    df = spark.createDataFrame([(raw,)], "v string")
    assert df.select(text.parse_date("v")).first()[0] == value


def test_display_text(spark):
    df = spark.createDataFrame([(0, ""), (-4, None), (31, "x")], "age int, s string")
    got = df.select(text.display_default("age", zero_is_empty=True), text.display_default("s"),
                    text.as_text("age", "None"), text.as_text("s", "None")).collect()
    assert [tuple(r) for r in got] == [("—", "—", "0", ""), ("-4", "—", "-4", "None"), ("31", "x", "31", "x")]


def test_error_summary_and_utc_day(spark):
    df = spark.createDataFrame([(["name_required", "email_taken"], dt.datetime(2025, 1, 1, 23, 30))],
                               "e array<string>, t timestamp")
    row = df.select(text.error_summary("e"), text.utc_day(F.col("t"))).first()
    assert row[0] == "name_required email_taken"


def test_composed_and_decomposed_korean_are_alike(spark):
    import unicodedata

    names = ["한국어 수업", "각 Ébène", "가나다", "값", "plain"]
    rows = [(n, unicodedata.normalize("NFD", n)) for n in names]
    df = spark.createDataFrame(rows, "composed string, decomposed string")
    got = df.select(text.fold("composed"), text.fold("decomposed")).collect()
    assert all(a == b == text.fold_py(n) for (a, b), n in zip(got, names)) and len({a for a, _ in got}) == len(names)


def test_numbers_beyond_64_bits(spark):
    from matricula.operators import changes, validation

    huge = "9" * 20
    courses = spark.createDataFrame([(1, "a", "", 3, 1)], changes.schemas.COURSES)
    edits = spark.createDataFrame(
        [(i, None, "update", 1, "a", "", "3", c) for i, c in enumerate([huge, "", "x", " 1 "])], changes.schemas.COURSE_REQUESTS)
    outcomes, _ = changes.update_courses(edits, courses, spark.createDataFrame([(1, "c", "")], changes.schemas.CATEGORIES))
    assert {r.seq: r.errors for r in outcomes.collect()} == {0: ["category_unknown"], 1: ["category_id_invalid"], 2: ["category_id_invalid"], 3: []}
    ages = [f"-{huge}", "-0", "-1", huge, "- 1"]
    people = spark.createDataFrame(
        [(i, None, "register", None, "n", "a@b", "1", "", age, "Otro", "", "", "") for i, age in enumerate(ages)], changes.schemas.PARTICIPANT_REQUESTS)
    logs = {"participant_requests": people, "course_requests": edits.limit(0),
            "category_requests": spark.createDataFrame([], changes.schemas.CATEGORY_REQUESTS)}
    assert {(r.seq, r.rule) for r in validation.form_rule_violations(logs).collect()} == {(0, "age_negative"), (2, "age_negative")}
