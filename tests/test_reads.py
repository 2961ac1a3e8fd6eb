"""Searches, sorts, logins and audits against plain-Python restatements."""

import pytest

import model
from matricula.operators import changes as chg
from matricula.operators import listings as lst
from matricula.sources.tables import read_table


@pytest.mark.parametrize("term", ["jose", "PEÑA", "_", "%a_", "\\_", "2024-0", " ", "ñ", "Quiñ"])
def test_search_participants(spark, tables_dir, term):
    got = {r["participant_id"] for r in
           lst.search_participants(read_table(spark, tables_dir, "participants"), term).collect()}
    assert got == model.search_participants(tables_dir, term)


def test_search_ignores_case_and_accents(spark, tables_dir):
    people = read_table(spark, tables_dir, "participants")
    ids = lambda t: {r[0] for r in lst.search_participants(people, t).select("participant_id").collect()}
    assert ids("MARÍA") == ids("maria") == ids("maría")


def test_search_courses_strips_term_and_keeps_uncategorised(spark, tables_dir):
    courses, categories = read_table(spark, tables_dir, "courses"), read_table(spark, tables_dir, "categories")
    assert lst.search_courses(courses, categories, "  \t").count() == courses.count()
    padded = {r[0] for r in lst.search_courses(courses, categories, " taller ").select("course_id").collect()}
    plain = {r[0] for r in lst.search_courses(courses, categories, "taller").select("course_id").collect()}
    assert padded == plain


@pytest.mark.parametrize("order", ["nombre_asc", "nombre_desc", "otro"])
def test_sort_categories(spark, tables_dir, order):
    cats = model.rows(tables_dir, "categories")
    if order == "nombre_asc":
        cats.sort(key=lambda c: (model.fold(c["name"]), c["category_id"]))
    elif order == "nombre_desc":
        cats.sort(key=lambda c: c["category_id"])
        cats.sort(key=lambda c: model.fold(c["name"]), reverse=True)
    else:
        cats.sort(key=lambda c: c["category_id"])
    got = lst.sort_categories(read_table(spark, tables_dir, "categories"), order).orderBy("position").collect()
    assert [r["category_id"] for r in got] == [c["category_id"] for c in cats]
    assert [r["position"] for r in got] == list(range(1, len(cats) + 1))


def test_update_courses(spark, tables_dir):
    outcomes, _ = chg.update_courses(*(read_table(spark, tables_dir, n)
                                       for n in ("course_requests", "courses", "categories")))
    got = {r["seq"]: (r["course_id"], r["status"], list(r["errors"])) for r in outcomes.collect()}
    assert got == model.update_courses(tables_dir)


def test_update_enrollments(spark, tables_dir):
    outcomes, table = chg.update_enrollments(*(read_table(spark, tables_dir, n) for n in (
        "enrollment_requests", "enrollments", "participants", "courses")))
    got = {r["seq"]: (r["enrollment_id"], r["status"], list(r["errors"])) for r in outcomes.collect()}
    assert got == model.update_enrollments(tables_dir)
    applied = outcomes.where("applied").groupBy("enrollment_id").count().where("count > 1").count()
    assert applied == 0
    assert table.count() == read_table(spark, tables_dir, "enrollments").count()
