"""Hand-built tables with the edge cases: null keys, repeated names and pairs,
accents, wildcards, parents without children."""

import datetime as dt

import pytest

from matricula import schemas
from matricula.operators import changes as chg
from matricula.operators import dashboard as dash
from matricula.operators import listings as lst

D = dt.date
# Made-up test password "correct horse", hashed at a low cost for tests.
HASH = ("pbkdf2:sha256:1000$0123456789abcdef$"
        "70183c0f60ee9e0441f64efab334e17f97a17f2073f7dd5acba3d3f12af09383")


@pytest.fixture(scope="module")
def small(spark):
    # Made-up rows for the test only.
    categories = spark.createDataFrame([
        (1, "Física II", "Waves"), (2, "FISICA I", "Motion"), (3, "Álgebra", None), (4, "zoología", "No courses"),
    ], schemas.CATEGORIES)
    courses = spark.createDataFrame([
        (1, "Óptica", "Light, 100% online", 40, 1), (2, "Mecánica", "Forces", None, 2),
        (3, "Óptica", "Repeated name", 20, 1), (4, "Taller", None, 0, None),
        (5, "Matrices", "No enrollments", 10, 3), (6, "Vectores", "Only a NULL participant", 8, 3),
    ], schemas.COURSES)
    participants = spark.createDataFrame([
        (1, "José Peña", "jose@example.org", "5550001", "Street 1", 30, "Masculino", "Teacher", D(2024, 1, 15),
         "jose", HASH),
        (2, "Ana Ruiz", "ana_r@example.org", "5550002", "", 0, "Femenino", "", D(2024, 2, 29), "None", None),
        (3, "Luz Quiñones", "luz@example.org", None, None, None, None, None, None, "Quiñones", None),
        (4, "Sam Ortiz", "sam@example.org", "5550004", "Street 4", 41, "Otro", "Nurse", D(2024, 12, 30), None, None),
    ], schemas.PARTICIPANTS)
    enrollments = spark.createDataFrame([
        (1, 1, 1, D(2024, 1, 31)), (2, 1, 2, D(2024, 2, 1)), (3, 1, 1, D(2024, 2, 29)), (4, 2, 1, D(2024, 12, 30)),
        (5, 3, 2, D(2024, 12, 30)), (6, 4, 3, None), (7, 6, None, D(2024, 2, 10)), (8, None, 1, D(2024, 1, 5)),
    ], schemas.ENROLLMENTS)
    return categories, courses, participants, enrollments


def _ts(seq):
    return dt.datetime(2025, 1, 1) + dt.timedelta(minutes=seq)


def test_dashboard_counts(small):
    categories, courses, participants, enrollments = small
    top = [(r["course_id"], r["enrollments"]) for r in dash.top_courses(enrollments, courses).orderBy("rank").collect()]
    assert top == [(1, 3), (2, 1), (3, 1), (4, 1), (6, 0)]
    by_cat = {(r["category_id"], r["enrollments"]) for r in
              dash.enrollments_by_category(enrollments, courses, categories).collect()}
    assert by_cat == {(1, 4), (2, 1), (3, 0)}
    months = [(r["month"], r["enrollments"]) for r in dash.monthly_enrollments(enrollments).orderBy("position").collect()]
    assert months == [(None, 1), ("2024-01", 2), ("2024-02", 3), ("2024-12", 2)]
    row = dash.dashboard(courses, participants, enrollments, categories).first()
    assert (row["total_courses"], row["total_participants"]) == (6, 4)
    assert [m["month"] for m in row["by_month"]] == [None, "2024-01", "2024-02", "2024-12"]
    series = {r["series"]: r for r in dash.chart_series(enrollments, courses, categories).collect()}
    assert series["by_month"]["labels"][0] is None and len(series["top_courses"]["values"]) == 5


def test_listing_order_and_search(small):
    categories, courses, participants, enrollments = small
    order = [r["enrollment_id"] for r in
             lst.newest_enrollments(enrollments, participants, courses).orderBy("position").collect()]
    assert order == [4, 5, 3, 2, 1, 6]
    ids = lambda term: {r["participant_id"] for r in lst.search_participants(participants, term).collect()}
    assert ids("PENA") == {1} and ids("2024-02") == {2} and ids("_") == {1, 2, 3, 4} and ids("\\_") == {2}
    cids = lambda term: {r["course_id"] for r in lst.search_courses(courses, categories, term).collect()}
    assert cids("fisica") == {1, 2, 3} and cids("taller") == {4} and cids("100\\%") == {1}
    names = [r["category_id"] for r in lst.sort_categories(categories).orderBy("position").collect()]
    assert names == [3, 2, 1, 4]
    listing = {r["participant_id"]: r for r in lst.participant_listing(participants).collect()}
    assert listing[2]["age"] == "—" and listing[2]["occupation"] == "—" and listing[3]["registered_on"] == "—"


def test_register_and_enroll_batches(spark, small):
    categories, courses, participants, enrollments = small
    cat_reqs = spark.createDataFrame([(1, _ts(1), "register", None, " algebra ", "x")], schemas.CATEGORY_REQUESTS)
    assert [r["errors"] for r in chg.register_categories(cat_reqs, categories)[0].collect()] == [["name_taken"]]
    course_reqs = spark.createDataFrame([
        (1, _ts(1), "register", None, "", "", "", ""),
        (2, _ts(2), "register", None, "Nuevo", "d", "abc", "1"),
    ], schemas.COURSE_REQUESTS)
    got = {r["seq"]: list(r["errors"]) for r in chg.register_courses(course_reqs, courses, categories)[0].collect()}
    assert got == {1: ["name_required", "description_required", "category_required", "category_unknown"],
                   2: ["duration_hours_invalid"]}
    enroll = spark.createDataFrame([
        (1, _ts(1), "enroll", None, "1", "1", None), (2, _ts(2), "enroll", None, "4", "5", None),
        (3, _ts(3), "enroll", None, " 4 ", "+5", None), (4, _ts(4), "enroll", None, "4", "99", None),
    ], schemas.ENROLLMENT_REQUESTS)
    out = {r["seq"]: (r["enrollment_id"], list(r["errors"])) for r in
           chg.enroll_participants(enroll, enrollments, participants, courses, as_of="2025-01-01")[0].collect()}
    assert out == {1: (None, ["already_enrolled"]), 2: (9, []), 3: (None, ["already_enrolled"]),
                   4: (None, ["course_unknown"])}


def test_registration_chain_and_rejections_reserve_nothing(spark, small):
    _, _, participants, _ = small
    blank = ("", "", "", "", "", "")
    reqs = spark.createDataFrame([
        (1, _ts(1), "register", None, "Inés Mora", "a@example.org", "601", *blank),
        (2, _ts(2), "register", None, "INES MORA", "b@example.org", "602", *blank),
        (3, _ts(3), "register", None, "Raúl Soto", "b@example.org", "603", *blank),
        (4, _ts(4), "register", None, "", "JOSE@example.org", "603", *blank),
    ], schemas.PARTICIPANT_REQUESTS)
    outcomes, table, _ = chg.register_participants(reqs, participants, as_of="2025-01-01",
                                                   method="pbkdf2:sha256:10")
    got = {r["seq"]: (r["participant_id"], list(r["errors"])) for r in outcomes.collect()}
    assert got == {1: (5, []), 2: (None, ["name_taken"]), 3: (6, []),
                   4: (None, ["name_required", "email_taken", "phone_taken"])}
    assert table.count() == 6


def test_edits(spark, small):
    categories, courses, participants, enrollments = small
    cat_edit = spark.createDataFrame([(1, _ts(1), "update", 2, "Álgebra", None)], schemas.CATEGORY_REQUESTS)
    out, table = chg.update_categories(cat_edit, categories)
    assert out.first()["status"] == "accepted"
    assert table.where("category_id = 2").first()["description"] == ""
    edit = spark.createDataFrame([
        (1, _ts(1), "update", 4, "Sam Ortiz", "sam@example.org", "5550004", "", "", "", "", "JOSÉ", ""),
    ], schemas.PARTICIPANT_REQUESTS)
    assert chg.update_participants(edit, participants)[0].first()["errors"] == ["username_taken"]
    dates = spark.createDataFrame([(1, _ts(1), "update", 1, "1", "1", "2024-02-30")], schemas.ENROLLMENT_REQUESTS)
    assert chg.update_enrollments(dates, enrollments, participants, courses)[0].first()["errors"] == \
        ["enrolled_on_invalid"]
    deletes = spark.createDataFrame([(s, _ts(s), "delete", i, None, None, None, None)
                                     for s, i in ((1, 1), (2, 5), (3, 99))], schemas.COURSE_REQUESTS)
    out, table = chg.delete_courses(deletes, courses, enrollments)
    assert {r["seq"]: r["status"] for r in out.collect()} == {1: "has_dependents", 2: "deleted", 3: "not_found"}
    assert table.count() == 5


def test_growth_and_dormant(small):
    from matricula.operators import analytics as ana

    categories, courses, participants, enrollments = small
    growth = {r["month"]: (r["enrollments"], r["previous_enrollments"], r["change"])
              for r in ana.monthly_enrollment_growth(enrollments).collect()}
    assert growth == {"2024-01": (2, 0, 2), "2024-02": (3, 2, 1), "2024-12": (2, 0, 2)}
    dormant = {r["participant_id"] for r in ana.dormant_participants(participants, enrollments, months=6).collect()}
    # Latest date 2024-12-30, cutoff 2024-06-30: participant 2 last enrolled on 2024-12-30,
    # participant 1 too; participant 3 only has a null date; participant 4 never enrolled.
    assert dormant == {3, 4}
