"""Course versions and changed values against the logs applied one request at a time."""

from collections import defaultdict
from datetime import date, datetime

import pytest

import model
import replay_model
from matricula.operators import history

COURSE = ("name", "description", "duration_hours", "category_id")


def expected_history(tables_dir, decisions):
    """Rows of the history, from the accepted requests in order."""
    versions = defaultdict(list)
    for c in model.rows(tables_dir, "courses"):
        versions[c["course_id"]].append([None, None, None, *[c[f] for f in COURSE]])
    for r in model.requests(tables_dir, "course_requests"):
        errors, course_id = decisions["courses", r["seq"]]
        if errors:
            continue
        if versions[course_id]:
            versions[course_id][-1][1] = r["seq"]
        if r["kind"] != "delete":
            texts = [model.strip(r[f]) if r["kind"] == "register" else r[f] or "" for f in ("name", "description")]
            versions[course_id].append([r["seq"], None, r["received_at"].replace(tzinfo=None), *texts, model.parse_int(r["duration_hours"], model.INT32),
                                        model.parse_int(r["category_id"])])
    return {(c, i, *row) for c, rows in versions.items() for i, row in enumerate(rows, 1)}


def test_version_on_the_enrollment_date(spark):
    day = lambda n: datetime(2025, 3, n, 23, 59)
    versions = spark.createDataFrame(
        [(1, 1, None, "a"), (1, 2, day(5), "b"), (1, 3, day(5), "c"), (1, 4, day(9), "d"), (1, 5, day(7), "e"), (2, 1, day(4), "x")],
        "course_id long, version int, changed_at timestamp, name string").selectExpr("*", "7 as duration_hours", "8L as category_id")
    dates = [(1, 4), (1, 5), (1, 6), (1, 7), (1, 8), (1, 9), (1, 10), (2, 3), (2, 4), (3, 4), (None, 4), (1, None)]
    enrolled = spark.createDataFrame(
        [(i, c, 9, n and date(2025, 3, n)) for i, (c, n) in enumerate(dates)], "enrollment_id long, course_id long, participant_id long, enrolled_on date")
    rows = history.enrollments_with_course_version(enrolled, versions).orderBy("enrollment_id").collect()
    assert [r.name for r in rows] == ["a", "c", "c", "e", "e", "e", "e", None, "x", None, None, None]
    assert [r.version for r in rows][:3] == [1, 3, 3] and rows[8].duration_hours == 7


def test_versions_of_a_course_are_not_gathered_in_one_row(spark):
    versions = spark.range(3).selectExpr(
        "1L as course_id", "int(id) + 1 as version", "timestamp_seconds(id * 86400) as changed_at", "'a' as name", "7 as duration_hours", "8L as category_id")
    enrolled = spark.range(5).selectExpr("id as enrollment_id", "1L as course_id", "9L as participant_id", "date_from_unix_date(int(id)) as enrolled_on")
    found = history.enrollments_with_course_version(enrolled, versions)
    assert "collect_list" not in found._jdf.queryExecution().executedPlan().toString()
    assert [r.version for r in found.orderBy("enrollment_id").collect()] == [1, 2, 3, 3, 3]
