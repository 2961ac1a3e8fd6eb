"""Batch changes against one-at-a-time processing of the same requests."""

import datetime as dt

import pytest

import model
from matricula.operators import changes as chg
from matricula.sources.tables import read_table


def _read(spark, tables_dir, *names):
    return [read_table(spark, tables_dir, n) for n in names]


def _by_seq(df, id_col):
    return {r["seq"]: (r["status"], r[id_col], list(r["errors"])) for r in df.collect()}


def test_register_categories(spark, tables_dir):
    outcomes, table, _ = chg.register_categories(*_read(spark, tables_dir, "category_requests", "categories"))
    assert _by_seq(outcomes, "category_id") == model.register_categories(tables_dir)
    assert table.select("category_id").distinct().count() == table.count()


def test_register_courses(spark, tables_dir):
    outcomes, _, _ = chg.register_courses(*_read(spark, tables_dir, "course_requests", "courses", "categories"))
    assert _by_seq(outcomes, "course_id") == model.register_courses(tables_dir)


def test_register_participants(spark, tables_dir):
    reqs, people = _read(spark, tables_dir, "participant_requests", "participants")
    outcomes, table, rejected = chg.register_participants(reqs, people, as_of="2025-06-01",
                                                          method="pbkdf2:sha256:10")
    assert _by_seq(outcomes, "participant_id") == model.register_participants(tables_dir)
    assert "password" not in rejected.columns
    added = table.count() - people.count()
    assert added == sum(1 for v in model.register_participants(tables_dir).values() if v[0] == "accepted")


def test_enroll_participants(spark, tables_dir):
    outcomes, table = chg.enroll_participants(
        *_read(spark, tables_dir, "enrollment_requests", "enrollments", "participants", "courses"),
        as_of=dt.date(2026, 1, 1))
    expected = model.enroll_participants(tables_dir)
    assert _by_seq(outcomes, "enrollment_id") == expected
    new_rows = table.count() - _read(spark, tables_dir, "enrollments")[0].count()
    assert new_rows == sum(1 for v in expected.values() if v[0] == "accepted")


def test_update_participants(spark, tables_dir):
    outcomes, _ = chg.update_participants(*_read(spark, tables_dir, "participant_requests", "participants"),
                                          method="pbkdf2:sha256:10")
    got = {r["seq"]: (r["participant_id"], r["status"], list(r["errors"])) for r in outcomes.collect()}
    assert got == model.update_participants(tables_dir)


def test_update_keeps_hash_without_new_password(spark):
    # Made-up participant and edit, for the test only.
    people = spark.createDataFrame(
        [(1, "José Peña", "jose@example.org", "5550001", "Street 1", 30, "Masculino", "Teacher",
          dt.date(2024, 1, 15), "jose", "pbkdf2:sha256:10$salt$abc")],
        "participant_id long, name string, email string, phone string, address string, age int, "
        "gender string, occupation string, registered_on date, username string, password_hash string")
    edits = spark.createDataFrame(
        [(1, dt.datetime(2025, 1, 1), "update", 1, "José Peña", "jose@example.org", "5550001", "", "",
          "", "", "JOSE", "")],
        "seq long, received_at timestamp, kind string, participant_id long, name string, email string, "
        "phone string, address string, age string, gender string, occupation string, username string, "
        "password string")
    outcomes, table = chg.update_participants(edits, people, method="pbkdf2:sha256:10")
    assert [r["status"] for r in outcomes.collect()] == ["accepted"]
    row = table.first()
    assert row["username"] == "JOSE" and row["password_hash"] == "pbkdf2:sha256:10$salt$abc"
    assert row["age"] is None and row["registered_on"] == dt.date(2024, 1, 15)


@pytest.mark.parametrize("job,table,children", [
    ("delete_categories", "categories", ["courses"]),
    ("delete_courses", "courses", ["enrollments"]),
    ("delete_participants", "participants", ["enrollments"]),
])
def test_deletes_leave_no_orphan(spark, tables_dir, job, table, children):
    log = {"categories": "category_requests", "courses": "course_requests",
           "participants": "participant_requests"}[table]
    key = {"categories": "category_id", "courses": "course_id", "participants": "participant_id"}[table]
    frames = _read(spark, tables_dir, log, table, *children)
    outcomes, new_table = getattr(chg, job)(*frames)
    deleted = {r[key] for r in outcomes.where("status = 'deleted'").collect()}
    child_keys = {r[key] for r in frames[2].select(key).collect()}
    assert not (deleted & child_keys)
    assert new_table.count() == frames[1].count() - len(deleted)


def test_no_plain_text_password_is_written(spark, tmp_path):
    import os
    import time

    from matricula.plans.lineage import shared_dir

    secret = "made-up-test-secret-7391"  # made up for the test
    people = spark.createDataFrame(
        [(1, "Ana", "ana@example.org", "1", "", None, "", "", dt.date(2024, 1, 1), "ana", None)],
        "participant_id long, name string, email string, phone string, address string, age int, "
        "gender string, occupation string, registered_on date, username string, password_hash string")
    schema = ("seq long, received_at timestamp, kind string, participant_id long, name string, email string, "
              "phone string, address string, age string, gender string, occupation string, username string, "
              "password string")
    reqs = spark.createDataFrame([
        (1, dt.datetime(2025, 1, 1), "register", None, "Luz", "luz@example.org", "2", "", "", "", "", "luz",
         secret),
        (2, dt.datetime(2025, 1, 2), "update", 1, "Ana", "ana@example.org", "1", "", "", "", "", "ana", secret),
    ], schema)
    started = time.time()
    _, table, rejected = chg.register_participants(reqs, people, method="pbkdf2:sha256:10")
    table.write.parquet(str(tmp_path / "registered"))
    rejected.write.parquet(str(tmp_path / "rejected"))
    _, edited = chg.update_participants(reqs, people, method="pbkdf2:sha256:10")
    edited.write.parquet(str(tmp_path / "edited"))
    roots = [str(tmp_path), shared_dir(spark)]
    for root in roots:
        for folder, _, files in os.walk(root):
            for name in files:
                path = os.path.join(folder, name)
                if os.path.getmtime(path) >= started - 1:
                    with open(path, "rb") as fh:
                        assert secret.encode() not in fh.read(), path


def test_outcome_summary_matches_job_outcomes(spark, tables_dir):
    from collections import Counter

    from matricula.operators import outcomes

    names = ("categories", "courses", "participants", "enrollments")
    tables = {n: read_table(spark, tables_dir, n) for n in names}
    logs = {n: read_table(spark, tables_dir, n) for n in
            ("category_requests", "course_requests", "participant_requests", "enrollment_requests")}
    summary = {(r["log"], r["kind"], r["code"]): r["requests"] for r in
               outcomes.request_outcome_summary(logs, tables).collect()}
    expected = Counter()
    for seq, (status, _, errors) in model.register_categories(tables_dir).items():
        for code in (["accepted"] if status == "accepted" else errors):
            expected[("category_requests", "register", code)] += 1
    for seq, (status, _, errors) in model.register_courses(tables_dir).items():
        for code in (["accepted"] if status == "accepted" else errors):
            expected[("course_requests", "register", code)] += 1
    for seq, (status, _, errors) in model.enroll_participants(tables_dir).items():
        for code in (["accepted"] if status == "accepted" else errors):
            expected[("enrollment_requests", "enroll", code)] += 1
    for key, count in expected.items():
        assert summary[key] == count, key
    assert {k for k in summary if k[1] in ("register", "enroll") and k[0] != "participant_requests"} == set(expected)
