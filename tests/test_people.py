"""Related courses, merged persons, anonymous releases and database loading, against plain Python."""

import hashlib
import hmac
import uuid
from collections import Counter, defaultdict

import pytest

import model
from matricula import jobs
from matricula.operators import people
from matricula.sources.tables import read_table

DERBY = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def test_related_courses(spark, tables_dir):
    courses = {c["course_id"]: c["name"] for c in model.rows(tables_dir, "courses")}
    members = defaultdict(set)
    for e in model.rows(tables_dir, "enrollments"):
        if e["course_id"] in courses and e["participant_id"] is not None:
            members[e["course_id"]].add(e["participant_id"])
    expected = set()
    for a, own in members.items():
        found = [(-len(own & other) / len(own | other), b, len(own & other)) for b, other in members.items() if b != a and own & other]
        expected |= {(a, i, b, courses[b], n, -s) for i, (s, b, n) in enumerate(sorted(found)[:5], 1)}
    assert {tuple(r) for r in jobs.related_courses(spark, tables_dir).collect()} == expected


def test_merged_participants(spark, tables_dir, tmp_path):
    groups = defaultdict(list)
    for p in sorted(model.rows(tables_dir, "participants"), key=lambda p: p["participant_id"]):
        email = model.fold(model.strip(p["email"]))
        groups[email or p["participant_id"]].append(p)
    person_of = {p["participant_id"]: own[0]["participant_id"] for own in groups.values() for p in own}
    enrolled = Counter(person_of.get(e["participant_id"], e["participant_id"]) for e in model.rows(tables_dir, "enrollments"))
    expected, hashes = {}, {}
    for own in groups.values():
        kept = dict(own[0])
        for field in people.PERSONAL:
            kept[field] = next((p[field] for p in own if model.strip(str(p[field] if p[field] is not None else ""))), kept[field])
        login = next((p for p in own if model.strip(p["username"])), own[0])
        row_id = kept["participant_id"]
        hashes[row_id] = login["password_hash"]
        expected[row_id] = (
            row_id, [p["participant_id"] for p in own[1:]], *[kept[f] for f in ("name", "email", "phone", "address", "age", "gender", "occupation",
            "registered_on")], login["username"], enrolled[row_id])
    found = jobs.merge_duplicate_participants(spark, tables_dir, str(tmp_path / "merged"))
    assert {r[0]: tuple(r) for r in found.collect()} == expected and len(expected) < len(person_of)
    stored = read_table(spark, str(tmp_path / "merged"), "participants")
    assert {r.participant_id: r.password_hash for r in stored.collect()} == hashes
    moved = Counter(r.participant_id for r in read_table(spark, str(tmp_path / "merged"), "enrollments").collect())
    assert moved == enrolled


def test_anonymous_enrollments(spark, tables_dir, tmp_path):
    secret = "0123456789abcdef" * 4  # made up for the test
    profiles = {p["participant_id"]: (None if p["age"] is None else p["age"] // 10 * 10, p["gender"]) for p in model.rows(tables_dir, "participants")}
    sizes = Counter(profiles.values())
    expected = Counter()
    for e in model.rows(tables_dir, "enrollments"):
        p = e["participant_id"]
        if p in profiles and sizes[profiles[p]] >= 5:
            person = hmac.new(bytes.fromhex(secret), str(p).encode(), hashlib.sha256).hexdigest()
            expected[person, *profiles[p], e["course_id"], e["enrolled_on"] and e["enrolled_on"].strftime("%Y-%m")] += 1
    found = jobs.release_anonymous_enrollments(spark, tables_dir, str(tmp_path / "released"), secret=secret)
    assert Counter(tuple(r) for r in found.collect()) == expected
    assert 0 < sum(expected.values()) < len(model.rows(tables_dir, "enrollments"))
    again = jobs.release_anonymous_enrollments(spark, tables_dir, str(tmp_path / "again"))
    assert again.count() == found.count() and again.join(found, "person").isEmpty()


def test_a_secret_that_is_too_long(spark):
    with pytest.raises(ValueError, match="64 bytes"):
        people.pseudonym(people.F.lit("x"), "ab" * 65)
