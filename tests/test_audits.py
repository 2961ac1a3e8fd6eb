"""Audits, request-log parsing, approximations and ids."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import model
from matricula.operators import analytics as ana
from matricula.operators import requests as req
from matricula.operators import validation as val
from matricula.plans.ordering import with_positions
from matricula.sources.tables import read_table

LOGS = ("category_requests", "course_requests", "participant_requests", "enrollment_requests", "login_attempts")


def _logs(spark, tables_dir):
    return {n: read_table(spark, tables_dir, n) for n in LOGS}


def test_required_fields(spark, tables_dir):
    got = {(r["log"], r["seq"]): list(r["missing"]) for r in val.required_fields(_logs(spark, tables_dir)).collect()}
    assert got == model.required_fields(tables_dir)


def test_quarantine(spark, tables_dir):
    got = {tuple(r) for r in req.quarantine_malformed_requests(_logs(spark, tables_dir)).collect()}
    assert got == model.quarantine(tables_dir)


def test_dedupe_stats(spark, tables_dir):
    got = {r["log"]: (r["rows"], r["requests"], r["replayed"], r["late"])
           for r in req.dedupe_request_log(_logs(spark, tables_dir)).collect()}
    assert got == model.dedupe_stats(tables_dir)


def test_duplicate_participant_groups(spark, tables_dir):
    got = {tuple(r) for r in ana.duplicate_participant_groups(read_table(spark, tables_dir, "participants")).collect()}
    assert got == model.duplicate_groups(tables_dir)


def test_username_conflicts_need_another_holder(spark, tables_dir):
    conflicts = val.username_conflicts(read_table(spark, tables_dir, "participant_requests"),
                                       read_table(spark, tables_dir, "participants")).collect()
    assert all(r["holder_id"] != r["participant_id"] for r in conflicts)


def test_frequent_courses_bounds(spark, tables_dir):
    enrollments = read_table(spark, tables_dir, "enrollments")
    exact = Counter(r[0] for r in enrollments.where("course_id IS NOT NULL").select("course_id").collect())
    total = sum(exact.values())
    got = {r["course_id"]: r["estimate"] for r in
           ana.frequent_courses(enrollments.repartition(7)).collect()}
    for course, count in exact.items():
        if count >= 0.01 * total:
            assert course in got
    for course, estimate in got.items():
        assert exact[course] >= 0.009 * total
        assert abs(estimate - exact[course]) <= 0.001 * total


def test_approx_distinct_within_bound(spark, tables_dir):
    tabs = [read_table(spark, tables_dir, n) for n in ("enrollments", "courses", "categories")]
    exact = {r["category_id"]: r["participants"] for r in ana.distinct_participants_by_category(*tabs).collect()}
    approx = {r["category_id"]: r["participants_estimate"] for r in
              ana.approx_distinct_participants_by_category(*tabs).collect()}
    assert exact.keys() == approx.keys()
    for k, v in exact.items():
        assert abs(approx[k] - v) <= 0.05 * v


def test_replay_copies_are_identical(spark, tables_dir):
    out = req.enrollment_request_replay_check(read_table(spark, tables_dir, "enrollment_requests")).collect()
    assert all(r["identical"] for r in out) and all(r["copies"] > 1 for r in out)


def test_constraint_violations_codes(spark, tables_dir):
    tabs = [read_table(spark, tables_dir, n) for n in ("categories", "courses", "participants", "enrollments")]
    codes = {r["violation"] for r in val.constraint_violations(*tabs).collect()}
    assert codes <= {"name_null", "name_too_long", "email_null", "email_too_long", "phone_too_long",
                     "address_too_long", "gender_too_long", "occupation_too_long", "username_too_long",
                     "username_duplicate", "category_unknown", "course_unknown", "participant_unknown"}


def test_form_rule_violations(spark, tables_dir):
    got = {tuple(r) for r in val.form_rule_violations(_logs(spark, tables_dir)).collect()}
    assert got == model.form_rules(tables_dir)


def test_existing_value_conflicts(spark, tables_dir):
    tables = {n: read_table(spark, tables_dir, n) for n in ("categories", "courses", "participants")}
    got = {tuple(r) for r in val.existing_value_conflicts(_logs(spark, tables_dir), tables).collect()}
    assert got == model.existing_conflicts(tables_dir)


def test_new_enrollment_pairs(spark, tables_dir):
    out = val.new_enrollment_pairs(read_table(spark, tables_dir, "enrollment_requests"),
                                   read_table(spark, tables_dir, "enrollments"))
    got = {(r["participant_id"], r["course_id"]): (r["first_seq"], r["requests"]) for r in out.collect()}
    assert got == model.new_pairs(tables_dir)


def test_small_and_distributed_paths_agree(spark, tables_dir):
    from functools import reduce

    from pyspark.sql import DataFrame

    logs = _logs(spark, tables_dir)
    arrivals = reduce(DataFrame.unionByName, [
        log.select(F.lit(n).alias("log"), "seq", F.col(req.time_column(log)).alias("received_at"))
        for n, log in logs.items()]).dropDuplicates(["log", "seq"])
    small = {(r["log"], r["seq"]): r["late"] for r in req.late_requests(arrivals, "received_at", "log").collect()}
    spread = {(r["log"], r["seq"]): r["late"] for r in
              req.late_requests(arrivals, "received_at", "log", num_partitions=5).collect()}
    assert small == spread
    enrollments = read_table(spark, tables_dir, "enrollments")
    order = [F.desc_nulls_last("enrolled_on"), F.asc("enrollment_id")]
    a = {r["enrollment_id"]: r["position"] for r in with_positions(enrollments, order).collect()}
    b = {r["enrollment_id"]: r["position"] for r in with_positions(enrollments, order, num_partitions=6).collect()}
    assert a == b and sorted(a.values()) == list(range(1, len(a) + 1))
