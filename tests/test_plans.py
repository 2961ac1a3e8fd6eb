"""Physical plans: no all-pairs joins, Python only where the work is Python,
and column pruning down to the Parquet scan."""

import os

import pytest

from matricula import jobs
from matricula.operators import changes as chg

PLAIN_JOBS = [
    "top_courses", "enrollments_by_category", "monthly_enrollments", "dashboard", "chart_series",
    "course_catalog", "enrollment_details", "search_participants", "search_courses", "participant_listing",
    "course_by_id", "required_fields", "constraint_violations", "existing_value_conflicts",
    "missing_references", "new_enrollment_pairs", "username_conflicts", "referenced_parents",
    "distinct_participants_by_category", "duplicate_participant_groups", "participant_enrollment_history",
    "category_monthly_enrollments", "category_course_stats", "participant_by_username",
    "enrollment_request_replay_check", "update_categories", "update_courses", "update_enrollments",
    "delete_courses", "delete_participants",
]
PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def small_dir(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.mark.parametrize("name", PLAIN_JOBS)
def test_no_all_pairs_join_and_no_python(spark, small_dir, name):
    plan = _plan(getattr(jobs, name)(spark, small_dir))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert not any(node in plan for node in PYTHON_NODES)


@pytest.mark.parametrize("name", ["duplicate_enrollment_pairs", "distinct_participants_by_category"])
def test_rare_keys_are_dealt_out_before_they_are_grouped(spark, small_dir, name):
    plan = _plan(getattr(jobs, name)(spark, small_dir))
    assert plan.rindex("REPARTITION_BY_NUM") > plan.rindex("Aggregate")


def test_python_only_for_credentials(spark, small_dir):
    assert "ArrowEvalPython" in _plan(jobs.verify_logins(spark, small_dir))
    assert "ArrowEvalPython" in _plan(jobs.hash_passwords(spark, small_dir))


def test_scans_read_only_needed_columns(spark, small_dir):
    plan = _plan(jobs.top_courses(spark, small_dir))
    assert "ReadSchema: struct<course_id:bigint,participant_id:bigint>" in plan
    assert "enrolled_on" not in plan
    search = _plan(jobs.search_participants(spark, small_dir))
    assert "password_hash" not in search


def test_stored_enrollments_are_read_once_to_decide_requests(spark, tmp_path):
    spark.sql("select 1L as enrollment_id, 7L as participant_id, 3L as course_id").write.parquet(str(tmp_path / "enrolled"))
    requests = spark.sql("""
        select id as seq, 'enroll' as kind, '7' as participant_id, string(2 + id) as course_id, timestamp_seconds(id) as received_at
        from range(3)""")
    decided = chg.decide_enrollments(
        requests, spark.read.parquet(str(tmp_path / "enrolled")), spark.sql("select 7L as participant_id"), spark.sql("select id as course_id from range(4)"))
    assert not any("/enrolled/" in file for file in decided.inputFiles())
    assert [r.errors for r in decided.orderBy("seq").collect()] == [[], ["already_enrolled"], ["course_unknown"]]
