"""One job per query: ``job(spark, tables_dir) -> DataFrame``.

Each job reads the tables it needs from ``tables_dir`` (a folder with one
Parquet dataset per table, see ``matricula.schemas``) and calls the operators
that do the work.  Jobs that must write data write to a fresh folder under the
cluster's shared checkpoint folder unless an ``out_dir`` is given: exports and
reports return what they wrote, read back; change jobs write the new table
version and return one outcome row per request; snapshot jobs return per-table
counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matricula.operators import admission as adm
from matricula.operators import analytics as ana
from matricula.operators import changes as chg
from matricula.operators import credentials as cred
from matricula.operators import dashboard as dash
from matricula.operators import history as hist
from matricula.operators import listings as lst
from matricula.operators import messages
from matricula.operators import outcomes as outc
from matricula.operators import people as ppl
from matricula.operators import related as rel
from matricula.operators import requests as req
from matricula.operators import validation as val
from matricula import schemas
from matricula.functions.credentials import DEFAULT_METHOD
from matricula.plans import request_log as rlog
from matricula.plans.lineage import fresh_dir, reliable_checkpoint
from matricula.sources import exports as exp
from matricula.sources import snapshots as snap
from matricula.sources.tables import read_table, table_path


def _t(spark: SparkSession, tables_dir: str, *names: str):
    tables = [read_table(spark, tables_dir, n) for n in names]
    return tables[0] if len(tables) == 1 else tables


# Dashboard -----------------------------------------------------------------

def total_courses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dash.total_courses(_t(spark, tables_dir, "courses"))


def total_participants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dash.total_participants(_t(spark, tables_dir, "participants"))


def top_courses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dash.top_courses(*_t(spark, tables_dir, "enrollments", "courses"))


def course_enrollment_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dash.course_enrollment_ranking(*_t(spark, tables_dir, "enrollments", "courses"))


def enrollments_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dash.enrollments_by_category(*_t(spark, tables_dir, "enrollments", "courses", "categories"))


def monthly_enrollments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dash.monthly_enrollments(_t(spark, tables_dir, "enrollments"))


def chart_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dash.chart_series(*_t(spark, tables_dir, "enrollments", "courses", "categories"))


def dashboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dash.dashboard(*_t(spark, tables_dir, "courses", "participants", "enrollments", "categories"))


# Listings and lookups ------------------------------------------------------

def sort_categories(spark: SparkSession, tables_dir: str, order: str = "nombre_asc") -> DataFrame:
    return lst.sort_categories(_t(spark, tables_dir, "categories"), order)


def course_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lst.course_catalog(*_t(spark, tables_dir, "courses", "categories"))


def enrollment_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lst.enrollment_details(*_t(spark, tables_dir, "enrollments", "participants", "courses"))


def newest_enrollments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lst.newest_enrollments(*_t(spark, tables_dir, "enrollments", "participants", "courses"))


def search_participants(spark: SparkSession, tables_dir: str, term: str = "") -> DataFrame:
    """Participants matching ``term``; the page's default empty term lists everyone."""
    return lst.search_participants(_t(spark, tables_dir, "participants"), term)


def search_courses(spark: SparkSession, tables_dir: str, term: str = "") -> DataFrame:
    """Catalog rows matching ``term``; the page's default empty term lists every course."""
    return lst.search_courses(*_t(spark, tables_dir, "courses", "categories"), term)


def participant_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lst.participant_listing(_t(spark, tables_dir, "participants"))


def participant_options(spark: SparkSession, tables_dir: str, current_id: int | None = None) -> DataFrame:
    return lst.participant_options(_t(spark, tables_dir, "participants"), current_id)


def course_options(spark: SparkSession, tables_dir: str, current_id: int | None = None) -> DataFrame:
    return lst.course_options(_t(spark, tables_dir, "courses"), current_id)


def category_options(spark: SparkSession, tables_dir: str, current_id: int | None = None) -> DataFrame:
    return lst.category_options(_t(spark, tables_dir, "categories"), current_id)


def course_by_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lst.course_by_id(*_t(spark, tables_dir, "course_requests", "courses"))


def category_by_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lst.category_by_id(*_t(spark, tables_dir, "category_requests", "categories"))


def participant_by_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lst.participant_by_id(*_t(spark, tables_dir, "participant_requests", "participants"))


def enrollment_by_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lst.enrollment_by_id(*_t(spark, tables_dir, "enrollment_requests", "enrollments"))


# Request logs -----------------------------------------------------------------

def _logs(spark: SparkSession, tables_dir: str, names=None) -> dict[str, DataFrame]:
    return {n: read_table(spark, tables_dir, n) for n in (names or req.LOGS)}


def _tables(spark: SparkSession, tables_dir: str, names=None) -> dict[str, DataFrame]:
    return {n: read_table(spark, tables_dir, n)
            for n in (names or ("categories", "courses", "participants", "enrollments"))}


def _out(spark: SparkSession, out_dir: str | None, label: str) -> str:
    return out_dir or fresh_dir(spark, label)


def dedupe_request_log(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes each log without replayed copies, ordered by seq; returns the per-log report."""
    return req.dedupe_request_log(_logs(spark, tables_dir), _out(spark, out_dir, "deduped-logs"))


def quarantine_malformed_requests(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    target = _out(spark, out_dir, "quarantine")
    req.quarantine_malformed_requests(_logs(spark, tables_dir, list(req.CHECKED_FIELDS)), target)
    return spark.read.parquet(f"{target}/quarantine")


def enrollment_request_replay_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return req.enrollment_request_replay_check(_t(spark, tables_dir, "enrollment_requests"))


# Audits -------------------------------------------------------------------------

def required_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    return val.required_fields(_logs(spark, tables_dir))


def constraint_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return val.constraint_violations(*_t(spark, tables_dir, "categories", "courses", "participants", "enrollments"))


def form_rule_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return val.form_rule_violations(_logs(spark, tables_dir))


def existing_value_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return val.existing_value_conflicts(_logs(spark, tables_dir), _tables(spark, tables_dir))


def missing_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    return val.missing_references(*_t(spark, tables_dir, "courses", "categories", "enrollments", "participants"))


def new_enrollment_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return val.new_enrollment_pairs(*_t(spark, tables_dir, "enrollment_requests", "enrollments"))


def username_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return val.username_conflicts(*_t(spark, tables_dir, "participant_requests", "participants"))


def referenced_parents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return val.referenced_parents(*_t(spark, tables_dir, "categories", "courses", "participants", "enrollments"))


# Analyses -----------------------------------------------------------------------

def distinct_participants_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ana.distinct_participants_by_category(*_t(spark, tables_dir, "enrollments", "courses", "categories"))


def approx_distinct_participants_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ana.approx_distinct_participants_by_category(
        *_t(spark, tables_dir, "enrollments", "courses", "categories"))


def duplicate_participant_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ana.duplicate_participant_groups(_t(spark, tables_dir, "participants"))


def duplicate_enrollment_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ana.duplicate_enrollment_pairs(_t(spark, tables_dir, "enrollments"))


def participant_enrollment_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ana.participant_enrollment_history(*_t(spark, tables_dir, "participants", "enrollments"))


def course_monthly_enrollments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ana.course_monthly_enrollments(_t(spark, tables_dir, "enrollments"))


def category_monthly_enrollments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ana.category_monthly_enrollments(*_t(spark, tables_dir, "enrollments", "courses", "categories"))


def category_course_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ana.category_course_stats(*_t(spark, tables_dir, "courses", "categories"))


def frequent_courses_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ana.frequent_courses(_t(spark, tables_dir, "enrollments"))


# Logins and credentials ---------------------------------------------------------

def participant_by_username(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cred.participant_by_username(*_t(spark, tables_dir, "login_attempts", "participants"))


def verify_logins(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cred.verify_logins(*_t(spark, tables_dir, "login_attempts", "participants"))


def failed_login_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cred.failed_login_summary(*_t(spark, tables_dir, "login_attempts", "participants"))


def hash_passwords(spark: SparkSession, tables_dir: str, method: str = DEFAULT_METHOD) -> DataFrame:
    return cred.hash_passwords(_t(spark, tables_dir, "participant_requests"), method)


def clean_usernames(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    cleared, table = cred.clean_usernames(_t(spark, tables_dir, "participants"))
    table.write.parquet(_out(spark, out_dir, "participants-clean-usernames"))
    return cleared


# Batch changes ------------------------------------------------------------------

def _write_table(spark: SparkSession, table: DataFrame, out_dir: str | None, label: str) -> str:
    target = _out(spark, out_dir, label)
    table.write.parquet(target)
    return target


def register_categories(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    outcomes, table, rejected = chg.register_categories(*_t(spark, tables_dir, "category_requests", "categories"))
    rejected.write.parquet(_write_table(spark, table, out_dir, "categories-registered") + "-rejected")
    return outcomes


def register_courses(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    outcomes, table, rejected = chg.register_courses(
        *_t(spark, tables_dir, "course_requests", "courses", "categories"))
    rejected.write.parquet(_write_table(spark, table, out_dir, "courses-registered") + "-rejected")
    return outcomes


def register_participants(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None,
    as_of: str | None = None, method: str = DEFAULT_METHOD,
) -> DataFrame:
    outcomes, table, rejected = chg.register_participants(
        *_t(spark, tables_dir, "participant_requests", "participants"), as_of=as_of, method=method)
    target = _write_table(spark, table, out_dir, "participants-registered")
    rejected.write.parquet(target + "-rejected")
    return outcomes


def enroll_participants(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, as_of: str | None = None
) -> DataFrame:
    outcomes, table = chg.enroll_participants(
        *_t(spark, tables_dir, "enrollment_requests", "enrollments", "participants", "courses"), as_of=as_of)
    _write_table(spark, table, out_dir, "enrollments-enrolled")
    return outcomes


def update_categories(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    outcomes, table = chg.update_categories(*_t(spark, tables_dir, "category_requests", "categories"))
    _write_table(spark, table, out_dir, "categories-updated")
    return outcomes


def update_courses(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    outcomes, table = chg.update_courses(*_t(spark, tables_dir, "course_requests", "courses", "categories"))
    _write_table(spark, table, out_dir, "courses-updated")
    return outcomes


def update_participants(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, method: str = DEFAULT_METHOD
) -> DataFrame:
    outcomes, table = chg.update_participants(
        *_t(spark, tables_dir, "participant_requests", "participants"), method=method)
    _write_table(spark, table, out_dir, "participants-updated")
    return outcomes


def update_enrollments(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    outcomes, table = chg.update_enrollments(
        *_t(spark, tables_dir, "enrollment_requests", "enrollments", "participants", "courses"))
    _write_table(spark, table, out_dir, "enrollments-updated")
    return outcomes


def delete_categories(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    outcomes, table = chg.delete_categories(*_t(spark, tables_dir, "category_requests", "categories", "courses"))
    _write_table(spark, table, out_dir, "categories-deleted")
    return outcomes


def delete_courses(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    outcomes, table = chg.delete_courses(*_t(spark, tables_dir, "course_requests", "courses", "enrollments"))
    _write_table(spark, table, out_dir, "courses-deleted")
    return outcomes


def delete_participants(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    outcomes, table = chg.delete_participants(
        *_t(spark, tables_dir, "participant_requests", "participants", "enrollments"))
    _write_table(spark, table, out_dir, "participants-deleted")
    return outcomes


def delete_enrollments(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    outcomes, table = chg.delete_enrollments(*_t(spark, tables_dir, "enrollment_requests", "enrollments"))
    _write_table(spark, table, out_dir, "enrollments-deleted")
    return outcomes


def admit_unique_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    requests, participants = _t(spark, tables_dir, "participant_requests", "participants")
    _, _, candidate_keys = chg.participant_candidates(requests, participants, form_rules=False)
    return adm.admit_unique_requests(candidate_keys)


def assign_ids(spark: SparkSession, tables_dir: str, last_id: int | None = None) -> DataFrame:
    requests, participants = _t(spark, tables_dir, "participant_requests", "participants")
    rows = req.requests_of(requests, "register").select("seq")
    start = adm.max_id(participants, "participant_id") if last_id is None else last_id
    return adm.assign_ids(rows, start, "new_id").select("seq", "new_id")


# Exports, reports and snapshots -----------------------------------------------------

def export_participants(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, include_password_hash: bool = False
) -> DataFrame:
    """Writes the participant export (CSV with display headers) and returns it read back."""
    target = _out(spark, out_dir, "export-participants")
    exp.export_participants(_t(spark, tables_dir, "participants"), target, include_password_hash)
    return exp.all_readable(*exp.read_participant_export(spark, target, include_password_hash))


def export_enrollments(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    target = _out(spark, out_dir, "export-enrollments")
    exp.export_enrollments(_t(spark, tables_dir, "enrollments"), target)
    return exp.all_readable(*exp.read_enrollment_export(spark, target))


def export_courses(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    target = _out(spark, out_dir, "export-courses")
    exp.export_courses(_t(spark, tables_dir, "courses"), target)
    return exp.all_readable(*exp.read_course_export(spark, target))


def report_participants(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, include_password_hash: bool = False
) -> DataFrame:
    target = _out(spark, out_dir, "report-participants")
    exp.report_participants(_t(spark, tables_dir, "participants"), target, include_password_hash)
    cols = list(exp.PARTICIPANT_HEADERS)[: 11 if include_password_hash else 10]
    return exp.read_report(spark, target, schemas.PARTICIPANTS, exp.PARTICIPANT_HEADERS, cols)


def report_enrollments(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    target = _out(spark, out_dir, "report-enrollments")
    exp.report_enrollments(_t(spark, tables_dir, "enrollments"), target)
    return exp.read_report(spark, target, schemas.ENROLLMENTS, exp.ENROLLMENT_HEADERS,
                           list(exp.ENROLLMENT_HEADERS))


def report_courses(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    target = _out(spark, out_dir, "report-courses")
    exp.report_courses(_t(spark, tables_dir, "courses"), target)
    return exp.read_report(spark, target, schemas.COURSES, exp.COURSE_HEADERS, list(exp.COURSE_HEADERS))


def write_snapshot(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes a verified copy of the four tables to a new folder; returns per-table counts."""
    names = ("categories", "courses", "participants", "enrollments")
    sources = {n: table_path(spark, tables_dir, n) for n in names}
    return snap.write_snapshot(_tables(spark, tables_dir), _out(spark, out_dir, "snapshot"), sources)


def request_outcome_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    logs = _logs(spark, tables_dir, ("category_requests", "course_requests", "participant_requests",
                                     "enrollment_requests"))
    return outc.request_outcome_summary(logs, _tables(spark, tables_dir))


def apply_request_log(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, segments: int = 2,
    method: str = DEFAULT_METHOD, as_of: str | None = None,
) -> DataFrame:
    """Applies the four logs in order of arrival; rerun with the same ``out_dir`` to resume."""
    logs = _logs(spark, tables_dir, rlog.LOGS)
    return rlog.apply_request_log(spark, _tables(spark, tables_dir), logs, _out(spark, out_dir, "applied-log"),
                                  segments=segments, method=method, as_of=as_of)


def _decided_logs(spark: SparkSession, tables_dir: str):
    """The four tables, their logs and the decisions about all requests."""
    tables, logs = _tables(spark, tables_dir), _logs(spark, tables_dir, rlog.LOGS)
    return tables, logs, rlog.decide_requests(tables, logs)


def course_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version each course has had, as the request logs changed it."""
    tables, logs, decisions = _decided_logs(spark, tables_dir)
    return hist.course_history(tables["courses"], logs["course_requests"], decisions)


def enrollments_with_course_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored enrollment with its course as it stood on the enrollment date."""
    return hist.enrollments_with_course_version(_t(spark, tables_dir, "enrollments"), course_history(spark, tables_dir))


def snapshot_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored value that the request logs change, before and after."""
    tables, logs, decisions = _decided_logs(spark, tables_dir)
    changes = {name: rlog.changed_rows(name, logs[log], decisions, method=None) for name, log in rlog.LOG_OF.items()}
    return hist.snapshot_differences(tables, changes)


def related_courses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every course the five courses that share most of its participants."""
    return rel.related_courses(*_t(spark, tables_dir, "enrollments", "courses"))


def merge_duplicate_participants(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes ``participants`` and ``enrollments`` after the merge; returns one row per person."""
    target = _out(spark, out_dir, "merged-participants")
    participants, enrollments = _t(spark, tables_dir, "participants", "enrollments")
    merged = reliable_checkpoint(ppl.merged_participants(participants))
    merged.drop("merged_ids").write.parquet(f"{target}/participants")
    ppl.moved_enrollments(enrollments, merged).write.parquet(f"{target}/enrollments")
    moved = read_table(spark, target, "enrollments")
    return ppl.with_enrollment_counts(merged.drop("password_hash"), moved)


def release_anonymous_enrollments(spark: SparkSession, tables_dir: str, out_dir: str | None = None, k: int = 5,
                                  secret: str | None = None) -> DataFrame:
    """Writes the released rows as a dataset of their own and returns it."""
    released = ppl.anonymous_enrollments(*_t(spark, tables_dir, "enrollments", "participants"), k=k, secret=secret)
    return spark.read.parquet(_write_table(spark, released, out_dir, "anonymous-enrollments"))


def monthly_enrollment_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ana.monthly_enrollment_growth(_t(spark, tables_dir, "enrollments"))


def dormant_participants(spark: SparkSession, tables_dir: str, months: int = 12) -> DataFrame:
    return ana.dormant_participants(*_t(spark, tables_dir, "participants", "enrollments"), months=months)


def course_capacity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ana.course_capacity_report(*_t(spark, tables_dir, "courses", "course_capacities", "enrollments"))


def enrollment_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ana.enrollment_retention(_t(spark, tables_dir, "enrollments"))


def chart_series_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dash.chart_series_json(chart_series(spark, tables_dir))


def rejection_messages(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes each message with its form values and codes; returns log, seq and message."""
    logs = _logs(spark, tables_dir, tuple(messages.MESSAGES))
    tables = dict(zip(("categories", "courses", "participants"), _t(spark, tables_dir, "categories", "courses", "participants")))
    target = _write_table(spark, messages.rejection_messages(logs, tables), out_dir, "rejection-messages")
    return spark.read.parquet(target).select("log", "seq", "message")
