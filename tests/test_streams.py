"""Streams give the batch result whatever the micro-batch boundaries, and resume."""

import os

import pytest
from pyspark.sql import functions as F

from matricula import schemas
from matricula.operators import changes as chg
from matricula.operators import dashboard as dash
from matricula.sources.tables import read_table
from matricula.streaming import jobs as streams


def arrive(spark, tables_dir, name, folder, pieces):
    """Append a table to ``folder`` as ``pieces`` files, in file-row order."""
    rows = read_table(spark, tables_dir, name).withColumn("_pos", F.monotonically_increasing_id())
    marks = sorted(r[0] for r in rows.select("_pos").collect())
    step = max(1, len(marks) // pieces)
    edges = [marks[i] for i in range(0, len(marks), step)][1:]
    lo = None
    for hi in edges + [None]:
        cond = F.lit(True)
        if lo is not None:
            cond &= F.col("_pos") >= lo
        if hi is not None:
            cond &= F.col("_pos") < hi
        rows.where(cond).drop("_pos").coalesce(1).write.mode("append").parquet(folder)
        lo = hi


@pytest.fixture()
def small_dir(data_root):
    return os.path.join(data_root, "sf0.001")


def test_enrollment_stream_equals_batch(spark, tmp_path, small_dir):
    src = str(tmp_path / "src")
    arrive(spark, small_dir, "enrollment_requests", src, 3)
    e, p, c = (read_table(spark, small_dir, n) for n in ("enrollments", "participants", "courses"))
    streams.stream_enrollment_requests(spark, src, e, p, c, str(tmp_path / "sink"), str(tmp_path / "ck"),
                                       files_per_batch=1)
    got = {r["seq"]: (r["status"], r["enrollment_id"], list(r["errors"])) for r in
           streams.decided_requests(spark, str(tmp_path / "sink"), streams.ENROLL_OUTCOME).collect()}
    batch, _ = chg.enroll_participants(read_table(spark, small_dir, "enrollment_requests"), e, p, c)
    want = {r["seq"]: (r["status"], r["enrollment_id"], list(r["errors"])) for r in batch.collect()}
    assert got == want
    # A restart with nothing new changes nothing.
    streams.stream_enrollment_requests(spark, src, e, p, c, str(tmp_path / "sink"), str(tmp_path / "ck"),
                                       files_per_batch=1)
    assert streams.decided_requests(spark, str(tmp_path / "sink"), streams.ENROLL_OUTCOME).count() == len(want)


def test_monthly_stream_equals_batch(spark, tmp_path, small_dir):
    src = str(tmp_path / "src")
    arrive(spark, small_dir, "enrollments", src, 3)
    streams.stream_monthly_enrollments(spark, src, str(tmp_path / "sink"), str(tmp_path / "ck"), files_per_batch=1)
    got = {tuple(r) for r in streams.latest_counts(spark, str(tmp_path / "sink")).collect()}
    want = {tuple(r) for r in dash.monthly_counts(read_table(spark, small_dir, "enrollments")).collect()}
    assert got == want


def test_registration_stream_equals_batch(spark, tmp_path, small_dir):
    src = str(tmp_path / "src")
    arrive(spark, small_dir, "participant_requests", src, 3)
    people = read_table(spark, small_dir, "participants")
    streams.stream_participant_registrations(spark, src, people, str(tmp_path / "sink"), str(tmp_path / "ck"),
                                             method="pbkdf2:sha256:10", files_per_batch=1)
    got = {r["seq"]: (r["status"], r["participant_id"], list(r["errors"])) for r in
           streams.decided_requests(spark, str(tmp_path / "sink"), streams.REGISTER_OUTCOME).collect()}
    batch, _, _ = chg.register_participants(read_table(spark, small_dir, "participant_requests"), people,
                                            method="pbkdf2:sha256:10")
    want = {r["seq"]: (r["status"], r["participant_id"], list(r["errors"])) for r in batch.collect()}
    assert got == want
    added = streams.added_rows(spark, str(tmp_path / "sink"), streams.REGISTER_DECISION, schemas.PARTICIPANTS)
    assert {r["participant_id"] for r in added.collect()} == {v[1] for v in want.values() if v[0] == "accepted"}
    assert added.where("password_hash like 'pbkdf2:sha256:10$%'").count() > 0
    assert "password" not in spark.read.parquet(str(tmp_path / "sink" / "requests")).columns


def test_enrollment_stream_resumes_after_stop(spark, tmp_path, small_dir):
    staged, src = str(tmp_path / "staged"), str(tmp_path / "src")
    arrive(spark, small_dir, "enrollment_requests", staged, 3)
    files = sorted((f for f in os.listdir(staged) if f.endswith(".parquet")),
                   key=lambda f: os.path.getmtime(os.path.join(staged, f)))
    e, p, c = (read_table(spark, small_dir, n) for n in ("enrollments", "participants", "courses"))
    sink, ck = str(tmp_path / "sink"), str(tmp_path / "ck")
    # First run sees the first files only; the rest arrive while the query is stopped.
    for batch_files in (files[:-1], files[-1:]):
        for name in batch_files:
            spark.read.parquet(os.path.join(staged, name)).write.mode("append").parquet(src)
        streams.stream_enrollment_requests(spark, src, e, p, c, sink, ck, files_per_batch=1)
    got = {r["seq"]: (r["status"], r["enrollment_id"], list(r["errors"])) for r in
           streams.decided_requests(spark, sink, streams.ENROLL_OUTCOME).collect()}
    batch, _ = chg.enroll_participants(read_table(spark, small_dir, "enrollment_requests"), e, p, c)
    assert got == {r["seq"]: (r["status"], r["enrollment_id"], list(r["errors"])) for r in batch.collect()}
    added = streams.added_rows(spark, sink, streams.ENROLL_DECISION, schemas.ENROLLMENTS)
    assert added.count() == added.select("enrollment_id").distinct().count()


def arrive_backwards(spark, log, folder):
    """Append a log to ``folder`` as three files, the one with the largest seqs first."""
    low, high = log.approxQuantile("seq", [0.3, 0.6], 0.0)
    for part in (log.where(F.col("seq") > high), log.where((F.col("seq") > low) & (F.col("seq") <= high)),
                 log.where(F.col("seq") <= low)):
        part.coalesce(1).write.mode("append").parquet(folder)


def test_late_enroll_requests_reopen_later_decisions(spark, tmp_path, small_dir):
    e, p, c, log = (read_table(spark, small_dir, n)
                    for n in ("enrollments", "participants", "courses", "enrollment_requests"))
    source, sink = str(tmp_path / "source"), str(tmp_path / "sink")
    arrive_backwards(spark, log, source)
    streams.stream_enrollment_requests(spark, source, e, p, c, sink, str(tmp_path / "progress"), files_per_batch=1)
    want = chg.enroll_participants(log, e, p, c)[0].select("seq", "status", "enrollment_id", "errors").collect()
    got = streams.decided_requests(spark, sink, streams.ENROLL_OUTCOME).drop("enrolled_on").collect()
    assert sorted(got, key=lambda r: r["seq"]) == sorted(want, key=lambda r: r["seq"])
