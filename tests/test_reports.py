"""Reports, messages and exports on small tables made up for these tests."""

import datetime as dt

import pytest

from matricula import jobs, schemas
from matricula.operators import analytics as ana
from matricula.operators import dashboard as dash
from matricula.operators import requests as req
from matricula.operators.messages import rejection_messages
from matricula.sources import exports
from matricula.sources.tables import read_table
from matricula.streaming import jobs as streams


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def enrollments(spark, *pairs):
    return spark.createDataFrame(
        [(i, c, p, dt.date.fromisoformat(d) if d else None) for i, (c, p, d) in enumerate(pairs)], schemas.ENROLLMENTS)


def test_capacity_report(spark):
    courses = spark.createDataFrame([(1, "A"), (2, "B"), (3, "C")], "course_id long, name string")
    seats = spark.createDataFrame([(1, 2), (2, 0), (9, 5)], "course_id long, capacity int")
    taken = enrollments(spark, (1, 7, None), (1, 7, None), (1, 8, None), (1, None, None), (2, 7, None), (9, 7, None))
    assert rows(ana.course_capacity_report(courses, seats, taken)) == [
        (1, "A", 2, 3, 1.5), (2, "B", 0, 1, None), (3, "C", None, 0, None)]


def test_retention(spark):
    taken = enrollments(spark, (1, 7, "2024-12-30"), (2, 7, "2025-01-02"), (2, 7, "2025-01-09"), (1, 8, "2024-12-01"),
                        (1, None, "2024-12-01"), (1, 9, None), (1, 5, "2025-02-01"))
    assert rows(ana.enrollment_retention(taken)) == [
        ("2024-12", 0, 2, 1.0), ("2024-12", 1, 1, 0.5), ("2025-02", 0, 1, 1.0)]


def test_series_can_stand_in_a_script(spark):
    series = spark.createDataFrame([("s", ["</b>&'", None], [1, 2])], "series string, labels array<string>, values array<long>")
    assert rows(dash.chart_series_json(series)) == [("s", '["\\u003c/b\\u003e\\u0026\\u0027",null]', "[1,2]")]


def test_rejection_messages(spark):
    def log(name, *posts):
        fields = schemas.TABLES[name].names
        return spark.createDataFrame([tuple(p.get(f) for f in fields) for p in posts], schemas.TABLES[name])

    post = {"kind": "register", "received_at": dt.datetime(2025, 1, 1)}
    # Passwords are made up.
    logs = {
        "category_requests": log("category_requests", post | {"seq": 1, "name": " "}, post | {"seq": 2, "name": "x" * 51}),
        "course_requests": log("course_requests", post | {"seq": 1, "name": "N", "description": "", "category_id": "4"}),
        "participant_requests": log("participant_requests", post | {
            "seq": 3, "name": "ANA", "email": "a@b", "phone": "", "username": "u", "password": "made-up"}),
    }
    tables = {
        "categories": spark.createDataFrame([(1, "A", None)], schemas.CATEGORIES),
        "courses": spark.createDataFrame([], schemas.COURSES),
        "participants": spark.createDataFrame(
            [(1, "ana", "x", "1", None, None, None, None, None, None, None)], schemas.PARTICIPANTS),
    }
    found = rejection_messages(logs, tables)
    assert rows(found.select("log", "seq", "message")) == [
        ("category_requests", 1, "El nombre de la categoría es obligatorio."),
        ("category_requests", 2, "name_too_long"),
        ("course_requests", 1, "La descripción es obligatoria. La categoría seleccionada no es válida."),
        ("participant_requests", 3, "El teléfono es obligatorio. Ya existe un participante con ese nombre completo."),
    ]
    form = found.where("log = 'participant_requests'").head()["form"]
    assert form["name"] == "ANA" and "made-up" not in form.values() and "password" not in form


def test_empty_log_is_audited(spark):
    empty = spark.createDataFrame([], schemas.CATEGORY_REQUESTS)
    assert rows(req.dedupe_request_log({"category_requests": empty})) == [("category_requests", 0, 0, 0, 0)]


def test_damaged_export_is_an_error(spark, tmp_path):
    header = ",".join(exports.ENROLLMENT_HEADERS.values())
    (tmp_path / "part-0.csv").write_text(f"{header}\n1,2,3,2025-01-01\nnot a number,2,3,2025-01-01\n")  # deliberately damaged
    good, bad = exports.read_enrollment_export(spark, str(tmp_path))
    with pytest.raises(ValueError, match="not a number"):
        exports.all_readable(good, bad)


def test_passwords_are_hashed_strongly_by_default():
    import inspect

    for job in (jobs.hash_passwords, jobs.register_participants, jobs.update_participants, jobs.apply_request_log):
        assert inspect.signature(job).parameters["method"].default.startswith("scrypt:32768")


@pytest.mark.parametrize("late", [False, True])
def test_stop_around_the_last_write_of_a_batch_loses_nothing(spark, tmp_path, data_root, monkeypatch, late):
    tables = f"{data_root}/sf0.001"
    source = str(tmp_path / "source")
    read_table(spark, tables, "enrollment_requests").coalesce(1).write.parquet(source)
    stored = [read_table(spark, tables, n) for n in ("enrollments", "participants", "courses")]
    write = streams.write_batch

    def stop_at_decisions(df, base, batch_id):
        if late or not base.endswith("decisions"):
            write(df, base, batch_id)
        if base.endswith("decisions"):
            raise RuntimeError("stopped")

    def run(name):
        streams.stream_enrollment_requests(spark, source, *stored, str(tmp_path / name), str(tmp_path / f"{name}-progress"))
        return rows(streams.decided_requests(spark, str(tmp_path / name), streams.ENROLL_OUTCOME).drop("errors"))

    whole = run("whole")
    monkeypatch.setattr(streams, "write_batch", stop_at_decisions)
    with pytest.raises(Exception, match="stopped"):
        run("again")
    monkeypatch.setattr(streams, "write_batch", write)
    assert run("again") == whole and any(r[1] == "accepted" for r in whole)
