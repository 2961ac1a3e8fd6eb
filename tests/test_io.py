"""Exports, reports, restores, snapshots, count upserts and the JDBC loader."""

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from matricula import schemas
from matricula.operators import counts
from matricula.sources import exports
from matricula.sources.tables import read_table


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture()
def odd_people(spark):
    # Made-up participants with quotes, separators, line breaks, blanks and nulls.
    return spark.createDataFrame([
        (1, 'Ana "la" Ruiz', "a@x.org", "", None, 0, "Femenino", " lead", dt.date(2024, 2, 29), "", "h$1"),
        (2, "Luz,\nQuiñones", "l@x.org", None, "", -3, None, "trail ", None, None, None),
        (3, "Sam", "s@x.org", "555", "Calle 1; piso 2", None, "Otro", "", dt.date(2024, 1, 1), "sam", ""),
    ], schemas.PARTICIPANTS)


def test_export_round_trip(spark, tmp_path, odd_people):
    path = str(tmp_path / "people")
    exports.export_participants(odd_people, path, include_password_hash=True)
    header = open([os.path.join(path, f) for f in sorted(os.listdir(path)) if f.startswith("part-")][0],
                  encoding="utf-8").readline().strip()
    assert header.startswith("ID,Nombre,Correo,Teléfono,Dirección,Edad,Género,Ocupación,Fecha Registro")
    back, bad = exports.read_participant_export(spark, path, include_password_hash=True)
    assert _rows(back) == _rows(odd_people) and bad.count() == 0
    path2 = str(tmp_path / "people-no-hash")
    exports.export_participants(odd_people, path2)
    back2, _ = exports.read_participant_export(spark, path2, include_password_hash=False)
    assert "password_hash" not in back2.columns


def test_exports_are_cut_into_files(spark, tmp_path, odd_people, monkeypatch):
    monkeypatch.setattr(exports, "ROWS_PER_FILE", 1)
    people = odd_people.coalesce(1)
    exports.export_participants(people, str(tmp_path / "people"))
    assert len(list((tmp_path / "people").glob("*.csv"))) == people.count() > 1


def test_enrollment_export_is_cut_into_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(exports, "ROWS_PER_FILE", 2)
    rows = [(i, 1, i, None) for i in range(5)]
    enrollments = spark.createDataFrame(rows, schemas.TABLES["enrollments"]).coalesce(1)
    exports.export_enrollments(enrollments, str(tmp_path / "export"))
    assert len(list((tmp_path / "export").glob("*.csv"))) == 3
    assert {tuple(r) for r in exports.all_readable(*exports.read_enrollment_export(spark, str(tmp_path / "export"))).collect()} == set(rows)


def test_reports_as_text(spark, tmp_path, odd_people):
    path = str(tmp_path / "report")
    exports.report_participants(odd_people, path)
    back = exports.read_report(spark, path, schemas.PARTICIPANTS, exports.PARTICIPANT_HEADERS,
                               list(exports.PARTICIPANT_HEADERS)[:10])
    row = {r["participant_id"]: r for r in back.collect()}
    assert row["2"]["phone"] == "None" and row["1"]["phone"] == "" and row["2"]["age"] == "-3"
    assert row["1"]["registered_on"] == "2024-02-29"
    enr = spark.createDataFrame([(1, None, 2, None)], schemas.ENROLLMENTS)
    epath = str(tmp_path / "enr")
    exports.report_enrollments(enr, epath)
    got = exports.read_report(spark, epath, schemas.ENROLLMENTS, exports.ENROLLMENT_HEADERS,
                              list(exports.ENROLLMENT_HEADERS)).first()
    assert tuple(got) == ("1", "", "2", "")


def test_restore_quarantines_bad_rows(spark, tmp_path, odd_people):
    path = str(tmp_path / "export")
    exports.export_participants(odd_people, path, include_password_hash=True)
    # A made-up damaged line appended to the export: its age is not a number.
    with open(os.path.join(path, "part-99999-damaged.csv"), "w", encoding="utf-8") as fh:
        fh.write("ID,Nombre,Correo,Teléfono,Dirección,Edad,Género,Ocupación,Fecha Registro,Usuario,Contraseña\n")
        fh.write("9,X,x@x.org,,,not-a-number,,,,,\n")
    good, bad = exports.restore_participants(spark, path, str(tmp_path / "restored"), str(tmp_path / "bad"))
    assert _rows(good) == _rows(odd_people)
    assert bad.count() == 1


def test_upsert_is_idempotent(spark, tmp_path, data_root):
    enrollments = read_table(spark, os.path.join(data_root, "odd"), "enrollments")
    early = F.coalesce(F.col("enrolled_on") < F.lit(dt.date(2025, 7, 1)), F.lit(False))
    table_dir = str(tmp_path / "counts")
    counts.create_count_table(spark, table_dir, counts.course_counts(enrollments.where(early)))
    once = _rows(counts.upsert_course_counts(spark, table_dir, enrollments.where(~early)))
    twice = _rows(counts.upsert_course_counts(spark, table_dir, enrollments.where(~early)))
    assert once == twice == _rows(counts.course_counts(enrollments))
