"""Labelled exports and printable reports, written as distributed CSV datasets.

Each executor writes its own part files; nothing is gathered on the driver.
Fidelity rules for the CSV files:

* a header row carries the display headers, accents included;
* null is written as an unquoted empty field and '' as a quoted empty field
  (``""``), so the two stay apart when read back;
* quotes are doubled, fields with separators or line breaks are quoted, and
  leading or trailing spaces are kept; reading uses ``multiLine``.

Reading back uses the declared schema; a row that does not fit it is put in
quarantine instead of being guessed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matricula import schemas
from matricula.functions.text import as_text
from matricula.plans.lineage import reliable_checkpoint

# Display headers of each export, in table column order.
PARTICIPANT_HEADERS = {
    "participant_id": "ID", "name": "Nombre", "email": "Correo", "phone": "Teléfono",
    "address": "Dirección", "age": "Edad", "gender": "Género", "occupation": "Ocupación",
    "registered_on": "Fecha Registro", "username": "Usuario", "password_hash": "Contraseña",
}
ENROLLMENT_HEADERS = {
    "enrollment_id": "ID Inscripción", "course_id": "ID Curso",
    "participant_id": "ID Participante", "enrolled_on": "Fecha",
}
COURSE_HEADERS = {
    "course_id": "ID", "name": "Nombre", "description": "Descripción",
    "duration_hours": "Duración", "category_id": "ID Categoría",
}

WRITE_OPTIONS = {
    "header": "true", "quote": '"', "escape": '"', "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}
#: One task reads a whole file back, because its fields may hold line breaks.
ROWS_PER_FILE = 1_000_000
# On read an unquoted empty field is null and a quoted one is ''; the null
# token is a control character that never stands alone in a field.
READ_OPTIONS = {
    "header": "true", "quote": '"', "escape": '"', "encoding": "UTF-8", "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "nullValue": "\u0001", "enforceSchema": "false",
}
CORRUPT = "_corrupt_record"


def _participant_columns(include_password_hash: bool) -> list[str]:
    cols = list(PARTICIPANT_HEADERS)
    return cols if include_password_hash else cols[:-1]


def labelled(df: DataFrame, headers: dict[str, str], columns: list[str]) -> DataFrame:
    """Select ``columns`` renamed to their display headers."""
    return df.select(*[F.col(c).alias(headers[c]) for c in columns])


def write_csv(df: DataFrame, path: str) -> None:
    df.write.options(**WRITE_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE).mode("errorifexists").csv(path)


def export_participants(participants: DataFrame, path: str, include_password_hash: bool = False) -> None:
    """Every participant, typed, under the display headers (hash only on request)."""
    write_csv(labelled(participants, PARTICIPANT_HEADERS, _participant_columns(include_password_hash)), path)


def export_enrollments(enrollments: DataFrame, path: str) -> None:
    write_csv(labelled(enrollments, ENROLLMENT_HEADERS, list(ENROLLMENT_HEADERS)), path)


def export_courses(courses: DataFrame, path: str) -> None:
    write_csv(labelled(courses, COURSE_HEADERS, list(COURSE_HEADERS)), path)


def as_report(df: DataFrame, headers: dict[str, str], columns: list[str], null_text: str) -> DataFrame:
    """Every cell as text (null as ``null_text``) under the display headers."""
    return df.select(*[as_text(c, null_text).alias(headers[c]) for c in columns])


def report_participants(participants: DataFrame, path: str, include_password_hash: bool = False) -> None:
    cols = _participant_columns(include_password_hash)
    write_csv(as_report(participants, PARTICIPANT_HEADERS, cols, "None"), path)


def report_enrollments(enrollments: DataFrame, path: str) -> None:
    write_csv(as_report(enrollments, ENROLLMENT_HEADERS, list(ENROLLMENT_HEADERS), ""), path)


def report_courses(courses: DataFrame, path: str) -> None:
    write_csv(as_report(courses, COURSE_HEADERS, list(COURSE_HEADERS), "None"), path)


def _header_schema(schema: T.StructType, headers: dict[str, str], as_text_only: bool) -> T.StructType:
    return T.StructType([
        T.StructField(headers[f.name], T.StringType() if as_text_only else f.dataType, True)
        for f in schema.fields if f.name in headers
    ])


def read_labelled(
    spark: SparkSession, path: str, schema: T.StructType, headers: dict[str, str],
    columns: list[str], as_text_only: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Read an export back with the declared types and engine column names.

    Returns (rows that fit the schema, quarantined raw lines).
    """
    declared = _header_schema(T.StructType([f for f in schema.fields if f.name in columns]), headers,
                              as_text_only)
    with_corrupt = T.StructType(declared.fields + [T.StructField(CORRUPT, T.StringType(), True)])
    raw = (spark.read.schema(with_corrupt).options(**READ_OPTIONS)
           .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", CORRUPT).csv(path))
    # Spark refuses queries on the corrupt-record column of a raw file, so the
    # parsed rows are saved once as a table and split from there.
    parsed = reliable_checkpoint(raw.select(
        *[F.col(headers[c]).alias(c) for c in columns], F.col(CORRUPT)))
    good = parsed.where(F.col(CORRUPT).isNull()).select(*columns)
    bad = parsed.where(F.col(CORRUPT).isNotNull()).select(CORRUPT)
    return good, bad


def all_readable(rows: DataFrame, unreadable: DataFrame) -> DataFrame:
    """``rows``, if every line of the export could be read; else an error that shows one."""
    if damaged := unreadable.head(1):
        raise ValueError(f"the export holds lines that don't fit its columns, such as {damaged[0][0]!r}")
    return rows


def read_participant_export(spark: SparkSession, path: str, include_password_hash: bool = True):
    cols = _participant_columns(include_password_hash)
    return read_labelled(spark, path, schemas.PARTICIPANTS, PARTICIPANT_HEADERS, cols)


def read_enrollment_export(spark: SparkSession, path: str):
    return read_labelled(spark, path, schemas.ENROLLMENTS, ENROLLMENT_HEADERS, list(ENROLLMENT_HEADERS))


def read_course_export(spark: SparkSession, path: str):
    return read_labelled(spark, path, schemas.COURSES, COURSE_HEADERS, list(COURSE_HEADERS))


def read_report(spark: SparkSession, path: str, schema: T.StructType, headers: dict[str, str], columns):
    return all_readable(*read_labelled(spark, path, schema, headers, columns, as_text_only=True))


def restore_participants(
    spark: SparkSession, path: str, out_path: str | None = None, quarantine_path: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Rebuild the participants table from an export that includes password hashes.

    Rows that do not fit the declared types go to ``quarantine_path``; the
    restored table goes to ``out_path``.
    """
    good, bad = read_participant_export(spark, path, include_password_hash=True)
    if out_path is not None:
        good.write.mode("errorifexists").parquet(out_path)
    if quarantine_path is not None:
        bad.write.mode("errorifexists").parquet(quarantine_path)
    return good, bad


EXPORT_PARTICIPANTS_SQL = """
SELECT participant_id, name, email, phone, address, age, gender, occupation, registered_on, username
FROM participants
"""
EXPORT_ENROLLMENTS_SQL = "SELECT enrollment_id, course_id, participant_id, enrolled_on FROM enrollments"
EXPORT_COURSES_SQL = "SELECT course_id, name, description, duration_hours, category_id FROM courses"
RESTORED_PARTICIPANTS_SQL = "SELECT * FROM participants"

REPORT_PARTICIPANTS_SQL = """
SELECT coalesce(CAST(participant_id AS VARCHAR), 'None') AS participant_id, coalesce(name, 'None') AS name,
       coalesce(email, 'None') AS email, coalesce(phone, 'None') AS phone,
       coalesce(address, 'None') AS address, coalesce(CAST(age AS VARCHAR), 'None') AS age,
       coalesce(gender, 'None') AS gender, coalesce(occupation, 'None') AS occupation,
       coalesce(strftime(registered_on, '%Y-%m-%d'), 'None') AS registered_on,
       coalesce(username, 'None') AS username
FROM participants
"""

REPORT_ENROLLMENTS_SQL = """
SELECT coalesce(CAST(enrollment_id AS VARCHAR), '') AS enrollment_id,
       coalesce(CAST(course_id AS VARCHAR), '') AS course_id,
       coalesce(CAST(participant_id AS VARCHAR), '') AS participant_id,
       coalesce(strftime(enrolled_on, '%Y-%m-%d'), '') AS enrolled_on
FROM enrollments
"""

REPORT_COURSES_SQL = """
SELECT coalesce(CAST(course_id AS VARCHAR), 'None') AS course_id, coalesce(name, 'None') AS name,
       coalesce(description, 'None') AS description,
       coalesce(CAST(duration_hours AS VARCHAR), 'None') AS duration_hours,
       coalesce(CAST(category_id AS VARCHAR), 'None') AS category_id
FROM courses
"""
