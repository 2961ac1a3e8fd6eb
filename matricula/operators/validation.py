"""Audits of requests and stored tables: blank mandatory fields, declared
limits, browser-only form rules, clashes with stored values, dangling foreign
keys, new enrollment pairs, username clashes and delete blockers.

Every clash check is an equi-join on a folded key (case and accents ignored),
never a join on ORed conditions, so Spark can hash-partition both sides.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matricula.functions.text import error_list, fold, is_blank, length_over, parse_int, strip_text
from matricula.operators.requests import requests_of
from matricula.schemas import LIMITS

# Mandatory form fields per (log, kind).
MANDATORY = [
    ("category_requests", ("register",), ["name"]),
    ("course_requests", ("register",), ["name", "description", "category_id"]),
    ("participant_requests", ("register", "update"), ["name", "email", "phone"]),
]


def required_fields(logs: dict[str, DataFrame]) -> DataFrame:
    """(log, seq, missing): requests with blank mandatory fields, in field order."""
    parts = []
    for log_name, kinds, fields in MANDATORY:
        reqs = requests_of(logs[log_name], *kinds)
        missing = error_list(*[(is_blank(f), f) for f in fields])
        parts.append(
            reqs.select(F.lit(log_name).alias("log"), "seq", missing.alias("missing"))
            .where(F.size("missing") > 0)
        )
    return reduce(DataFrame.unionByName, parts)


def _dangling(child: DataFrame, child_id: str, key: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Child rows whose non-null ``key`` names no parent row."""
    parents = parent.select(F.col(parent_key).alias(key))
    return child.where(F.col(key).isNotNull()).join(parents, key, "left_anti").select(child_id, key)


def constraint_violations(
    categories: DataFrame, courses: DataFrame, participants: DataFrame, enrollments: DataFrame
) -> DataFrame:
    """(table, row_id, violation) for every broken limit, duplicate username or dangling key."""
    out = []

    def column_rules(df: DataFrame, table: str, id_col: str, not_null: list[str]) -> None:
        checks = [(F.col(c).isNull(), f"{c}_null") for c in not_null]
        checks += [(length_over(c, n), f"{c}_too_long") for c, n in LIMITS[table].items()]
        out.append(
            df.select(F.lit(table).alias("table"), F.col(id_col).alias("row_id"),
                      F.explode(error_list(*checks)).alias("violation"))
        )

    column_rules(categories, "categories", "category_id", ["name"])
    column_rules(courses, "courses", "course_id", ["name"])
    column_rules(participants, "participants", "participant_id", ["name", "email"])

    def fk(child, table, child_id, key, parent, parent_key, code):
        out.append(_dangling(child, child_id, key, parent, parent_key).select(
            F.lit(table).alias("table"), F.col(child_id).alias("row_id"), F.lit(code).alias("violation")))

    fk(courses, "courses", "course_id", "category_id", categories, "category_id", "category_unknown")
    fk(enrollments, "enrollments", "enrollment_id", "course_id", courses, "course_id", "course_unknown")
    fk(enrollments, "enrollments", "enrollment_id", "participant_id", participants, "participant_id",
       "participant_unknown")

    holders = participants.where(F.col("username").isNotNull()).select(
        "participant_id", fold("username").alias("_key"))
    shared = holders.groupBy("_key").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    out.append(holders.join(shared, "_key", "left_semi").select(
        F.lit("participants").alias("table"), F.col("participant_id").alias("row_id"),
        F.lit("username_duplicate").alias("violation")))
    return reduce(DataFrame.unionByName, out)


EMAIL_SHAPE = (
    r"^[A-Za-z0-9.!#$%&'*+/=?^_`{|}~-]+@"
    r"[A-Za-z0-9](?:[A-Za-z0-9-]{0,61}[A-Za-z0-9])?(?:\.[A-Za-z0-9](?:[A-Za-z0-9-]{0,61}[A-Za-z0-9])?)*$"
)
# The gender choices the registration form offers.
GENDERS = ["Masculino", "Femenino", "Otro"]


def form_rule_violations(logs: dict[str, DataFrame]) -> DataFrame:
    """(log, seq, rule) for the rules the web forms check only in the browser."""
    people = requests_of(logs["participant_requests"], "register", "update")
    email = F.coalesce(strip_text("email"), F.lit(""))
    gender = F.coalesce(strip_text("gender"), F.lit(""))
    register = F.col("kind") == "register"
    person_rules = error_list(
        (~email.rlike(EMAIL_SHAPE), "email_shape"),
        (register & F.coalesce(strip_text("age").rlike("^-0*[1-9][0-9]*$"), F.lit(False)), "age_negative"),
        (register & ~gender.isin(*GENDERS), "gender_not_listed"),
    )
    parts = [
        people.select(F.lit("participant_requests").alias("log"), "seq", F.explode(person_rules).alias("rule")),
        requests_of(logs["category_requests"], "register").where(is_blank("description")).select(
            F.lit("category_requests").alias("log"), "seq", F.lit("description_required").alias("rule")),
        requests_of(logs["course_requests"], "update").where(is_blank("duration_hours")).select(
            F.lit("course_requests").alias("log"), "seq", F.lit("duration_required").alias("rule")),
    ]
    return reduce(DataFrame.unionByName, parts)


# Fields of registration requests checked against the same stored column.
CONFLICT_FIELDS = [
    ("category_requests", "categories", ["name"]),
    ("course_requests", "courses", ["name"]),
    ("participant_requests", "participants", ["name", "email", "phone", "username"]),
]


def existing_value_conflicts(logs: dict[str, DataFrame], tables: dict[str, DataFrame]) -> DataFrame:
    """(log, seq, field, matches) for registration values already stored."""
    parts = []
    for log_name, table_name, fields in CONFLICT_FIELDS:
        def entries(rows: DataFrame, value, *columns: str) -> DataFrame:
            """One row per field with its comparison key, from a single scan."""
            keys = F.array(*[F.struct(F.lit(f).alias("field"), value(f).alias("_key")) for f in fields])
            return rows.select(*columns, F.explode(keys).alias("k")).select(*columns, "k.field", "k._key").where("_key is not null")

        def typed(field: str):
            text = F.coalesce(strip_text(field), F.lit(""))
            return fold(F.nullif(text, F.lit("")) if field == "username" else text)

        asked = entries(requests_of(logs[log_name], "register"), typed, "seq")
        stored = entries(tables[table_name], fold).join(asked.select("field", "_key").distinct(), ["field", "_key"], "left_semi")
        counts = stored.groupBy("field", "_key").agg(F.count(F.lit(1)).alias("matches"))
        parts.append(asked.join(counts, ["field", "_key"]).select(F.lit(log_name).alias("log"), "seq", "field", "matches"))
    return reduce(DataFrame.unionByName, parts)


def missing_references(
    courses: DataFrame, categories: DataFrame, enrollments: DataFrame, participants: DataFrame
) -> DataFrame:
    """(child_table, row_id, column, missing_id) for every dangling foreign key."""
    checks = [
        (courses, "courses", "course_id", "category_id", categories, "category_id"),
        (enrollments, "enrollments", "enrollment_id", "course_id", courses, "course_id"),
        (enrollments, "enrollments", "enrollment_id", "participant_id", participants, "participant_id"),
    ]
    return reduce(DataFrame.unionByName, [
        _dangling(child, cid, key, parent, pkey).select(
            F.lit(table).alias("child_table"), F.col(cid).alias("row_id"),
            F.lit(key).alias("column"), F.col(key).alias("missing_id"))
        for child, table, cid, key, parent, pkey in checks
    ])


def enroll_pairs(enrollment_requests: DataFrame) -> DataFrame:
    """Enroll requests with their ids parsed (null when not an integer)."""
    return requests_of(enrollment_requests, "enroll").select(
        "seq", "received_at",
        parse_int("participant_id").alias("participant_id"),
        parse_int("course_id").alias("course_id"),
    )


def new_enrollment_pairs(enrollment_requests: DataFrame, enrollments: DataFrame) -> DataFrame:
    """Requested (participant, course) pairs that no stored enrollment holds yet."""
    asked = enroll_pairs(enrollment_requests).where(
        F.col("participant_id").isNotNull() & F.col("course_id").isNotNull()
    ).groupBy("participant_id", "course_id").agg(
        F.min("seq").alias("first_seq"), F.count(F.lit(1)).alias("requests"))
    pair = ["participant_id", "course_id"]
    # Filter the enrollments to the asked pairs first (a broadcast semi join when
    # the batch is small), then drop those pairs: the full table is never shuffled.
    held = enrollments.select(*pair).join(asked.select(*pair), pair, "left_semi").distinct()
    return asked.join(held, pair, "left_anti")


def username_conflicts(participant_requests: DataFrame, participants: DataFrame) -> DataFrame:
    """Edits whose new username is already held by another participant."""
    edits = requests_of(participant_requests, "update").select(
        "seq", "participant_id", F.coalesce(strip_text("username"), F.lit("")).alias("username"))
    current = participants.select("participant_id", F.coalesce("username", F.lit("")).alias("_current"))
    checked = edits.join(current, "participant_id").where(
        (F.col("username") != "") & (F.col("username") != F.col("_current"))
    ).withColumn("_key", fold("username"))
    holders = participants.where(F.col("username").isNotNull()).select(
        F.col("participant_id").alias("holder_id"), fold("username").alias("_key"))
    return checked.join(holders, "_key").where(F.col("holder_id") != F.col("participant_id")).select(
        "seq", "participant_id", "username", "holder_id")


def referenced_parents(
    categories: DataFrame, courses: DataFrame, participants: DataFrame, enrollments: DataFrame
) -> DataFrame:
    """(parent_table, parent_id, children, referenced) for every category, course and participant."""
    def count_children(parent, pkey, child, ckey, table):
        kids = child.where(F.col(ckey).isNotNull()).groupBy(F.col(ckey).alias(pkey)).agg(
            F.count(F.lit(1)).alias("_n"))
        return parent.select(pkey).join(kids, pkey, "left").select(
            F.lit(table).alias("parent_table"), F.col(pkey).alias("parent_id"),
            F.coalesce("_n", F.lit(0)).cast("long").alias("children"),
            (F.coalesce("_n", F.lit(0)) > 0).alias("referenced"))

    return reduce(DataFrame.unionByName, [
        count_children(categories, "category_id", courses, "category_id", "categories"),
        count_children(courses, "course_id", enrollments, "course_id", "courses"),
        count_children(participants, "participant_id", enrollments, "participant_id", "participants"),
    ])


MISSING_REFERENCES_SQL = """
SELECT 'courses' AS child_table, c.course_id AS row_id, 'category_id' AS "column",
       c.category_id AS missing_id
FROM courses c WHERE c.category_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM categories k WHERE k.category_id = c.category_id)
UNION ALL
SELECT 'enrollments', e.enrollment_id, 'course_id', e.course_id FROM enrollments e
WHERE e.course_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM courses c WHERE c.course_id = e.course_id)
UNION ALL
SELECT 'enrollments', e.enrollment_id, 'participant_id', e.participant_id FROM enrollments e
WHERE e.participant_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM participants p WHERE p.participant_id = e.participant_id)
"""

REFERENCED_PARENTS_SQL = """
SELECT 'categories' AS parent_table, k.category_id AS parent_id,
       CAST((SELECT count(*) FROM courses c WHERE c.category_id = k.category_id) AS BIGINT) AS children,
       EXISTS (SELECT 1 FROM courses c WHERE c.category_id = k.category_id) AS referenced
FROM categories k
UNION ALL
SELECT 'courses', c.course_id,
       CAST((SELECT count(*) FROM enrollments e WHERE e.course_id = c.course_id) AS BIGINT),
       EXISTS (SELECT 1 FROM enrollments e WHERE e.course_id = c.course_id)
FROM courses c
UNION ALL
SELECT 'participants', p.participant_id,
       CAST((SELECT count(*) FROM enrollments e WHERE e.participant_id = p.participant_id) AS BIGINT),
       EXISTS (SELECT 1 FROM enrollments e WHERE e.participant_id = p.participant_id)
FROM participants p
"""
