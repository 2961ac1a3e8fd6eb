"""Joined listings, searches, selection lists and key lookups.

Searches fold both the text and the term so that case and accents never
matter, and the empty-term branch is decided in Python before the plan is
built, so Catalyst sees either a plain scan or a scan plus one filter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matricula.functions.text import (
    WHITESPACE,
    day_first_date,
    display_default,
    fold,
    iso_date,
    matches_term,
)
from matricula.plans.ordering import with_positions

PARTICIPANT_PUBLIC = [
    "participant_id", "name", "email", "phone", "address", "age",
    "gender", "occupation", "registered_on", "username",
]


def sort_categories(categories: DataFrame, order: str = "nombre_asc") -> DataFrame:
    """Categories by name ('nombre_asc', 'nombre_desc') or, for any other value, by id.

    Names compare ignoring case and accents; equal names keep ids ascending.
    """
    key = fold("name")
    if order == "nombre_asc":
        sort = [key.asc(), F.asc("category_id")]
    elif order == "nombre_desc":
        sort = [key.desc(), F.asc("category_id")]
    else:
        sort = [F.asc("category_id")]
    return with_positions(categories, sort, bounded=True).select("position", "category_id", "name", "description")


def course_catalog(courses: DataFrame, categories: DataFrame) -> DataFrame:
    """Every course with its category name (null without a stored category)."""
    names = categories.select("category_id", F.col("name").alias("category"))
    return courses.join(names, "category_id", "left").select(
        "course_id", "name", "description", "duration_hours", "category_id", "category"
    )


def enrollment_details(enrollments: DataFrame, participants: DataFrame, courses: DataFrame) -> DataFrame:
    """Enrollments whose participant and course both exist, with their names."""
    people = participants.select("participant_id", F.col("name").alias("participant"))
    titles = courses.select("course_id", F.col("name").alias("course"))
    return (
        enrollments.join(people, "participant_id")
        .join(titles, "course_id")
        .select("enrollment_id", "participant", "course", "enrolled_on")
    )


def newest_enrollments(enrollments: DataFrame, participants: DataFrame, courses: DataFrame) -> DataFrame:
    """The enrollment page: newest first, null dates last, with the day-first date."""
    details = enrollment_details(enrollments, participants, courses)
    ordered = with_positions(details, [F.desc_nulls_last("enrolled_on"), F.asc("enrollment_id")])
    return ordered.select(
        "position", "enrollment_id", "participant", "course", "enrolled_on",
        day_first_date("enrolled_on").alias("shown_date"),
    )


def search_participants(participants: DataFrame, term: str = "") -> DataFrame:
    """Participants whose name, email, phone or ISO registration date contains ``term``."""
    people = participants.select(*PARTICIPANT_PUBLIC)
    if term == "":
        return people
    hit = (
        matches_term("name", term)
        | matches_term("email", term)
        | matches_term("phone", term)
        | matches_term(iso_date("registered_on"), term)
    )
    return people.where(F.coalesce(hit, F.lit(False)))


def search_courses(courses: DataFrame, categories: DataFrame, term: str = "") -> DataFrame:
    """Catalog rows whose name, description or category name contains the stripped term."""
    catalog = course_catalog(courses, categories)
    term = term.strip(WHITESPACE)
    if term == "":
        return catalog
    hit = matches_term("name", term) | matches_term("description", term) | matches_term("category", term)
    return catalog.where(F.coalesce(hit, F.lit(False)))


def participant_listing(participants: DataFrame) -> DataFrame:
    """The participant table view; empty values (and age 0) show as a dash."""
    return participants.select(
        "participant_id", "name", "email",
        display_default("phone").alias("phone"),
        display_default("age", zero_is_empty=True).alias("age"),
        display_default("gender").alias("gender"),
        display_default("occupation").alias("occupation"),
        display_default(iso_date("registered_on")).alias("registered_on"),
    )


def _selected(key: str, current_id: int | None):
    if current_id is None:
        return F.lit(False)
    return F.coalesce(F.col(key) == F.lit(current_id), F.lit(False))


def participant_options(participants: DataFrame, current_id: int | None = None) -> DataFrame:
    return participants.select("participant_id", "name", _selected("participant_id", current_id).alias("selected"))


def course_options(courses: DataFrame, current_id: int | None = None) -> DataFrame:
    return courses.select("course_id", "name", _selected("course_id", current_id).alias("selected"))


def category_options(categories: DataFrame, current_id: int | None = None) -> DataFrame:
    """Categories sorted by name (case and accents ignored, ties by id) with a flag."""
    ordered = with_positions(categories, [fold("name").asc(), F.asc("category_id")], bounded=True)
    return ordered.select("position", "category_id", "name", _selected("category_id", current_id).alias("selected"))


def _targets(requests: DataFrame, key: str) -> DataFrame:
    """Distinct non-null target ids of the update requests."""
    return requests.where((F.col("kind") == "update") & F.col(key).isNotNull()).select(key).distinct()


def _lookup(requests: DataFrame, table: DataFrame, key: str, columns: list[str]) -> DataFrame:
    stored = table.select(key, F.lit(True).alias("_found"), *columns)
    return _targets(requests, key).join(stored, key, "left").select(
        key, F.coalesce("_found", F.lit(False)).alias("found"), *columns
    )


def course_by_id(course_requests: DataFrame, courses: DataFrame) -> DataFrame:
    """Current rows of the courses targeted by edit requests, with a found flag."""
    return _lookup(course_requests, courses, "course_id",
                   ["name", "description", "duration_hours", "category_id"])


def category_by_id(category_requests: DataFrame, categories: DataFrame) -> DataFrame:
    return _lookup(category_requests, categories, "category_id", ["name", "description"])


def participant_by_id(participant_requests: DataFrame, participants: DataFrame) -> DataFrame:
    """Current participant rows (username included, hash left out) for edit targets."""
    return _lookup(participant_requests, participants, "participant_id", PARTICIPANT_PUBLIC[1:])


def enrollment_by_id(enrollment_requests: DataFrame, enrollments: DataFrame) -> DataFrame:
    """Current enrollment rows for edit targets, with the ISO date the edit form shows."""
    found = _lookup(enrollment_requests, enrollments, "enrollment_id",
                    ["course_id", "participant_id", "enrolled_on"])
    return found.withColumn("iso_date", iso_date("enrolled_on"))


COURSE_CATALOG_SQL = """
SELECT c.course_id, c.name, c.description, c.duration_hours, c.category_id, k.name AS category
FROM courses c LEFT JOIN categories k ON c.category_id = k.category_id
"""

ENROLLMENT_DETAILS_SQL = """
SELECT e.enrollment_id, p.name AS participant, c.name AS course, e.enrolled_on
FROM enrollments e JOIN participants p ON e.participant_id = p.participant_id
JOIN courses c ON e.course_id = c.course_id
"""

NEWEST_ENROLLMENTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY e.enrolled_on DESC NULLS LAST, e.enrollment_id) AS BIGINT)
         AS position,
       e.enrollment_id, p.name AS participant, c.name AS course, e.enrolled_on,
       strftime(e.enrolled_on, '%d/%m/%Y') AS shown_date
FROM enrollments e JOIN participants p ON e.participant_id = p.participant_id
JOIN courses c ON e.course_id = c.course_id
"""

PARTICIPANT_OPTIONS_SQL = "SELECT participant_id, name, false AS selected FROM participants"
COURSE_OPTIONS_SQL = "SELECT course_id, name, false AS selected FROM courses"

COURSE_BY_ID_SQL = """
SELECT t.course_id, c.course_id IS NOT NULL AS found, c.name, c.description, c.duration_hours,
       c.category_id
FROM (SELECT DISTINCT course_id FROM course_requests WHERE kind = 'update' AND course_id IS NOT NULL) t
LEFT JOIN courses c ON t.course_id = c.course_id
"""

CATEGORY_BY_ID_SQL = """
SELECT t.category_id, c.category_id IS NOT NULL AS found, c.name, c.description
FROM (SELECT DISTINCT category_id FROM category_requests
      WHERE kind = 'update' AND category_id IS NOT NULL) t
LEFT JOIN categories c ON t.category_id = c.category_id
"""

PARTICIPANT_BY_ID_SQL = """
SELECT t.participant_id, p.participant_id IS NOT NULL AS found, p.name, p.email, p.phone, p.address,
       p.age, p.gender, p.occupation, p.registered_on, p.username
FROM (SELECT DISTINCT participant_id FROM participant_requests
      WHERE kind = 'update' AND participant_id IS NOT NULL) t
LEFT JOIN participants p ON t.participant_id = p.participant_id
"""

ENROLLMENT_BY_ID_SQL = """
SELECT t.enrollment_id, e.enrollment_id IS NOT NULL AS found, e.course_id, e.participant_id,
       e.enrolled_on, strftime(e.enrolled_on, '%Y-%m-%d') AS iso_date
FROM (SELECT DISTINCT enrollment_id FROM enrollment_requests
      WHERE kind = 'update' AND enrollment_id IS NOT NULL) t
LEFT JOIN enrollments e ON t.enrollment_id = e.enrollment_id
"""

SEARCH_PARTICIPANTS_EMPTY_TERM_SQL = """
SELECT participant_id, name, email, phone, address, age, gender, occupation, registered_on, username
FROM participants
"""

SEARCH_COURSES_EMPTY_TERM_SQL = COURSE_CATALOG_SQL

PARTICIPANT_LISTING_SQL = """
SELECT participant_id, name, email,
       CASE WHEN phone IS NULL OR phone = '' THEN '—' ELSE phone END AS phone,
       CASE WHEN age IS NULL OR age = 0 THEN '—' ELSE CAST(age AS VARCHAR) END AS age,
       CASE WHEN gender IS NULL OR gender = '' THEN '—' ELSE gender END AS gender,
       CASE WHEN occupation IS NULL OR occupation = '' THEN '—' ELSE occupation END AS occupation,
       CASE WHEN registered_on IS NULL THEN '—' ELSE strftime(registered_on, '%Y-%m-%d') END AS registered_on
FROM participants
"""

SORT_CATEGORIES_BY_NAME_SQL = """
SELECT CAST(row_number() OVER (ORDER BY strip_accents(lower(name)), category_id) AS BIGINT) AS position,
       category_id, name, description
FROM categories
"""

CATEGORY_OPTIONS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY strip_accents(lower(name)), category_id) AS BIGINT) AS position,
       category_id, name, false AS selected
FROM categories
"""
