"""Declared schemas of the four tables and the five request logs.

Ids are 64-bit, durations and ages 32-bit, dates are dates and everything else
is text.  Request logs keep every typed field as raw text; only their arrival
``seq``, their target ids and their received time are typed.
"""

from pyspark.sql import types as T

S, L, I, D, TS = T.StringType(), T.LongType(), T.IntegerType(), T.DateType(), T.TimestampType()


def _struct(*fields):
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


CATEGORIES = _struct(("category_id", L), ("name", S), ("description", S))
COURSES = _struct(
    ("course_id", L), ("name", S), ("description", S), ("duration_hours", I), ("category_id", L)
)
PARTICIPANTS_BASE = _struct(
    ("participant_id", L), ("name", S), ("email", S), ("phone", S), ("address", S),
    ("age", I), ("gender", S), ("occupation", S), ("registered_on", D),
)
PARTICIPANTS = T.StructType(
    PARTICIPANTS_BASE.fields
    + [T.StructField("username", S, True), T.StructField("password_hash", S, True)]
)
ENROLLMENTS = _struct(
    ("enrollment_id", L), ("course_id", L), ("participant_id", L), ("enrolled_on", D)
)

CATEGORY_REQUESTS = _struct(
    ("seq", L), ("received_at", TS), ("kind", S), ("category_id", L), ("name", S), ("description", S)
)
COURSE_REQUESTS = _struct(
    ("seq", L), ("received_at", TS), ("kind", S), ("course_id", L), ("name", S),
    ("description", S), ("duration_hours", S), ("category_id", S),
)
PARTICIPANT_REQUESTS = _struct(
    ("seq", L), ("received_at", TS), ("kind", S), ("participant_id", L), ("name", S),
    ("email", S), ("phone", S), ("address", S), ("age", S), ("gender", S),
    ("occupation", S), ("username", S), ("password", S),
)
ENROLLMENT_REQUESTS = _struct(
    ("seq", L), ("received_at", TS), ("kind", S), ("enrollment_id", L),
    ("participant_id", S), ("course_id", S), ("enrolled_on", S),
)
COURSE_CAPACITIES = _struct(("course_id", L), ("capacity", I))
LOGIN_ATTEMPTS = _struct(("seq", L), ("attempted_at", TS), ("username", S), ("password", S))

TABLES = {
    "categories": CATEGORIES,
    "courses": COURSES,
    "participants": PARTICIPANTS,
    "enrollments": ENROLLMENTS,
    "category_requests": CATEGORY_REQUESTS,
    "course_requests": COURSE_REQUESTS,
    "participant_requests": PARTICIPANT_REQUESTS,
    "enrollment_requests": ENROLLMENT_REQUESTS,
    "login_attempts": LOGIN_ATTEMPTS,
    "course_capacities": COURSE_CAPACITIES,
}

# Primary key of each stored table.
KEYS = {
    "categories": "category_id",
    "courses": "course_id",
    "participants": "participant_id",
    "enrollments": "enrollment_id",
}

# Declared text limits (characters) of the stored tables.
LIMITS = {
    "categories": {"name": 50},
    "courses": {"name": 100},
    "participants": {
        "name": 100, "email": 100, "phone": 15, "address": 255,
        "gender": 10, "occupation": 100, "username": 50,
    },
}

INT32_MIN, INT32_MAX = -(2**31), 2**31 - 1
