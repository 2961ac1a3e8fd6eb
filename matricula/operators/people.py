"""Participants as persons: merging those stored twice, and publishing data about them safely."""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matricula import schemas
from matricula.functions.text import fold, is_blank, month_key, strip_text

PERSONAL = ("name", "phone", "address", "age", "gender", "occupation", "registered_on")


def _first_given(values: Column, given: Column) -> Column:
    """``values`` of the row with the smallest id among those where ``given`` holds."""
    return F.min(F.when(given, F.struct("participant_id", values.alias("value"))))["value"]


def merged_participants(participants: DataFrame) -> DataFrame:
    """One row per person: participants with equal emails, compared without case, accents and outer white space.

    The smallest ``participant_id`` is kept with its values; each of its null or blank fields is
    filled from the person's smallest id that has one.  Username and password hash belong together
    and come from one row: the kept one if it has a username, else the smallest id with one.
    ``merged_ids`` has the person's other ids.  A blank email matches nobody.
    """
    email = F.when(~is_blank("email"), fold(strip_text("email")))
    # Whoever has no email is a person of their own: a key that no email can equal.
    person = F.coalesce(F.concat(F.lit("@"), email), F.col("participant_id").cast("string"))
    given = {c: ~is_blank(F.col(c).cast("string")) for c in (*PERSONAL, "username")}
    login = F.struct("username", "password_hash")
    first = F.min(F.struct("participant_id", *[F.col(c) for c in (*PERSONAL, "email")], login.alias("login")))
    merged = participants.groupBy(person.alias("_person")).agg(
        first.alias("kept"), F.array_sort(F.collect_list("participant_id")).alias("ids"),
        _first_given(login, given["username"]).alias("login"), *[_first_given(F.col(c), given[c]).alias(c) for c in PERSONAL])
    columns = {c: F.coalesce(c, f"kept.{c}") for c in PERSONAL} | {"email": F.col("kept.email")}
    columns |= {c: F.coalesce("login", "kept.login")[c] for c in ("username", "password_hash")}
    return merged.select(
        F.col("kept.participant_id").alias("participant_id"), F.slice("ids", 2, F.greatest(F.size("ids") - 1, F.lit(0))).alias("merged_ids"),
        *[columns[f.name].alias(f.name) for f in schemas.PARTICIPANTS if f.name != "participant_id"])


def moved_enrollments(enrollments: DataFrame, merged: DataFrame) -> DataFrame:
    """``enrollments`` with every merged participant replaced by the kept one; no row is dropped."""
    moves = merged.select(F.col("participant_id").alias("_kept"), F.explode("merged_ids").alias("participant_id"))
    return enrollments.join(moves, "participant_id", "left").withColumn(
        "participant_id", F.coalesce("_kept", "participant_id")).select(enrollments.columns)


def with_enrollment_counts(merged: DataFrame, enrollments: DataFrame) -> DataFrame:
    """``merged`` with ``enrollments``, the number of enrollment rows of each person."""
    counts = enrollments.where("participant_id is not null").groupBy("participant_id").agg(F.count(F.lit(1)).alias("enrollments"))
    return merged.join(counts, "participant_id", "left").withColumn("enrollments", F.coalesce("enrollments", F.lit(0)))


def pseudonym(value: Column, secret: str) -> Column:
    """A keyed digest (HMAC-SHA-256) of ``value``: the same for equal values, but no use without the secret."""
    block = bytes.fromhex(secret).ljust(64, b"\0")
    if len(block) > 64:
        raise ValueError("the secret has more than 64 bytes")
    inner, outer = (F.lit(bytes(b ^ pad for b in block)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, value.cast("string").cast("binary")), 256))), 256)


def anonymous_enrollments(enrollments: DataFrame, participants: DataFrame, k: int = 5, secret: str | None = None) -> DataFrame:
    """Enrollments of participants whose gender and ten-year age band at least ``k`` participants share.

    Returns ``person``, ``age_band``, ``gender``, ``course_id`` and ``month``.  ``person`` is a
    pseudonym made with ``secret`` (hexadecimal, up to 64 bytes); without one, a new random secret
    is used and forgotten, so that nobody can link two releases or find a person again.  Rows are
    sorted by what they show, which tells nothing about stored ids or their order.
    """
    secret = secret or secrets.token_hex(32)
    band = (F.floor(F.col("age") / 10) * 10).cast("int")
    people = participants.select("participant_id", band.alias("age_band"), "gender")
    # Null is a value of its own here, so profiles are compared null-safe.
    profiles = people.groupBy("age_band", "gender").agg(F.count(F.lit(1)).alias("people")).where(F.col("people") >= k)
    released = people.alias("p").join(
        profiles.alias("c"), F.col("p.age_band").eqNullSafe(F.col("c.age_band")) & F.col("p.gender").eqNullSafe(F.col("c.gender")), "left_semi")
    shown = enrollments.join(released, "participant_id").select(
        pseudonym(F.col("participant_id"), secret).alias("person"), "age_band", "gender", "course_id", month_key("enrolled_on").alias("month"))
    parts = int(enrollments.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return shown.repartition(parts, "person").sortWithinPartitions("person", "course_id", "month")
