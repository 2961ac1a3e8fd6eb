"""Validated batch changes: registrations, enrollments, edits and deletes.

Every operator takes the stored tables and a raw request log and returns

* ``outcomes``: one row per request (a repeated seq is one request) with its
  status and error codes, in the order the form reports them;
* ``table``: the next version of the changed table.

Tables are immutable files, so a change is a new table computed with joins:
appends are unions, edits are a left join of the stored rows to the applied
request per id, deletes are anti joins.  Checks use the tables as they were
before the batch; where the outcome of one request depends on earlier
accepted ones, the dependence is resolved by key (see ``admission``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matricula import schemas
from matricula.functions.credentials import DEFAULT_METHOD, hash_column, spread_for_hashing
from matricula.functions.text import (
    error_list,
    error_summary,
    fold,
    is_integer,
    length_over,
    parse_date,
    parse_int,
    stripped_or_blank,
)
from matricula.operators.admission import (
    admit_in_order,
    admitted_key_owners,
    assign_ids,
    earlier_owner_fields,
    key_entries,
    max_id,
)
from matricula.operators.requests import requests_of
from matricula.plans.lineage import reliable_checkpoint

ACCEPTED, REJECTED = "accepted", "rejected"
DELETED, HAS_DEPENDENTS, NOT_FOUND = "deleted", "has_dependents", "not_found"


def _as_of(as_of: dt.date | str | None) -> Column:
    return F.current_date() if as_of is None else F.lit(as_of).cast("date")


def _stored_keys(table: DataFrame, column: str, asked: DataFrame) -> DataFrame:
    """Folded stored values of ``column`` that some request asks for, flagged.

    The stored values are first semi-joined to the requested keys (a broadcast
    when the batch is small), so only matching values are shuffled.
    """
    stored = table.where(F.col(column).isNotNull()).select(fold(column).alias("_key"))
    return stored.join(asked.select("_key").distinct(), "_key", "left_semi").distinct().withColumn(
        "_stored", F.lit(True))


def _first_eligible(reqs: DataFrame, key: str | list[str], eligible: Column) -> DataFrame:
    """Add ``_first``: the smallest seq of an eligible request with the same key."""
    keys = [key] if isinstance(key, str) else key
    firsts = reqs.where(eligible).groupBy(*keys).agg(F.min("seq").alias("_first"))
    return reqs.join(firsts, keys, "left")


def _status(errors: Column) -> Column:
    return F.when(F.size(errors) == 0, F.lit(ACCEPTED)).otherwise(F.lit(REJECTED))


def _outcomes(df: DataFrame, id_col: str) -> DataFrame:
    """Attach ids to accepted rows (already numbered in ``_new_id``)."""
    return df.select("seq", "status", F.col("_new_id").alias(id_col), "errors")


def _number_accepted(decided: DataFrame, table: DataFrame, id_col: str) -> DataFrame:
    """Give accepted rows new dense ids after the largest stored id, in seq order.

    The decided requests are checkpointed once, so the outcomes and the new
    table are computed from the same materialised decisions.
    """
    decided = reliable_checkpoint(decided)
    accepted = decided.where(F.col("status") == ACCEPTED)
    numbered = assign_ids(accepted.select("seq"), max_id(table, id_col), "_new_id")
    return decided.join(numbered, "seq", "left")


# Registrations --------------------------------------------------------------

def decide_categories(category_requests: DataFrame, categories: DataFrame) -> DataFrame:
    """Category registrations with ``status`` and ``errors`` (no ids yet)."""
    reqs = requests_of(category_requests, "register").select(
        "seq", stripped_or_blank("name").alias("name"), stripped_or_blank("description").alias("description"))
    reqs = reqs.withColumn("_key", fold("name"))
    reqs = reqs.join(_stored_keys(categories, "name", reqs), "_key", "left")
    required = F.col("name") == ""
    stored = F.coalesce("_stored", F.lit(False))
    too_long = length_over("name", schemas.LIMITS["categories"]["name"])
    reqs = _first_eligible(reqs, "_key", ~required & ~stored & ~too_long)
    taken = stored | (F.col("_first") < F.col("seq"))
    first_errors = error_list((required, "name_required"), (taken, "name_taken"))
    errors = F.when(F.size(first_errors) > 0, first_errors).otherwise(error_list((too_long, "name_too_long")))
    return reqs.withColumn("errors", errors).withColumn("status", _status(F.col("errors")))


def _rejected(decided: DataFrame, fields: list[str]) -> DataFrame:
    """The rejected requests with their form values, codes and the codes as one line."""
    return decided.where(F.col("status") == REJECTED).select(
        "seq", *fields, "errors", error_summary("errors").alias("summary"))


def register_categories(
    category_requests: DataFrame, categories: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Returns (outcomes, new categories table, rejected requests)."""
    decided = _number_accepted(decide_categories(category_requests, categories), categories, "category_id")
    added = decided.where(F.col("status") == ACCEPTED).select(
        F.col("_new_id").alias("category_id"), "name", "description")
    return _outcomes(decided, "category_id"), categories.unionByName(added), _rejected(decided, ["name", "description"])


def decide_courses(course_requests: DataFrame, courses: DataFrame, categories: DataFrame) -> DataFrame:
    """Course registrations with ``status`` and ``errors`` (no ids yet)."""
    reqs = requests_of(course_requests, "register").select(
        "seq", *[stripped_or_blank(c).alias(c) for c in ("name", "description", "duration_hours", "category_id")])
    known = categories.select(F.col("category_id").alias("_cat"), F.lit(True).alias("_known"))
    reqs = (reqs.withColumn("_cat", parse_int("category_id"))
            .join(known, "_cat", "left")
            .withColumn("_key", fold("name"))
            .withColumn("_duration", parse_int("duration_hours", 32)))
    reqs = reqs.join(_stored_keys(courses, "name", reqs), "_key", "left")
    name_required = F.col("name") == ""
    description_required = F.col("description") == ""
    category_required = F.col("category_id") == ""
    category_unknown = F.col("_known").isNull()
    stored = F.coalesce("_stored", F.lit(False))
    too_long = length_over("name", schemas.LIMITS["courses"]["name"])
    duration_invalid = (F.col("duration_hours") != "") & F.col("_duration").isNull()
    eligible = (~name_required & ~description_required & ~category_required & ~category_unknown & ~stored
                & ~too_long & ~duration_invalid)
    reqs = _first_eligible(reqs, "_key", eligible)
    taken = stored | (F.col("_first") < F.col("seq"))
    first_errors = error_list(
        (name_required, "name_required"), (description_required, "description_required"),
        (category_required, "category_required"), (category_unknown, "category_unknown"),
        (taken, "name_taken"))
    later_errors = error_list((too_long, "name_too_long"), (duration_invalid, "duration_hours_invalid"))
    errors = F.when(F.size(first_errors) > 0, first_errors).otherwise(later_errors)
    return reqs.withColumn("errors", errors).withColumn("status", _status(F.col("errors")))


def register_courses(
    course_requests: DataFrame, courses: DataFrame, categories: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Returns (outcomes, new courses table, rejected requests)."""
    decided = _number_accepted(decide_courses(course_requests, courses, categories), courses, "course_id")
    added = decided.where(F.col("status") == ACCEPTED).select(
        F.col("_new_id").alias("course_id"), "name", "description",
        F.col("_duration").alias("duration_hours"), F.col("_cat").alias("category_id"))
    return _outcomes(decided, "course_id"), courses.unionByName(added), _rejected(
        decided, ["name", "description", "duration_hours", "category_id"])


PERSON_FIELDS = ["name", "email", "phone", "address", "age", "gender", "occupation", "username", "password"]
UNIQUE_PERSON_FIELDS = ["name", "email", "phone", "username"]


def _person_rules(prefix_errors: list[tuple[Column, str]] | None = None) -> list[tuple[Column, str]]:
    """Length and age rules of a participant form, in reporting order."""
    limits = schemas.LIMITS["participants"]
    rules = [(length_over(f, limits[f]), f"{f}_too_long")
             for f in ("name", "email", "phone", "address", "gender", "occupation", "username")]
    rules.append(((F.col("age") != "") & F.col("_age").isNull(), "age_invalid"))
    return (prefix_errors or []) + rules


def _person_keys() -> dict[str, Column]:
    return {
        "name": fold("name"), "email": fold("email"), "phone": fold("phone"),
        "username": F.when(F.col("username") != "", fold("username")),
    }


def _stored_person_keys(participants: DataFrame, asked: DataFrame) -> DataFrame:
    """(field, key) of the stored names, emails, phones and usernames that some
    request asks for; stored values are filtered to the asked keys first."""
    fields = F.array(*[F.struct(F.lit(f).alias("field"), fold(f).alias("key")) for f in UNIQUE_PERSON_FIELDS])
    parts = participants.select(F.explode(fields).alias("k")).select("k.field", "k.key").where("key is not null")
    wanted = asked.select("field", "key").distinct()
    return parts.join(wanted, ["field", "key"], "left_semi").distinct()


def participant_candidates(participant_requests: DataFrame, participants: DataFrame, form_rules: bool = True):
    """Stripped registration requests with the outcome of their row-level checks.

    Returns (requests with ``_required``, ``_stored_fields`` and ``_row_errors``
    columns, their (seq, field, key) entries, and the candidates' entries): a
    candidate passes the blank and stored-value rules and, with ``form_rules``,
    those of length and age.
    """
    reqs = requests_of(participant_requests, "register").select(
        "seq", "received_at", *[stripped_or_blank(c).alias(c) for c in PERSON_FIELDS]
    ).withColumn("_age", parse_int("age", 32))
    entries = key_entries(reqs, _person_keys())
    stored_hits = entries.join(_stored_person_keys(participants, entries), ["field", "key"], "left_semi").groupBy(
        "seq").agg(F.collect_set("field").alias("_stored_fields"))
    reqs = reqs.join(stored_hits, "seq", "left").withColumn(
        "_stored_fields", F.coalesce("_stored_fields", F.array().cast("array<string>")))
    required = error_list(*[(F.col(f) == "", f"{f}_required") for f in ("name", "email", "phone")])
    row_errors = error_list(*_person_rules())
    reqs = reqs.withColumn("_required", required).withColumn("_row_errors", row_errors)
    candidates = reqs.where((F.size("_required") == 0) & (F.size("_stored_fields") == 0))
    if form_rules:
        candidates = candidates.where(F.size("_row_errors") == 0)
    return reqs, entries, entries.join(candidates.select("seq"), "seq", "left_semi")


def decide_registrations(participant_requests: DataFrame, participants: DataFrame) -> DataFrame:
    """Registration requests with ``status`` and ``errors`` (no ids yet)."""
    reqs, entries, candidate_keys = participant_candidates(participant_requests, participants)
    admitted = admit_in_order(candidate_keys)
    held = earlier_owner_fields(entries, admitted_key_owners(candidate_keys, admitted))
    reqs = reqs.join(held, "seq", "left").withColumn(
        "_held_fields", F.coalesce("_held_fields", F.array().cast("array<string>")))
    taken = error_list(*[
        (F.array_contains("_stored_fields", f) | F.array_contains("_held_fields", f), f"{f}_taken")
        for f in UNIQUE_PERSON_FIELDS])
    first_errors = F.concat("_required", taken)
    errors = F.when(F.size(first_errors) > 0, first_errors).otherwise(F.col("_row_errors"))
    return reqs.withColumn("errors", errors).withColumn("status", _status(F.col("errors")))


def hashed_passwords(requests: DataFrame, method: str) -> DataFrame:
    """Replace ``password`` with ``password_hash``; a blank password has none."""
    password = stripped_or_blank("password")
    return spread_for_hashing(requests, "seq").withColumn(
        "password_hash", hash_column(F.when(password != "", password), method)).drop("password")


def participant_rows(decided: DataFrame, registered_on: Column) -> DataFrame:
    """``seq`` and table row of the accepted registrations (``_new_id`` and ``password_hash`` already assigned)."""
    return decided.where(F.col("status") == ACCEPTED).select(
        "seq", F.col("_new_id").alias("participant_id"), "name", "email", "phone", "address",
        F.col("_age").alias("age"), "gender", "occupation", registered_on.alias("registered_on"),
        F.when(F.col("username") != "", F.col("username")).alias("username"), "password_hash",
    )


def _request_passwords(participant_requests: DataFrame, kind: str) -> DataFrame:
    """(seq, password) read straight from the log, so that no materialised
    intermediate result ever holds a plain-text password."""
    return requests_of(participant_requests, kind).select("seq", stripped_or_blank("password").alias("password"))


def register_participants(
    participant_requests: DataFrame,
    participants: DataFrame,
    as_of: dt.date | str | None = None,
    method: str = DEFAULT_METHOD,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Returns (outcomes, new participants table, rejected requests without passwords).

    The new table holds salted hashes; hashing runs only for accepted rows.
    Decisions are materialised without the password column.
    """
    decided = _number_accepted(decide_registrations(participant_requests, participants).drop("password"),
                               participants, "participant_id")
    accepted = decided.where(F.col("status") == ACCEPTED)
    with_passwords = accepted.join(_request_passwords(participant_requests, "register"), "seq", "left")
    added = participant_rows(hashed_passwords(with_passwords, method), _as_of(as_of)).drop("seq")
    rejected = _rejected(decided, [c for c in PERSON_FIELDS if c != "password"])
    return _outcomes(decided, "participant_id"), participants.unionByName(added), rejected


def enroll_participants(
    enrollment_requests: DataFrame,
    enrollments: DataFrame,
    participants: DataFrame,
    courses: DataFrame,
    as_of: dt.date | str | None = None,
) -> tuple[DataFrame, DataFrame]:
    outcomes_df = decide_enrollments(enrollment_requests, enrollments, participants, courses)
    decided = _number_accepted(outcomes_df, enrollments, "enrollment_id")
    added = decided.where(F.col("status") == ACCEPTED).select(
        F.col("_new_id").alias("enrollment_id"), "course_id", "participant_id",
        _as_of(as_of).alias("enrolled_on"))
    return _outcomes(decided, "enrollment_id"), enrollments.unionByName(added)


def decide_enrollments(
    enrollment_requests: DataFrame, enrollments: DataFrame, participants: DataFrame, courses: DataFrame
) -> DataFrame:
    """Enroll requests with parsed ids, ``status`` and ``errors`` (no ids yet)."""
    # Written, as several steps below need them: their size tells Spark whether to broadcast them.
    reqs = reliable_checkpoint(requests_of(enrollment_requests, "enroll").select(
        "seq", "received_at",
        parse_int("participant_id").alias("participant_id"), parse_int("course_id").alias("course_id")))
    pair = ["participant_id", "course_id"]
    # Only pairs the batch asks for matter: filter the enrollments to them first
    # (a broadcast semi join when the batch is small) instead of aggregating
    # every stored pair.
    asked = reqs.where(F.col("participant_id").isNotNull() & F.col("course_id").isNotNull()).select(
        *pair).distinct()
    held = enrollments.select(*pair).join(asked, pair, "left_semi").distinct().withColumn(
        "_held", F.lit(True))
    people = participants.select("participant_id", F.lit(True).alias("_person"))
    titles = courses.select("course_id", F.lit(True).alias("_course"))
    # Written, so that the enrollments are read once.
    reqs = reliable_checkpoint(
        reqs.join(held, pair, "left").join(people, "participant_id", "left").join(titles, "course_id", "left"))
    stored_pair = F.coalesce("_held", F.lit(False))
    person_unknown = F.col("_person").isNull()
    course_unknown = F.col("_course").isNull()
    reqs = _first_eligible(reqs, pair, ~stored_pair & ~person_unknown & ~course_unknown)
    enrolled = stored_pair | F.coalesce(F.col("_first") < F.col("seq"), F.lit(False))
    errors = F.when(enrolled, F.array(F.lit("already_enrolled"))).otherwise(
        error_list((person_unknown, "participant_unknown"), (course_unknown, "course_unknown")))
    return reqs.withColumn("errors", errors).withColumn("status", _status(F.col("errors")))


# Edits --------------------------------------------------------------------

def _latest_accepted(decided: DataFrame, id_col: str) -> DataFrame:
    """Mark ``applied``: the accepted request with the largest seq per id.

    The result is checkpointed so the outcomes and the new table share it.
    """
    last = decided.where(F.col("status") == ACCEPTED).groupBy(id_col).agg(F.max("seq").alias("_last"))
    return reliable_checkpoint(decided.join(last, id_col, "left").withColumn(
        "applied", F.coalesce((F.col("status") == ACCEPTED) & (F.col("seq") == F.col("_last")), F.lit(False))))


def _apply(table: DataFrame, applied: DataFrame, id_col: str, columns: list[str]) -> DataFrame:
    """Overwrite ``columns`` of the rows that have an applied request."""
    new = applied.select(id_col, F.lit(True).alias("_matched"), *[F.col(c).alias(f"_new_{c}") for c in columns])
    joined = table.join(new, id_col, "left")
    return joined.select(*[
        F.when(F.col("_matched"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c) if c in columns else F.col(c)
        for c in table.columns
    ])


def _edit_outcomes(decided: DataFrame, id_col: str) -> DataFrame:
    return decided.select("seq", id_col, "status", "applied", "errors")


def update_categories(category_requests: DataFrame, categories: DataFrame) -> tuple[DataFrame, DataFrame]:
    reqs = requests_of(category_requests, "update").select(
        "seq", "category_id", F.coalesce("name", F.lit("")).alias("name"),
        F.coalesce("description", F.lit("")).alias("description"))
    stored = categories.select("category_id", F.lit(True).alias("_exists"))
    reqs = reqs.join(stored, "category_id", "left")
    not_found = F.col("_exists").isNull()
    errors = F.when(not_found, F.array(F.lit(NOT_FOUND))).otherwise(
        error_list((length_over("name", schemas.LIMITS["categories"]["name"]), "name_too_long")))
    decided = _latest_accepted(reqs.withColumn("errors", errors).withColumn("status", _status(F.col("errors"))),
                               "category_id")
    table = _apply(categories, decided.where("applied"), "category_id", ["name", "description"])
    return _edit_outcomes(decided, "category_id"), table


def update_courses(
    course_requests: DataFrame, courses: DataFrame, categories: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Returns (outcomes, new courses table, rejected requests)."""
    reqs = requests_of(course_requests, "update").select(
        "seq", "course_id", F.coalesce("name", F.lit("")).alias("name"),
        F.coalesce("description", F.lit("")).alias("description"),
        parse_int("duration_hours", 32).alias("_duration"), parse_int("category_id").alias("_cat"),
        F.coalesce(is_integer("category_id"), F.lit(False)).alias("_number"))
    stored = courses.select("course_id", F.lit(True).alias("_exists"))
    known = categories.select(F.col("category_id").alias("_cat"), F.lit(True).alias("_known"))
    reqs = reqs.join(stored, "course_id", "left").join(known, "_cat", "left")
    errors = error_list(
        (F.col("_exists").isNull(), NOT_FOUND),
        (F.col("_duration").isNull(), "duration_hours_invalid"),
        (~F.col("_number"), "category_id_invalid"),
        (F.col("_number") & F.col("_known").isNull(), "category_unknown"),
        (length_over("name", schemas.LIMITS["courses"]["name"]), "name_too_long"),
    )
    decided = _latest_accepted(reqs.withColumn("errors", errors).withColumn("status", _status(F.col("errors"))),
                               "course_id")
    applied = decided.where("applied").select(
        "course_id", "name", "description", F.col("_duration").alias("duration_hours"),
        F.col("_cat").alias("category_id"))
    table = _apply(courses, applied, "course_id", ["name", "description", "duration_hours", "category_id"])
    return _edit_outcomes(decided, "course_id"), table


def update_participants(
    participant_requests: DataFrame, participants: DataFrame, method: str = DEFAULT_METHOD
) -> tuple[DataFrame, DataFrame]:
    """Edits stop at the first error; the hash changes only with a new password."""
    reqs = requests_of(participant_requests, "update").select(
        "seq", "participant_id", *[stripped_or_blank(c).alias(c) for c in PERSON_FIELDS]
    ).withColumn("_age", parse_int("age", 32))
    current = participants.select("participant_id", F.lit(True).alias("_exists"),
                                  F.coalesce("username", F.lit("")).alias("_current"))
    reqs = reqs.join(current, "participant_id", "left")
    holders = participants.where(F.col("username").isNotNull()).select(
        fold("username").alias("_ukey"), F.col("participant_id").alias("_holder"))
    checked = (F.col("username") != "") & (F.col("username") != F.coalesce("_current", F.lit("")))
    reqs = reqs.withColumn("_ukey", F.when(checked, fold("username")))
    held_by_other = reqs.select("seq", "participant_id", "_ukey").join(holders, "_ukey").where(
        F.col("_holder") != F.col("participant_id")).select("seq").distinct().withColumn("_held", F.lit(True))
    reqs = reqs.join(held_by_other, "seq", "left")

    not_found = F.col("_exists").isNull()
    required = (F.col("name") == "") | (F.col("email") == "") | (F.col("phone") == "")
    stored_taken = F.coalesce("_held", F.lit(False))
    rules = _person_rules()
    rule_error = F.coalesce(*[F.when(cond, F.lit(code)) for cond, code in rules])
    # Within the batch the first claimant of a username that passes every
    # other check owns it; later claims by other participants are refused.
    eligible = F.col("_ukey").isNotNull() & ~not_found & ~required & ~stored_taken & rule_error.isNull()
    firsts = reqs.where(eligible).select("_ukey", "seq", "participant_id")
    owners = firsts.groupBy("_ukey").agg(F.min_by("participant_id", "seq").alias("_owner"),
                                         F.min("seq").alias("_owner_first"))
    reqs = reqs.join(owners, "_ukey", "left")
    batch_taken = F.coalesce((F.col("_owner_first") < F.col("seq")) & (F.col("_owner") != F.col("participant_id")),
                             F.lit(False))
    first_error = (F.when(not_found, F.lit(NOT_FOUND))
                   .when(required, F.lit("required_fields"))
                   .when(stored_taken | batch_taken, F.lit("username_taken"))
                   .otherwise(rule_error))
    decided = reqs.withColumn("errors", F.when(first_error.isNull(), F.array().cast("array<string>"))
                              .otherwise(F.array(first_error)))
    # Decisions are materialised without the password column.
    decided = _latest_accepted(decided.withColumn("status", _status(F.col("errors"))).drop("password"),
                               "participant_id")

    accepted = decided.where(F.col("status") == ACCEPTED).select("seq", "participant_id")
    latest_password = accepted.join(_request_passwords(participant_requests, "update"), "seq").where(
        F.col("password") != "").groupBy("participant_id").agg(F.max_by("password", "seq").alias("_pw"))
    new_hash = spread_for_hashing(latest_password, "participant_id").select(
        "participant_id", hash_column(F.col("_pw"), method).alias("_new_hash"))
    applied = decided.where("applied").select(
        "participant_id", "name", "email", "phone", "address", F.col("_age").alias("age"), "gender",
        "occupation", F.when(F.col("username") != "", F.col("username")).alias("username"))
    table = _apply(participants, applied, "participant_id",
                   ["name", "email", "phone", "address", "age", "gender", "occupation", "username"])
    table = table.join(new_hash, "participant_id", "left").withColumn(
        "password_hash", F.coalesce("_new_hash", "password_hash")).select(*participants.columns)
    return _edit_outcomes(decided, "participant_id"), table


def update_enrollments(
    enrollment_requests: DataFrame, enrollments: DataFrame, participants: DataFrame, courses: DataFrame
) -> tuple[DataFrame, DataFrame]:
    reqs = requests_of(enrollment_requests, "update").select(
        "seq", "enrollment_id", parse_int("participant_id").alias("_pid"),
        parse_int("course_id").alias("_cid"), parse_date("enrolled_on").alias("_date"))
    stored = enrollments.select("enrollment_id", F.lit(True).alias("_exists"))
    people = participants.select(F.col("participant_id").alias("_pid"), F.lit(True).alias("_person"))
    titles = courses.select(F.col("course_id").alias("_cid"), F.lit(True).alias("_course"))
    reqs = reqs.join(stored, "enrollment_id", "left").join(people, "_pid", "left").join(titles, "_cid", "left")
    errors = error_list(
        (F.col("_exists").isNull(), NOT_FOUND),
        (F.col("_person").isNull(), "participant_unknown"),
        (F.col("_course").isNull(), "course_unknown"),
        (F.col("_date").isNull(), "enrolled_on_invalid"),
    )
    decided = _latest_accepted(reqs.withColumn("errors", errors).withColumn("status", _status(F.col("errors"))),
                               "enrollment_id")
    applied = decided.where("applied").select(
        "enrollment_id", F.col("_cid").alias("course_id"), F.col("_pid").alias("participant_id"),
        F.col("_date").alias("enrolled_on"))
    table = _apply(enrollments, applied, "enrollment_id", ["course_id", "participant_id", "enrolled_on"])
    return _edit_outcomes(decided, "enrollment_id"), table


# Deletes ----------------------------------------------------------------------

def _delete(
    requests: DataFrame, table: DataFrame, id_col: str, children: list[tuple[DataFrame, str]]
) -> tuple[DataFrame, DataFrame]:
    reqs = requests_of(requests, "delete").select("seq", id_col)
    stored = table.select(id_col, F.lit(True).alias("_exists"))
    reqs = reqs.join(stored, id_col, "left")
    blocked = None
    asked = reqs.where(F.col(id_col).isNotNull()).select(id_col).distinct()
    for child, key in children:
        # Only the requested ids matter: semi-join the child rows to them first.
        refs = child.select(F.col(key).alias(id_col)).join(asked, id_col, "left_semi").distinct()
        blocked = refs if blocked is None else blocked.unionByName(refs)
    if blocked is not None:
        reqs = reqs.join(blocked.distinct().withColumn("_blocked", F.lit(True)), id_col, "left")
    else:
        reqs = reqs.withColumn("_blocked", F.lit(None).cast("boolean"))
    status = (F.when(F.col("_exists").isNull(), F.lit(NOT_FOUND))
              .when(F.col("_blocked").isNotNull(), F.lit(HAS_DEPENDENTS))
              .otherwise(F.lit(DELETED)))
    # Stored once: the table and the result both need the outcomes.
    outcomes = reliable_checkpoint(reqs.select("seq", id_col, status.alias("status")))
    gone = outcomes.where(F.col("status") == DELETED).select(id_col)
    return outcomes, table.join(gone, id_col, "left_anti")


def delete_categories(category_requests, categories, courses):
    return _delete(category_requests, categories, "category_id", [(courses, "category_id")])


def delete_courses(course_requests, courses, enrollments):
    return _delete(course_requests, courses, "course_id", [(enrollments, "course_id")])


def delete_participants(participant_requests, participants, enrollments):
    return _delete(participant_requests, participants, "participant_id", [(enrollments, "participant_id")])


def delete_enrollments(enrollment_requests, enrollments):
    return _delete(enrollment_requests, enrollments, "enrollment_id", [])


DELETE_COURSES_SQL = """
SELECT r.seq, r.course_id,
       CASE WHEN NOT EXISTS (SELECT 1 FROM courses c WHERE c.course_id = r.course_id) THEN 'not_found'
            WHEN EXISTS (SELECT 1 FROM enrollments e WHERE e.course_id = r.course_id) THEN 'has_dependents'
            ELSE 'deleted' END AS status
FROM (SELECT DISTINCT seq, course_id FROM course_requests WHERE kind = 'delete') r
"""

DELETE_CATEGORIES_SQL = """
SELECT r.seq, r.category_id,
       CASE WHEN NOT EXISTS (SELECT 1 FROM categories k WHERE k.category_id = r.category_id) THEN 'not_found'
            WHEN EXISTS (SELECT 1 FROM courses c WHERE c.category_id = r.category_id) THEN 'has_dependents'
            ELSE 'deleted' END AS status
FROM (SELECT DISTINCT seq, category_id FROM category_requests WHERE kind = 'delete') r
"""

DELETE_PARTICIPANTS_SQL = """
SELECT r.seq, r.participant_id,
       CASE WHEN NOT EXISTS (SELECT 1 FROM participants p WHERE p.participant_id = r.participant_id)
              THEN 'not_found'
            WHEN EXISTS (SELECT 1 FROM enrollments e WHERE e.participant_id = r.participant_id)
              THEN 'has_dependents'
            ELSE 'deleted' END AS status
FROM (SELECT DISTINCT seq, participant_id FROM participant_requests WHERE kind = 'delete') r
"""

DELETE_ENROLLMENTS_SQL = """
SELECT r.seq, r.enrollment_id,
       CASE WHEN EXISTS (SELECT 1 FROM enrollments e WHERE e.enrollment_id = r.enrollment_id)
            THEN 'deleted' ELSE 'not_found' END AS status
FROM (SELECT DISTINCT seq, enrollment_id FROM enrollment_requests WHERE kind = 'delete') r
"""
