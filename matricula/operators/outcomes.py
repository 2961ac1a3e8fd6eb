"""How the change requests of a batch ended, per log, kind and outcome code."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matricula.operators import changes as chg


def outcome_codes(outcomes: DataFrame, log: str, kind: str) -> DataFrame:
    """(log, kind, code, requests) from one job's outcomes.

    Accepted inserts and edits count as 'accepted', deletes under their status,
    and a rejected request under each of its error codes.
    """
    if "errors" in outcomes.columns:
        codes = F.when(F.col("status") == chg.ACCEPTED, F.array(F.lit(chg.ACCEPTED))).otherwise(F.col("errors"))
    else:
        codes = F.array(F.col("status"))
    return outcomes.select(F.explode(codes).alias("code")).groupBy("code").agg(
        F.count(F.lit(1)).alias("requests")).select(
        F.lit(log).alias("log"), F.lit(kind).alias("kind"), "code", "requests")


def request_outcome_summary(logs: dict[str, DataFrame], tables: dict[str, DataFrame]) -> DataFrame:
    """Outcome counts of every register, enroll, update and delete job over whole logs.

    Registration outcomes depend neither on new ids nor on password hashes, so
    neither is computed.
    """
    cat, crs = logs["category_requests"], logs["course_requests"]
    ppl, enr = logs["participant_requests"], logs["enrollment_requests"]
    categories, courses = tables["categories"], tables["courses"]
    participants, enrollments = tables["participants"], tables["enrollments"]
    parts = [
        outcome_codes(chg.decide_categories(cat, categories), "category_requests", "register"),
        outcome_codes(chg.update_categories(cat, categories)[0], "category_requests", "update"),
        outcome_codes(chg.delete_categories(cat, categories, courses)[0], "category_requests", "delete"),
        outcome_codes(chg.decide_courses(crs, courses, categories), "course_requests", "register"),
        outcome_codes(chg.update_courses(crs, courses, categories)[0], "course_requests", "update"),
        outcome_codes(chg.delete_courses(crs, courses, enrollments)[0], "course_requests", "delete"),
        outcome_codes(chg.decide_registrations(ppl, participants), "participant_requests", "register"),
        outcome_codes(chg.update_participants(ppl, participants)[0], "participant_requests", "update"),
        outcome_codes(chg.delete_participants(ppl, participants, enrollments)[0], "participant_requests", "delete"),
        outcome_codes(chg.decide_enrollments(enr, enrollments, participants, courses),
                      "enrollment_requests", "enroll"),
        outcome_codes(chg.update_enrollments(enr, enrollments, participants, courses)[0],
                      "enrollment_requests", "update"),
        outcome_codes(chg.delete_enrollments(enr, enrollments)[0], "enrollment_requests", "delete"),
    ]
    return reduce(DataFrame.unionByName, parts)
