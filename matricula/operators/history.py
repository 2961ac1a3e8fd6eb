"""What the request logs changed: versions of courses, and values that differ afterwards.

All jobs here take the ``decisions`` that ``matricula.plans.request_log.decide_requests`` makes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matricula import schemas
from matricula.functions.text import utc_day
from matricula.operators import steps as st

COURSE = ("name", "description", "duration_hours", "category_id")


def course_history(courses: DataFrame, course_requests: DataFrame, decisions: DataFrame) -> DataFrame:
    """Every version each course has had, from the stored one or its registration on.

    A version begins with an accepted registration or edit (``from_seq``, ``changed_at``; null for
    the stored course) and ends with the next accepted edit or the deletion (``to_seq``; null while
    it is current).
    """
    accepted = decisions.where("table = 'courses' and accepted").select("at", F.col("id").alias("course_id"), "kind")
    forms = st.typed_requests("courses", course_requests).select(
        st.at("courses").alias("at"), "seq", F.col("received_at").alias("changed_at"), F.struct(*COURSE).alias("course"))
    changes = accepted.join(forms, "at", "left").withColumn("seq", st.seq_of("at"))
    stored = courses.select(
        F.lit(None).cast("long").alias("at"), "course_id", F.lit("stored").alias("kind"), F.lit(None).cast("long").alias("seq"),
        F.lit(None).cast("timestamp").alias("changed_at"), F.struct(*COURSE).alias("course"))
    order = Window.partitionBy("course_id").orderBy(F.asc_nulls_first("at"))
    versions = stored.unionByName(changes).withColumn("version", F.row_number().over(order)).withColumn("to_seq", F.lead("seq").over(order))
    return versions.where("kind <> 'delete'").select(
        "course_id", "version", F.col("seq").alias("from_seq"), "to_seq", "changed_at", *[f"course.{c}" for c in COURSE])


def enrollments_with_course_version(enrollments: DataFrame, history: DataFrame) -> DataFrame:
    """Every enrollment with its course as it stood on the enrollment date.

    A version counts from its own day (UTC) on, a stored course from ever; of several the latest
    counts.  The versions that no date leads to are dropped first, which leaves a course at most
    one version per day, so an enrollment meets one at most.
    """
    shown = ("version", "name", "duration_hours", "category_id")
    begins = F.coalesce(utc_day("changed_at"), F.lit("0001-01-01").cast("date"))
    later = Window.partitionBy("course_id").orderBy("version").rowsBetween(1, Window.unboundedFollowing)
    dated = history.select("course_id", *shown, begins.alias("begins")).withColumn("until", F.min("begins").over(later)).where(
        "until is null or begins < until").withColumnRenamed("course_id", "_course")
    then = F.expr("course_id = _course and begins <= enrolled_on and (until is null or enrolled_on < until)")
    return enrollments.join(dated, then, "left").select("enrollment_id", "course_id", "participant_id", "enrolled_on", *shown)


def changed_values(table: str, stored: DataFrame, changes: DataFrame) -> DataFrame:
    """(table, row_id, change, field, old_value, new_value) for every value that changed, passwords aside.

    ``changes`` are the table's ``changed_rows``.  Only rows that they name are looked at.
    """
    own_id = schemas.KEYS[table]
    fields = [f.name for f in schemas.TABLES[table] if f.name != "password_hash"]
    old = stored.select(own_id, F.struct(*fields).alias("old"))
    both = changes.where("not (added and deleted)").select(own_id, "added", "deleted", F.struct(*fields).alias("new")).join(old, own_id, "left")

    def values(field: str):
        before, after = F.col(f"old.{field}"), F.col(f"new.{field}")
        if field in ("registered_on", own_id):  # edits leave these as they are
            after = F.coalesce(after, before)
        after = F.when(~F.col("deleted"), after)
        return F.struct(F.lit(field).alias("field"), before.cast("string").alias("old_value"), after.cast("string").alias("new_value"))

    change = F.when(F.col("added"), "added").when(F.col("deleted"), "deleted").otherwise("changed")
    listed = both.select(F.col(own_id).alias("row_id"), change.alias("change"), F.explode(F.array(*map(values, fields))).alias("v"))
    return listed.where(~F.col("v.old_value").eqNullSafe(F.col("v.new_value"))).select(F.lit(table).alias("table"), "row_id", "change", "v.*")


def snapshot_differences(tables: dict[str, DataFrame], changes: dict[str, DataFrame]) -> DataFrame:
    """All values that differ between the stored tables and those after the changes."""
    return reduce(DataFrame.unionByName, [changed_values(name, tables[name], changes[name]) for name in tables])
