"""Analyses beyond the dashboard: distinct people per category (exact and
approximate), likely duplicate people and enrollments, per-participant
history, demand per course or category and month, the course offer per
category, and the courses that hold at least one percent of all enrollments.

All counts are grouped aggregations with map-side partial aggregation.  Distinct
counts are planned by Spark as a two-level aggregation keyed by (group, value),
so a hot category does not land in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matricula.functions.text import fold, month_key, strip_text


def _category_rows(enrollments: DataFrame, courses: DataFrame, categories: DataFrame) -> DataFrame:
    """Enrollment rows matched to a stored course and a stored category."""
    return enrollments.select("course_id", "participant_id", "enrolled_on").join(
        courses.select("course_id", "category_id").where(F.col("category_id").isNotNull()), "course_id"
    ).join(categories.select("category_id", F.col("name").alias("category")), "category_id")


def _dealt(rows: DataFrame, *keys: str) -> DataFrame:
    """``rows`` dealt out by ``keys`` before they are grouped by these.

    For keys that seldom repeat: grouping them where they are read would hold a whole file's keys
    in the memory of one task and merge next to nothing.  The number of partitions is given, so
    that they aren't joined to large ones again.
    """
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def distinct_participants_by_category(
    enrollments: DataFrame, courses: DataFrame, categories: DataFrame
) -> DataFrame:
    # Each pair once, before the courses' ids decide where a row goes.
    pairs = _dealt(enrollments.select("course_id", "participant_id"), "course_id", "participant_id").distinct()
    pairs = pairs.withColumn("enrolled_on", F.lit(None).cast("date"))
    rows = _category_rows(pairs, courses, categories).select("category_id", "category", "participant_id")
    return _dealt(rows, "category_id", "participant_id").groupBy("category_id", "category").agg(
        F.count_distinct("participant_id").alias("participants"))


def approx_distinct_participants_by_category(
    enrollments: DataFrame, courses: DataFrame, categories: DataFrame, rsd: float = 0.01
) -> DataFrame:
    """HyperLogLog++ estimate per category.

    With a relative standard deviation of 1% the stated 5% bound is five
    standard deviations away; small counts are near exact (sparse mode), and an
    all-null category gives 0.
    """
    rows = _category_rows(enrollments, courses, categories)
    return rows.groupBy("category_id", "category").agg(
        F.approx_count_distinct("participant_id", rsd).cast("double").alias("participants_estimate"))


def duplicate_participant_groups(participants: DataFrame) -> DataFrame:
    """(field, participant_id, group_first_id, group_size) for shared names, emails and phones."""
    fields = F.array(*[F.struct(F.lit(f).alias("field"), fold(strip_text(f)).alias("key")) for f in ("name", "email", "phone")])
    keyed = participants.select("participant_id", F.explode(fields).alias("k")).select(
        "participant_id", "k.field", "k.key").where("key is not null")
    groups = keyed.groupBy("field", "key").agg(
        F.min("participant_id").alias("group_first_id"), F.count(F.lit(1)).alias("group_size")).where("group_size >= 2")
    return keyed.join(groups, ["field", "key"]).select("field", "participant_id", "group_first_id", "group_size")


def duplicate_enrollment_pairs(enrollments: DataFrame) -> DataFrame:
    stored = enrollments.where(F.col("participant_id").isNotNull() & F.col("course_id").isNotNull())
    return (
        _dealt(stored.select("participant_id", "course_id", "enrollment_id"), "participant_id", "course_id")
        .groupBy("participant_id", "course_id")
        .agg(F.count(F.lit(1)).alias("enrollments"), F.min("enrollment_id").alias("first_enrollment_id"))
        .where(F.col("enrollments") >= 2)
    )


def participant_enrollment_history(participants: DataFrame, enrollments: DataFrame) -> DataFrame:
    """Per stored participant: enrollments, distinct courses, first and last dates."""
    per_person = enrollments.where(F.col("participant_id").isNotNull()).groupBy("participant_id").agg(
        F.count(F.lit(1)).alias("_n"), F.count_distinct("course_id").alias("_c"),
        F.min("enrolled_on").alias("first_date"), F.max("enrolled_on").alias("last_date"))
    return participants.select("participant_id").join(per_person, "participant_id", "left").select(
        "participant_id",
        F.coalesce("_n", F.lit(0)).cast("long").alias("enrollments"),
        F.coalesce("_c", F.lit(0)).cast("long").alias("courses"),
        "first_date", "last_date")


def course_monthly_enrollments(enrollments: DataFrame) -> DataFrame:
    return enrollments.where(F.col("course_id").isNotNull()).groupBy(
        "course_id", month_key("enrolled_on").alias("month")
    ).agg(F.count(F.lit(1)).alias("enrollments"))


def category_monthly_enrollments(
    enrollments: DataFrame, courses: DataFrame, categories: DataFrame
) -> DataFrame:
    """Per (category, month): matched rows with a participant, pre-counted per course."""
    per_course_month = enrollments.where(F.col("course_id").isNotNull()).groupBy(
        "course_id", month_key("enrolled_on").alias("month")
    ).agg(F.count("participant_id").alias("_n"))
    matched = per_course_month.join(
        courses.select("course_id", "category_id").where(F.col("category_id").isNotNull()), "course_id"
    ).join(categories.select("category_id"), "category_id")
    return matched.groupBy("category_id", "month").agg(F.sum("_n").cast("long").alias("enrollments"))


def category_course_stats(courses: DataFrame, categories: DataFrame) -> DataFrame:
    """Courses, timed courses and their total and average hours per stored category id."""
    stats = courses.groupBy("category_id").agg(
        F.count(F.lit(1)).alias("courses"),
        F.count("duration_hours").alias("timed"),
        F.coalesce(F.sum("duration_hours"), F.lit(0)).cast("long").alias("total_hours"))
    names = categories.select("category_id", F.col("name").alias("category"))
    return stats.join(names, "category_id", "left").select(
        "category_id", "category", "courses", "timed", "total_hours",
        F.when(F.col("timed") > 0, F.col("total_hours") / F.col("timed")).alias("avg_hours"))


def frequent_courses(enrollments: DataFrame, share: float = 0.01) -> DataFrame:
    """Courses holding at least ``share`` of the rows with a course, and their row counts.

    The counts are exact: they are added up before the shuffle, which leaves one row per
    course and task.
    """
    counts = enrollments.where(F.col("course_id").isNotNull()).groupBy("course_id").agg(F.count(F.lit(1)).alias("estimate"))
    total = enrollments.where(F.col("course_id").isNotNull()).count()
    return counts.where(F.col("estimate") >= total * share)


def course_capacity_report(courses: DataFrame, capacities: DataFrame, enrollments: DataFrame) -> DataFrame:
    """Enrollments of every stored course beside its declared capacity and the rate of the two."""
    counts = enrollments.where(F.col("participant_id").isNotNull()).groupBy("course_id").agg(
        F.count(F.lit(1)).alias("enrollments"))
    return (
        courses.select("course_id", "name").join(capacities.select("course_id", "capacity"), "course_id", "left")
        .join(counts, "course_id", "left")
        .select("course_id", "name", "capacity", F.coalesce("enrollments", F.lit(0)).alias("enrollments"))
        .withColumn("fill_rate", F.when(F.col("capacity") > 0, F.col("enrollments") / F.col("capacity")))
    )


def enrollment_retention(enrollments: DataFrame) -> DataFrame:
    """Per month of first enrollment, how many participants enroll again months later."""
    months = enrollments.where("participant_id is not null and enrolled_on is not null").select(
        "participant_id", (F.year("enrolled_on") * 12 + F.month("enrolled_on") - 1).alias("month")).distinct()
    first = months.groupBy("participant_id").agg(F.min("month").alias("first"))
    counts = months.join(first, "participant_id").groupBy("first", (F.col("month") - F.col("first")).alias("months_after")).agg(
        F.count(F.lit(1)).alias("participants"))
    sizes = counts.where("months_after = 0").select("first", F.col("participants").alias("size"))
    return counts.join(sizes, "first").select(
        F.format_string("%04d-%02d", F.floor(F.col("first") / 12), F.col("first") % 12 + 1).alias("cohort"),
        F.col("months_after").cast("int").alias("months_after"), "participants", (F.col("participants") / F.col("size")).alias("share"))


DISTINCT_PARTICIPANTS_BY_CATEGORY_SQL = """
SELECT k.category_id, k.name AS category, CAST(count(DISTINCT e.participant_id) AS BIGINT) AS participants
FROM enrollments e JOIN courses c ON e.course_id = c.course_id
JOIN categories k ON c.category_id = k.category_id
GROUP BY k.category_id, k.name
"""

DUPLICATE_ENROLLMENT_PAIRS_SQL = """
SELECT participant_id, course_id, CAST(count(*) AS BIGINT) AS enrollments,
       min(enrollment_id) AS first_enrollment_id
FROM enrollments WHERE participant_id IS NOT NULL AND course_id IS NOT NULL
GROUP BY participant_id, course_id HAVING count(*) >= 2
"""

PARTICIPANT_ENROLLMENT_HISTORY_SQL = """
SELECT p.participant_id, CAST(count(e.participant_id) AS BIGINT) AS enrollments,
       CAST(count(DISTINCT e.course_id) AS BIGINT) AS courses,
       min(e.enrolled_on) AS first_date, max(e.enrolled_on) AS last_date
FROM participants p LEFT JOIN enrollments e ON e.participant_id = p.participant_id
GROUP BY p.participant_id
"""

COURSE_MONTHLY_ENROLLMENTS_SQL = """
SELECT course_id, strftime(enrolled_on, '%Y-%m') AS month, CAST(count(*) AS BIGINT) AS enrollments
FROM enrollments WHERE course_id IS NOT NULL GROUP BY 1, 2
"""

CATEGORY_MONTHLY_ENROLLMENTS_SQL = """
SELECT c.category_id, strftime(e.enrolled_on, '%Y-%m') AS month,
       CAST(count(e.participant_id) AS BIGINT) AS enrollments
FROM enrollments e JOIN courses c ON e.course_id = c.course_id
JOIN categories k ON c.category_id = k.category_id
GROUP BY 1, 2
"""

CATEGORY_COURSE_STATS_SQL = """
SELECT c.category_id, k.name AS category, CAST(count(*) AS BIGINT) AS courses,
       CAST(count(c.duration_hours) AS BIGINT) AS timed,
       CAST(coalesce(sum(c.duration_hours), 0) AS BIGINT) AS total_hours,
       CASE WHEN count(c.duration_hours) > 0
            THEN coalesce(sum(c.duration_hours), 0) / count(c.duration_hours) END AS avg_hours
FROM courses c LEFT JOIN categories k ON c.category_id = k.category_id
GROUP BY c.category_id, k.name
"""


def monthly_enrollment_growth(enrollments: DataFrame) -> DataFrame:
    """Per calendar month with rows: enrollments, the previous calendar month's
    count (0 when it had none) and the change.  Rows without a date are left out.

    The previous month is found by an equi-join on the shifted month key, so no
    window orders the whole table.
    """
    counts = enrollments.where(F.col("enrolled_on").isNotNull()).groupBy(
        month_key("enrolled_on").alias("month")).agg(F.count(F.lit(1)).alias("enrollments"))
    shifted = counts.select(
        month_key(F.add_months(F.to_date(F.concat("month", F.lit("-01"))), 1)).alias("month"),
        F.col("enrollments").alias("previous"))
    return counts.join(shifted, "month", "left").select(
        "month", "enrollments", F.coalesce("previous", F.lit(0)).alias("previous_enrollments"),
        (F.col("enrollments") - F.coalesce("previous", F.lit(0))).alias("change"))


def dormant_participants(participants: DataFrame, enrollments: DataFrame, months: int = 12) -> DataFrame:
    """Participants without an enrollment in the ``months`` before the latest
    enrollment date of the whole table (never-enrolled people included).

    The cutoff is one scalar; each person's last date is a grouped maximum.
    """
    latest = enrollments.agg(F.max("enrolled_on")).first()[0]
    last = enrollments.where(F.col("participant_id").isNotNull()).groupBy("participant_id").agg(
        F.max("enrolled_on").alias("last_enrolled_on"))
    people = participants.select("participant_id", "name", "email").join(last, "participant_id", "left")
    if latest is None:
        return people
    cutoff = F.add_months(F.lit(latest), -months)
    return people.where(F.col("last_enrolled_on").isNull() | (F.col("last_enrolled_on") <= cutoff))


MONTHLY_ENROLLMENT_GROWTH_SQL = """
WITH c AS (SELECT strftime(enrolled_on, '%Y-%m') AS month, CAST(count(*) AS BIGINT) AS n
           FROM enrollments WHERE enrolled_on IS NOT NULL GROUP BY 1)
SELECT c.month, c.n AS enrollments, coalesce(p.n, 0) AS previous_enrollments, c.n - coalesce(p.n, 0) AS change
FROM c LEFT JOIN c p ON p.month = strftime(CAST(c.month || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m')
"""

DORMANT_PARTICIPANTS_SQL = """
WITH last AS (SELECT participant_id, max(enrolled_on) AS last_enrolled_on FROM enrollments
              WHERE participant_id IS NOT NULL GROUP BY participant_id)
SELECT p.participant_id, p.name, p.email, l.last_enrolled_on
FROM participants p LEFT JOIN last l ON p.participant_id = l.participant_id
WHERE l.last_enrolled_on IS NULL
   OR l.last_enrolled_on <= CAST((SELECT max(enrolled_on) FROM enrollments) - INTERVAL 12 MONTH AS DATE)
"""
