"""Dashboard aggregates: totals, most-enrolled courses, enrollments per
category and per month, and the chart series built from them.

Enrollments are counted per course before any join: the partial (map-side)
aggregation collapses a hot course to one row per task before the shuffle, and
the joins then touch one row per course instead of one per enrollment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matricula.functions.text import month_key
from matricula.plans.lineage import reliable_checkpoint
from matricula.plans.ordering import with_positions

TOP_K = 5


def total_courses(courses: DataFrame) -> DataFrame:
    return courses.agg(F.count(F.lit(1)).alias("total_courses"))


def total_participants(participants: DataFrame) -> DataFrame:
    return participants.agg(F.count(F.lit(1)).alias("total_participants"))


def enrollments_per_course(enrollments: DataFrame) -> DataFrame:
    """(course_id, enrollments): rows with a non-null participant, per course id."""
    return (
        enrollments.where(F.col("course_id").isNotNull())
        .groupBy("course_id")
        .agg(F.count("participant_id").alias("enrollments"))
    )


def enrollment_counts(enrollments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``enrollments_per_course`` and ``monthly_counts`` from one scan of the enrollments.

    Both are summed up from a stored count per course and month.
    """
    counts = reliable_checkpoint(enrollments.groupBy("course_id", month_key("enrolled_on").alias("month")).agg(
        F.count("participant_id").alias("people"), F.count(F.lit(1)).alias("rows")))
    per_course = counts.where("course_id is not null").groupBy("course_id").agg(F.sum("people").alias("enrollments"))
    return per_course, counts.groupBy("month").agg(F.sum("rows").alias("enrollments"))


def counted_courses(per_course: DataFrame, courses: DataFrame) -> DataFrame:
    """Per stored course with at least one enrollment row: id, name, count."""
    return per_course.join(courses.select("course_id", "name"), "course_id")


def top_courses(enrollments: DataFrame, courses: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` courses with most enrollments, ties by course id."""
    return most_enrolled(enrollments_per_course(enrollments), courses, k)


def most_enrolled(per_course: DataFrame, courses: DataFrame, k: int = TOP_K) -> DataFrame:
    """``top_courses`` from the enrollments per course."""
    top = counted_courses(per_course, courses).orderBy(F.desc("enrollments"), "course_id").limit(k)
    # At most k rows: a global window here is bounded by k.
    rank = F.row_number().over(Window.orderBy(F.desc("enrollments"), "course_id"))
    return top.select(rank.cast("int").alias("rank"), "course_id", "name", "enrollments")


def course_enrollment_ranking(enrollments: DataFrame, courses: DataFrame) -> DataFrame:
    """Every counted course with its distinct 1-based rank."""
    ranked = with_positions(
        counted_courses(enrollments_per_course(enrollments), courses), [F.desc("enrollments"), F.asc("course_id")], "rank"
    )
    return ranked.select("course_id", "name", "enrollments", "rank")


def enrollments_by_category(
    enrollments: DataFrame, courses: DataFrame, categories: DataFrame
) -> DataFrame:
    """Enrollment rows (not people) with a non-null participant per category."""
    return summed_by_category(enrollments_per_course(enrollments), courses, categories)


def summed_by_category(per_course: DataFrame, courses: DataFrame, categories: DataFrame) -> DataFrame:
    """``enrollments_by_category`` from the enrollments per course."""
    per_course = per_course.join(
        courses.select("course_id", "category_id").where(F.col("category_id").isNotNull()), "course_id"
    )
    per_category = per_course.groupBy("category_id").agg(F.sum("enrollments").alias("enrollments"))
    return per_category.join(
        categories.select("category_id", F.col("name").alias("category")), "category_id"
    ).select("category_id", "category", F.col("enrollments").cast("long"))


def monthly_counts(enrollments: DataFrame) -> DataFrame:
    """(month, enrollments): every row counts; null dates form the null month."""
    return enrollments.groupBy(month_key("enrolled_on").alias("month")).agg(
        F.count(F.lit(1)).alias("enrollments")
    )


def monthly_enrollments(enrollments: DataFrame) -> DataFrame:
    """Monthly counts in month order, null month first, with a 1-based position.

    One row per calendar month present, so the ordering window is bounded by
    the span of dates, not by the number of enrollments.
    """
    return months_in_order(monthly_counts(enrollments))


def months_in_order(months: DataFrame) -> DataFrame:
    """``monthly_enrollments`` from the monthly counts."""
    order = Window.orderBy(F.asc_nulls_first("month"))
    return months.select(
        F.row_number().over(order).cast("int").alias("position"), "month", "enrollments"
    )


def _series(df: DataFrame, name: str, order_col: str, label: str) -> DataFrame:
    entries = F.array_sort(F.collect_list(F.struct(F.col(order_col).alias("o"),
                                                   F.col(label).alias("l"),
                                                   F.col("enrollments").alias("v"))))
    return df.agg(entries.alias("e")).select(
        F.lit(name).alias("series"),
        F.transform("e", lambda x: x["l"]).alias("labels"),
        F.transform("e", lambda x: x["v"]).alias("values"),
    )


def chart_series(enrollments: DataFrame, courses: DataFrame, categories: DataFrame) -> DataFrame:
    """Aligned label and value arrays for the three dashboard charts.

    Each series collects one small aggregate: at most ``TOP_K`` courses, one row
    per category and one per month.
    """
    per_course, monthly = enrollment_counts(enrollments)
    top = most_enrolled(per_course, courses)
    cats = summed_by_category(per_course, courses, categories)
    months = months_in_order(monthly)
    return (
        _series(top, "top_courses", "rank", "name")
        .unionByName(_series(cats, "by_category", "category_id", "category"))
        .unionByName(_series(months, "by_month", "position", "month"))
    )


def chart_series_json(series: DataFrame) -> DataFrame:
    """The chart series with labels and values as JSON arrays that an HTML script can hold."""
    labels = F.to_json("labels")
    for sign in "<>&'":
        labels = F.replace(labels, F.lit(sign), F.lit(f"\\u{ord(sign):04x}"))
    return series.select("series", labels.alias("labels"), F.to_json("values").alias("values"))


def dashboard(
    courses: DataFrame, participants: DataFrame, enrollments: DataFrame, categories: DataFrame
) -> DataFrame:
    """The whole dashboard in one row."""
    per_course, monthly = enrollment_counts(enrollments)
    top = most_enrolled(per_course, courses).agg(
        F.array_sort(F.collect_list(F.struct("rank", "course_id", "name", "enrollments"))).alias("top_courses")
    )
    cats = summed_by_category(per_course, courses, categories).agg(
        F.array_sort(F.collect_list(F.struct("category_id", "category", "enrollments"))).alias("by_category")
    )
    months = months_in_order(monthly).agg(
        F.array_sort(F.collect_list(F.struct("position", "month", "enrollments"))).alias("m")
    ).select(F.transform("m", lambda x: F.struct(x["month"].alias("month"),
                                                x["enrollments"].alias("enrollments"))).alias("by_month"))
    # Each part is a single row; stacking them and taking the one non-null
    # value per column combines them without any join.
    parts = [total_courses(courses), total_participants(participants), top, cats, months]
    stacked = parts[0]
    for part in parts[1:]:
        stacked = stacked.unionByName(part, allowMissingColumns=True)
    columns = ["total_courses", "total_participants", "top_courses", "by_category", "by_month"]
    return stacked.agg(*[F.first(c, ignorenulls=True).alias(c) for c in columns]).select(
        F.coalesce("total_courses", F.lit(0)).alias("total_courses"),
        F.coalesce("total_participants", F.lit(0)).alias("total_participants"),
        "top_courses", "by_category", "by_month")


TOP_COURSES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n DESC, course_id) AS INT) AS rank, course_id, name,
       n AS enrollments
FROM (SELECT c.course_id, c.name, CAST(count(e.participant_id) AS BIGINT) AS n
      FROM enrollments e JOIN courses c ON e.course_id = c.course_id
      GROUP BY c.course_id, c.name)
ORDER BY n DESC, course_id LIMIT 5
"""

ENROLLMENTS_BY_CATEGORY_SQL = """
SELECT k.category_id, k.name AS category, CAST(count(e.participant_id) AS BIGINT) AS enrollments
FROM enrollments e JOIN courses c ON e.course_id = c.course_id
JOIN categories k ON c.category_id = k.category_id
GROUP BY k.category_id, k.name
"""

MONTHLY_ENROLLMENTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY month NULLS FIRST) AS INT) AS position, month, enrollments
FROM (SELECT strftime(enrolled_on, '%Y-%m') AS month, CAST(count(*) AS BIGINT) AS enrollments
      FROM enrollments GROUP BY 1)
"""

COURSE_ENROLLMENT_RANKING_SQL = """
SELECT course_id, name, n AS enrollments,
       CAST(row_number() OVER (ORDER BY n DESC, course_id) AS BIGINT) AS rank
FROM (SELECT c.course_id, c.name, CAST(count(e.participant_id) AS BIGINT) AS n
      FROM enrollments e JOIN courses c ON e.course_id = c.course_id
      GROUP BY c.course_id, c.name)
"""

TOTAL_COURSES_SQL = "SELECT CAST(count(*) AS BIGINT) AS total_courses FROM courses"
TOTAL_PARTICIPANTS_SQL = "SELECT CAST(count(*) AS BIGINT) AS total_participants FROM participants"

MONTHLY_COUNTS_SQL = """
SELECT strftime(enrolled_on, '%Y-%m') AS month, CAST(count(*) AS BIGINT) AS enrollments
FROM enrollments GROUP BY 1
"""
