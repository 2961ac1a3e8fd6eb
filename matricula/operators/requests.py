"""Raw request logs: one request per ``seq``, replay and lateness audits, and
strict parsing of the typed fields with quarantine of what cannot be read.

A log may hold replayed copies of a post (same ``seq``, same values).  Every
job reads requests through ``requests_of`` so a copy is never processed twice.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matricula.functions.text import date_malformed, int_malformed, parse_date, parse_int
from matricula.plans.lineage import reliable_checkpoint

LOGS = ("category_requests", "course_requests", "participant_requests", "enrollment_requests", "login_attempts")


def requests_of(log: DataFrame, *kinds: str) -> DataFrame:
    """One row per ``seq`` (copies share every value), optionally of some kinds."""
    if kinds:
        log = log.where(F.col("kind").isin(*kinds))
    return log.dropDuplicates(["seq"])


def time_column(log: DataFrame) -> str:
    return "attempted_at" if "attempted_at" in log.columns else "received_at"


def late_requests(requests: DataFrame, time_col: str, group: str, num_partitions: int | None = None) -> DataFrame:
    """Flag requests received earlier than some request of the same ``group``
    (log) with a smaller seq.

    The running maximum of the received time along seq is computed per seq
    range: rows are range-partitioned on (group, seq), each partition reports
    its maximum per group (a table bounded by partitions times groups), and
    inside a partition a window adds the local running maximum.  No task ever
    holds a whole log.  The ranged rows are checkpointed so both branches see
    the same partitions.
    """
    spark = requests.sparkSession
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = reliable_checkpoint(
        requests.repartitionByRange(parts, group, "seq").withColumn("_part", F.spark_partition_id())
    )
    part_max = ranged.groupBy(group, "_part").agg(F.max(time_col).alias("_pmax"))
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    prior_parts = part_max.select(group, "_part", F.max("_pmax").over(before).alias("_prior"))
    local = Window.partitionBy("_part", group).orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    flagged = ranged.join(F.broadcast(prior_parts), [group, "_part"]).withColumn(
        "_earlier_max", F.greatest(F.col("_prior"), F.max(time_col).over(local))
    )
    return flagged.withColumn(
        "late", F.coalesce(F.col(time_col) < F.col("_earlier_max"), F.lit(False))
    ).drop("_part", "_prior", "_earlier_max")


def dedupe_request_log(logs: dict[str, DataFrame], out_dir: str | None = None) -> DataFrame:
    """Per log: rows read, distinct requests, replayed copies and late requests.

    A log without rows has a row of zeros.

    The five logs are audited in one plan keyed by log name.  With ``out_dir``
    a deduplicated copy of each log, ordered by seq, is written to
    ``out_dir/<log>``.
    """
    if out_dir is not None:
        for name, log in logs.items():
            parts = int(log.sparkSession.conf.get("spark.sql.shuffle.partitions"))
            (requests_of(log).repartitionByRange(parts, "seq").sortWithinPartitions("seq")
             .write.mode("errorifexists").parquet(f"{out_dir}/{name}"))
    arrivals = reduce(DataFrame.unionByName, [
        log.select(F.lit(name).alias("log"), "seq", F.col(time_column(log)).alias("received_at"))
        for name, log in logs.items()
    ])
    rows = arrivals.groupBy("log").agg(F.count(F.lit(1)).alias("rows"))
    unique = arrivals.dropDuplicates(["log", "seq"])
    stats = late_requests(unique, "received_at", "log").groupBy("log").agg(
        F.count(F.lit(1)).alias("requests"), F.count_if("late").cast("long").alias("late"))
    names = arrivals.sparkSession.createDataFrame([(name,) for name in logs], "log string")
    full = names.join(rows, "log", "left").join(stats, "log", "left").fillna(0, ["rows", "requests", "late"])
    return full.select("log", "rows", "requests", (F.col("rows") - F.col("requests")).alias("replayed"), "late")


# Typed fields of each log that hold raw text: (field, kind of value).
CHECKED_FIELDS = {
    "course_requests": [("duration_hours", "int32"), ("category_id", "int64")],
    "participant_requests": [("age", "int32")],
    "enrollment_requests": [("participant_id", "int64"), ("course_id", "int64"), ("enrolled_on", "date")],
}


def _malformed(field: str, kind: str):
    if kind == "date":
        return date_malformed(field)
    return int_malformed(field, 32 if kind == "int32" else 64)


def _parsed(field: str, kind: str):
    if kind == "date":
        return parse_date(field)
    return parse_int(field, 32 if kind == "int32" else 64)


def malformed_fields(log_name: str, log: DataFrame) -> DataFrame:
    """(log, seq, field, value) for every checked field that cannot be read."""
    fields = CHECKED_FIELDS[log_name]
    reqs = requests_of(log).where(F.col("kind") != "delete")
    entries = F.array(*[
        F.when(_malformed(f, k), F.struct(F.lit(f).alias("field"), F.col(f).alias("value")))
        for f, k in fields
    ])
    return reqs.select("seq", F.explode(F.filter(entries, lambda x: x.isNotNull())).alias("m")).select(
        F.lit(log_name).alias("log"), "seq", "m.field", "m.value"
    )


def typed_requests(log_name: str, log: DataFrame) -> DataFrame:
    """The log's requests with every checked field parsed (null when blank or malformed).

    Plain-text passwords are not carried into the typed copy.
    """
    reqs = requests_of(log).drop("password")
    for f, k in CHECKED_FIELDS.get(log_name, []):
        reqs = reqs.withColumn(f, _parsed(f, k))
    return reqs


def quarantine_malformed_requests(logs: dict[str, DataFrame], out_dir: str | None = None) -> DataFrame:
    """Malformed number and date fields of the course, participant and enrollment logs.

    With ``out_dir`` the quarantined fields go to ``out_dir/quarantine`` and the
    typed requests to ``out_dir/typed/<log>``.
    """
    bad = reduce(DataFrame.unionByName, [malformed_fields(n, logs[n]) for n in CHECKED_FIELDS])
    if out_dir is not None:
        bad.write.mode("errorifexists").parquet(f"{out_dir}/quarantine")
        for name in CHECKED_FIELDS:
            typed_requests(name, logs[name]).write.mode("errorifexists").parquet(f"{out_dir}/typed/{name}")
    return bad


def enrollment_request_replay_check(enrollment_requests: DataFrame) -> DataFrame:
    """Seqs seen more than once, and whether all their copies are identical."""
    row = F.struct(*[F.col(c) for c in enrollment_requests.columns])
    grouped = enrollment_requests.groupBy("seq").agg(
        F.count(F.lit(1)).alias("copies"), F.min(row).alias("_lo"), F.max(row).alias("_hi")
    )
    return grouped.where(F.col("copies") > 1).select(
        "seq", "copies", F.col("_lo").eqNullSafe(F.col("_hi")).alias("identical")
    )


ENROLLMENT_REQUEST_REPLAY_CHECK_SQL = """
SELECT seq, CAST(count(*) AS BIGINT) AS copies,
       count(DISTINCT (received_at, kind, enrollment_id, participant_id, course_id, enrolled_on)) = 1
         AS identical
FROM enrollment_requests GROUP BY seq HAVING count(*) > 1
"""

REQUEST_LOG_AUDIT_SQL = """
WITH arrivals AS (
  SELECT 'category_requests' AS log, seq, received_at AS t FROM category_requests
  UNION ALL SELECT 'course_requests', seq, received_at FROM course_requests
  UNION ALL SELECT 'participant_requests', seq, received_at FROM participant_requests
  UNION ALL SELECT 'enrollment_requests', seq, received_at FROM enrollment_requests
  UNION ALL SELECT 'login_attempts', seq, attempted_at FROM login_attempts
), counted AS (
  SELECT log, count(*) AS rows FROM arrivals GROUP BY log
), flagged AS (
  SELECT log, seq, t < max(t) OVER (PARTITION BY log ORDER BY seq
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS late
  FROM (SELECT DISTINCT log, seq, t FROM arrivals)
)
SELECT c.log, CAST(c.rows AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS requests,
       CAST(c.rows - count(*) AS BIGINT) AS replayed,
       CAST(count(*) FILTER (WHERE f.late) AS BIGINT) AS late
FROM counted c JOIN flagged f ON c.log = f.log
GROUP BY c.log, c.rows
"""
