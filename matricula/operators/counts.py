"""A stored per-course enrollment count table maintained by merging deltas.

Each merge reads the current version, adds the delta's per-course counts with
a full outer join (existing courses updated, new ones inserted, none removed)
and writes the next version to its own folder.  The delta's fingerprint is
recorded in a ledger beside the versions; merging a delta whose fingerprint is
already there has no effect, so a rerun after a stop never counts twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matricula.sources.snapshots import fingerprint
from matricula.streaming.sinks import path_exists

COUNTS = T.StructType([T.StructField("course_id", T.LongType()), T.StructField("enrollments", T.LongType())])
LEDGER = T.StructType([T.StructField("delta", T.StringType()), T.StructField("version", T.IntegerType())])


def course_counts(enrollments: DataFrame) -> DataFrame:
    """(course_id, enrollments) over rows with a course."""
    return enrollments.where(F.col("course_id").isNotNull()).groupBy("course_id").agg(
        F.count(F.lit(1)).alias("enrollments"))


def merge_counts(state: DataFrame, delta_counts: DataFrame) -> DataFrame:
    joined = state.alias("s").join(delta_counts.alias("d"), "course_id", "full_outer")
    return joined.select("course_id", (F.coalesce(F.col("s.enrollments"), F.lit(0))
                                       + F.coalesce(F.col("d.enrollments"), F.lit(0))).alias("enrollments"))


def _versions(spark: SparkSession, table_dir: str) -> list[int]:
    ledger = os.path.join(table_dir, "ledger")
    if not path_exists(spark, ledger):
        return []
    return sorted(r[0] for r in spark.read.schema(LEDGER).parquet(ledger).select("version").collect())


def current_version(spark: SparkSession, table_dir: str) -> DataFrame:
    versions = _versions(spark, table_dir)
    if not versions:
        raise FileNotFoundError(f"no count table at {table_dir}")
    return spark.read.schema(COUNTS).parquet(os.path.join(table_dir, f"version={versions[-1]}"))


def create_count_table(spark: SparkSession, table_dir: str, initial: DataFrame, label: str = "initial") -> None:
    """Version 0 of a count table from ``initial`` (course_id, enrollments)."""
    initial.select("course_id", F.col("enrollments").cast("long")).write.mode("errorifexists").parquet(
        os.path.join(table_dir, "version=0"))
    spark.createDataFrame([(label, 0)], LEDGER).write.mode("append").parquet(os.path.join(table_dir, "ledger"))


def upsert_course_counts(spark: SparkSession, table_dir: str, delta: DataFrame) -> DataFrame:
    """Merge newly arrived enrollment rows into the count table; idempotent per delta."""
    tag = "delta-" + "-".join(str(x) for x in fingerprint(delta.select("enrollment_id", "course_id")))
    ledger_path = os.path.join(table_dir, "ledger")
    ledger = spark.read.schema(LEDGER).parquet(ledger_path)
    if ledger.where(F.col("delta") == tag).limit(1).count() > 0:
        return current_version(spark, table_dir)
    version = max(_versions(spark, table_dir)) + 1
    merged = merge_counts(current_version(spark, table_dir), course_counts(delta))
    merged.write.mode("overwrite").parquet(os.path.join(table_dir, f"version={version}"))
    spark.createDataFrame([(tag, version)], LEDGER).write.mode("append").parquet(ledger_path)
    return current_version(spark, table_dir)


COURSE_COUNTS_SQL = """
SELECT course_id, CAST(count(*) AS BIGINT) AS enrollments FROM enrollments
WHERE course_id IS NOT NULL GROUP BY course_id
"""
