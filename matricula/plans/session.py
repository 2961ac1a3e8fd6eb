"""Session settings the jobs are tuned for.

Adaptive execution re-plans joins at run time (a side that turns out small is
broadcast, skewed partitions are split) and coalesces small shuffle partitions.
Timestamps are read in UTC so day and month keys do not depend on the machine.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "matricula", **conf: str) -> SparkSession:
    """A session with the recommended settings plus ``conf`` overrides."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def apply_recommended(spark: SparkSession) -> SparkSession:
    """Set the recommended runtime settings on an existing session."""
    for key, value in RECOMMENDED.items():
        spark.conf.set(key, value)
    return spark


def size_shuffles(spark: SparkSession, input_bytes: int, target_partition_bytes: int = 128 * 1024 * 1024) -> int:
    """Set shuffle partitions so each holds about ``target_partition_bytes``.

    Adaptive execution coalesces partitions that turn out small, so erring on
    the high side costs little, while too few partitions spill or run out of
    memory.  Range-partitioned numbering (``plans.ordering``) uses the same
    count.  Returns the number set.
    """
    parts = max(int(spark.sparkContext.defaultParallelism), -(-int(input_bytes) // target_partition_bytes))
    spark.conf.set("spark.sql.shuffle.partitions", str(parts))
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", str(target_partition_bytes))
    return parts
