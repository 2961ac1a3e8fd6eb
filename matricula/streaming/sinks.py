"""Idempotent per-micro-batch outputs for ``foreachBatch`` sinks.

Structured Streaming may run a micro-batch again after a failure, with the
same batch id and the same rows.  Every output of batch ``n`` is written to its
own ``.../batch=n`` folder with overwrite, and the outcome folder is written
last, so a batch whose outcomes exist is complete and isn't written again on a re-run.
Readers take the union of all batch folders, or, where a batch may decide
earlier rows anew, the rows that hold (``read_latest``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matricula.sources.tables import path_exists


def batch_path(base: str, batch_id: int) -> str:
    return f"{base}/batch={batch_id}"


def committed(spark: SparkSession, base: str, batch_id: int) -> bool:
    return path_exists(spark, batch_path(base, batch_id) + "/_SUCCESS")


def done_before(spark: SparkSession, batch: DataFrame, base: str, batch_id: int) -> bool:
    """Whether an earlier attempt completed this micro-batch.

    Its rows are read all the same: Spark ends a stateful query whose batch didn't store its state.
    """
    done = committed(spark, base, batch_id)
    if done:
        batch.write.format("noop").mode("overwrite").save()
    return done


def write_batch(df: DataFrame, base: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(batch_path(base, batch_id))


def read_batches(spark: SparkSession, base: str, schema, before: int | None = None) -> DataFrame:
    """Union of the batch folders (empty with ``schema`` when none).

    ``before`` leaves out that batch and later ones: a batch that runs again after a stop must
    not meet what its first attempt wrote.
    """
    if not path_exists(spark, base):
        return spark.createDataFrame([], schema)
    stored = [f for f in schema.fields if f.name != "batch"]
    rows = spark.read.schema(T.StructType([*stored, T.StructField("batch", T.LongType())])).parquet(base)
    if before is not None:
        rows = rows.where(F.col("batch") < before)
    return rows.select(*[f.name for f in schema.fields])


def read_latest(spark: SparkSession, base: str, schema, before: int | None = None) -> DataFrame:
    """The rows that hold when every batch replaces all rows from its smallest ``seq`` on.

    Only one row per batch is compared across batches; the rows themselves aren't shuffled.
    """
    rows = read_batches(spark, base, T.StructType([*schema.fields, T.StructField("batch", T.LongType())]), before)
    later = Window.orderBy(F.desc("batch")).rowsBetween(Window.unboundedPreceding, -1)
    ends = rows.groupBy("batch").agg(F.min("seq").alias("_first")).select("batch", F.min("_first").over(later).alias("_end"))
    return rows.join(F.broadcast(ends), "batch").where("_end is null or seq < _end").select(*schema.names)
