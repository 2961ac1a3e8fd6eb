"""Reliable storage for checkpoints and job outputs.

Plans that must be computed once (iterative rounds, random salts, positions
that depend on partitioning) cut their lineage by writing a Parquet table to
the shared folder the cluster names in ``spark.checkpoint.dir`` and reading it
back.  That costs one job (an eager ``DataFrame.checkpoint()`` computes its
plan twice unless cached) and gives the optimizer real file sizes, so a small
intermediate result can be broadcast by adaptive execution.  Job outputs
(exports, snapshots, stream sinks) go to fresh sub-folders of that same shared
folder unless the caller names a destination.  The only folders removed are
those of passing tables, which the same run made.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, registered with the context.

    The setting is read from the session.  Only a local-mode session without the
    setting gets a private folder, because local mode has a single machine.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if current:
        base = configured or os.path.dirname(current.rstrip("/"))
        return _strip_scheme(base)
    if configured:
        sc.setCheckpointDir(configured)
        return _strip_scheme(configured)
    if sc.master.startswith("local"):
        base = tempfile.mkdtemp(prefix="matricula-checkpoints-")
        sc.setCheckpointDir(base)
        return base
    raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")


def _strip_scheme(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") and not path.startswith("file://") else (
        path[len("file://"):] if path.startswith("file://") else path
    )


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under the shared folder (not yet created)."""
    return os.path.join(shared_dir(spark), "jobs", f"{label}-{uuid.uuid4().hex[:12]}")


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as a table in the shared folder and read it back.

    The write commits exactly one attempt per task, so even a plan with random
    values (salts) reads back as one consistent result.
    """
    spark = df.sparkSession
    path = os.path.join(shared_dir(spark), "tables", uuid.uuid4().hex)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def passing_table(df: DataFrame) -> tuple[DataFrame, Callable[[], None]]:
    """``reliable_checkpoint(df)`` and a function that removes its folder once nothing reads it any more."""
    jvm, conf = df.sparkSession._jvm, df.sparkSession._jsc.hadoopConfiguration()
    folder = os.path.join(shared_dir(df.sparkSession), "tables", uuid.uuid4().hex)
    df.write.mode("errorifexists").parquet(folder)

    def remove() -> None:
        path = jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(conf).delete(path, True)

    return df.sparkSession.read.schema(df.schema).parquet(folder), remove


def free_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of finished jobs, which it does once the driver has collected their plans."""
    spark.sparkContext._jvm.System.gc()
