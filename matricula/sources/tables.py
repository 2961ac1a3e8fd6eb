"""Read the stored tables and request logs with their declared schemas.

Reading with an explicit schema skips inference and lets Catalyst prune columns
and push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matricula import schemas


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the cluster file system (HDFS, object store or local)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def table_path(spark: SparkSession, tables_dir: str, name: str) -> str:
    """Location of table ``name`` under ``tables_dir``: ``<name>.parquet`` or else ``<name>``."""
    plain = f"{tables_dir.rstrip('/')}/{name}"
    return plain + ".parquet" if path_exists(spark, plain + ".parquet") else plain


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table or log, cast to its declared schema, columns in declared order."""
    schema = schemas.TABLES[name]
    df = spark.read.parquet(table_path(spark, tables_dir, name))
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_tables(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, tables_dir, n) for n in names]
