"""Small helpers over the cluster file system (whatever ``spark.checkpoint.dir`` uses).

Paths go through Hadoop's ``FileSystem`` so that the same code works on local
disks, HDFS and object stores.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if it does not exist)."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(jpath)]


def delete(spark: SparkSession, path: str) -> None:
    """Remove ``path`` with all it holds; callers pass only paths that they created themselves."""
    fs, jpath = _fs(spark, path)
    fs.delete(jpath, True)
