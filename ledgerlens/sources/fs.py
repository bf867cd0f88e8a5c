"""Small file-system questions answered through the session's Hadoop file system, so they
work the same on local disk, HDFS or an object store."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = _path(spark, path)
    return bool(fs.exists(p))


def publish(spark: SparkSession, attempt: str, target: str) -> None:
    """Rename a finished folder to its final name, which must be free."""
    source, fs = _path(spark, attempt)
    to, _ = _path(spark, target)
    fs.mkdirs(to.getParent())
    if fs.exists(to) or not fs.rename(source, to):
        raise FileExistsError(f"could not publish {attempt} as {target}")


def is_directory(spark: SparkSession, path: str) -> bool:
    p, fs = _path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def remove_own(spark: SparkSession, path: str) -> None:
    """Remove a working folder. Only for one that the calling job made itself in this run."""
    p, fs = _path(spark, path)
    fs.delete(p, True)
