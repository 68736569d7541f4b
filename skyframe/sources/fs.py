"""Small filesystem helpers over Hadoop's FileSystem API, so any Spark-supported URI works."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, uri: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(uri)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def qualified(spark: SparkSession, uri: str) -> str:
    """The URI with its scheme and host, so that two names of one place are equal."""
    fs, path = _fs(spark, uri)
    return fs.makeQualified(path).toString().rstrip("/")


def exists(spark: SparkSession, uri: str) -> bool:
    fs, path = _fs(spark, uri)
    return bool(fs.exists(path))


def list_names(spark: SparkSession, uri: str) -> list[str]:
    """Names of the entries directly inside a folder ([] when it does not exist)."""
    fs, path = _fs(spark, uri)
    if not fs.exists(path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(path)]


def touch(spark: SparkSession, uri: str) -> None:
    """Create an empty marker file (a commit flag written after the data it guards)."""
    fs, path = _fs(spark, uri)
    fs.create(path, True).close()
