"""Small Hadoop FileSystem helpers, so paths work on any scheme Spark supports
(file://, hdfs://, s3a://) the same way."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = _path(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it does not exist)."""
    p, fs = _path(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def has_data_files(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds at least one visible file, at any depth."""
    p, fs = _path(spark, path)
    if not fs.exists(p):
        return False
    root = str(fs.makeQualified(p).toUri().getPath()).rstrip("/")
    it = fs.listFiles(p, True)
    while it.hasNext():
        full = str(it.next().getPath().toUri().getPath())
        relative = full[len(root):].strip("/").split("/")
        if not any(x.startswith(("_", ".")) for x in relative):
            return True
    return False


def write_marker(spark: SparkSession, path: str) -> None:
    p, fs = _path(spark, path)
    fs.create(p, True).close()


def escape_partition_value(spark: SparkSession, value: str) -> str:
    """Escape a value the way Spark names Hive-style partition directories."""
    return spark.sparkContext._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.escapePathName(value)
