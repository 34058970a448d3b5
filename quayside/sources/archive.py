"""The Parquet archive of a topic, and tables derived from it.

The archiver writes with Spark's streaming file sink, which records committed
files in ``<archive>/_spark_metadata``. Reading the archive by its root path
goes through that log, so files a failed batch left behind are never read; a
glob such as ``<archive>/*.parquet`` would read them, and must not be used.

Rewrites (deduplication, compaction, re-partitioning) never modify a
directory in place. Each writes a complete new version next to the old ones
and then points a catalog table at it in one metadata operation, so readers by
name see the old version or the new one, never a mixture.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.envelope import ENVELOPE, ENVELOPE_COLUMNS, utc_date
from quayside.sources import fs


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The archive's committed rows, read by root path through the sink's log."""
    if not fs.exists(spark, path):
        return spark.createDataFrame([], ENVELOPE)
    return spark.read.schema(ENVELOPE).parquet(path).select(*ENVELOPE_COLUMNS)


def _quote(name: str) -> str:
    return ".".join(f"`{p}`" for p in name.split("."))


def register_table(spark: SparkSession, name: str, path: str, source: str = "parquet") -> DataFrame:
    """Create a named external table over ``path``, or re-point an existing one.

    Registering twice only refreshes the table: it never copies data. The
    table is refreshed before it is returned, so files committed since the
    last read are visible.
    """
    if spark.catalog.tableExists(name):
        current = spark.sql(f"DESCRIBE TABLE EXTENDED {_quote(name)}").where(F.col("col_name") == "Location").collect()
        location = current[0].data_type if current else None
        if location is None or location.rstrip("/") != _qualified(spark, path).rstrip("/"):
            spark.sql(f"ALTER TABLE {_quote(name)} SET LOCATION '{path}'")
    else:
        spark.catalog.createTable(name, path=path, source=source)
    spark.catalog.refreshTable(name)
    return spark.table(name)


def _qualified(spark: SparkSession, path: str) -> str:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return str(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(p).toString())


def read_by_name(spark: SparkSession, name: str) -> DataFrame:
    """Read a registered table after refreshing its file listing."""
    spark.catalog.refreshTable(name)
    return spark.table(name)


def archive_partition_summary_sql(name: str) -> str:
    """Per-partition summary of an archive table, answered by name."""
    return f"""
        SELECT topic, partition AS msg_partition, count(*) AS messages,
               min(offset) AS first_offset, max(offset) AS last_offset
        FROM {_quote(name)} GROUP BY topic, partition
    """


def publish_version(
    spark: SparkSession,
    df: DataFrame,
    name: str,
    versions_root: str,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Write ``df`` as a new version under ``versions_root`` and point table ``name`` at it.

    The version directory is complete (its job committed) before the table
    moves, so the switch is atomic for readers by name. Old versions are left
    in place for readers that still hold them.
    """
    target = f"{versions_root.rstrip('/')}/v-{uuid.uuid4().hex}"
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(target)
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {_quote(name)} SET LOCATION '{target}'")
        if partition_by:
            spark.sql(f"ALTER TABLE {_quote(name)} RECOVER PARTITIONS")
    else:
        spark.catalog.createTable(name, path=target, source="parquet")
        if partition_by:
            spark.sql(f"ALTER TABLE {_quote(name)} RECOVER PARTITIONS")
    spark.catalog.refreshTable(name)
    return spark.table(name)


def dedup_rewrite(spark: SparkSession, archive: DataFrame, name: str, versions_root: str) -> DataFrame:
    """Write the archive with one row per message id as a new table version."""
    return publish_version(spark, archive.dropDuplicates(["topic", "partition", "offset"]), name, versions_root)


def directory_bytes(spark: SparkSession, path: str) -> int:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return int(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getContentSummary(p).getLength())


def data_file_count(spark: SparkSession, path: str) -> int:
    """Committed-or-not Parquet files under a directory (hidden entries excluded)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    f = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    it = f.listFiles(p, True)
    n = 0
    while it.hasNext():
        s = str(it.next().getPath().toUri().getPath())
        rel = s[len(str(f.makeQualified(p).toUri().getPath())):].strip("/").split("/")
        if s.endswith(".parquet") and not any(x.startswith(("_", ".")) for x in rel):
            n += 1
    return n


def compact(
    spark: SparkSession,
    archive_path: str,
    name: str,
    versions_root: str,
    target_file_bytes: int = 128 * 1024 * 1024,
) -> DataFrame:
    """Merge the archive's many small files into about ``size / target`` large ones, never into more than it has.

    Rows pass through unchanged (repeated rows kept); a round-robin
    repartition gives files of even size without any key skew. The running
    archiver's sink and checkpoint are untouched, so a restart keeps appending
    to the live archive exactly once.
    """
    total = directory_bytes(spark, archive_path)
    rows = read_archive(spark, archive_path)
    files = max(1, min(math.ceil(total / target_file_bytes), len(rows.inputFiles())))
    return publish_version(spark, rows.repartition(files), name, versions_root)


def partitioned_rewrite(
    spark: SparkSession, archive: DataFrame, name: str, versions_root: str
) -> DataFrame:
    """Rewrite the flat archive partitioned by topic and UTC day of the message timestamp.

    Spark sizes the writers by the data: small days share one, and a busy day
    of a hot topic is written by as many as it needs.
    """
    dated = archive.withColumn("msg_date", utc_date())
    laid_out = dated.hint("rebalance", "topic", "msg_date")
    return publish_version(spark, laid_out, name, versions_root, partition_by=("topic", "msg_date")).select(
        *ENVELOPE_COLUMNS, "msg_date"
    )
