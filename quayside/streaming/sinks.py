"""Replay-safe ``foreachBatch`` sinks.

A micro-batch that failed after writing but before its commit is run again
with the same batch id and the same rows. These sinks write each batch to a
directory named by its batch id, overwriting it, so a replay replaces its own
output instead of adding to it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.sources import fs


def batch_dir(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch_id={batch_id}"


def tagged_append(root: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch function: append the batch's rows under ``batch_id=<id>``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(batch_dir(root, batch_id))

    return write


def read_tagged(spark: SparkSession, root: str, schema) -> DataFrame:
    """All batches written by ``tagged_append``, with ``batch_id`` as a column."""
    if not fs.has_data_files(spark, root):
        return spark.createDataFrame([], schema).withColumn("batch_id", F.lit(None).cast("bigint"))
    return spark.read.schema(schema).option("basePath", root).parquet(root).withColumn(
        "batch_id", F.col("batch_id").cast("bigint")
    )


def versioned_result(root: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch function for complete-mode results: each batch is a full new version."""

    def write(batch: DataFrame, batch_id: int) -> None:
        target = f"{root.rstrip('/')}/v={batch_id:020d}"
        batch.write.mode("overwrite").parquet(target)
        fs.write_marker(batch.sparkSession, f"{target}/_COMMITTED")

    return write


def latest_version_path(spark: SparkSession, root: str, before: int | None = None) -> str | None:
    """Path of the newest committed version, or of the newest one older than batch ``before``."""
    committed = [
        n for n in fs.list_names(spark, root) if n.startswith("v=") and fs.exists(spark, f"{root.rstrip('/')}/{n}/_COMMITTED")
    ]
    if before is not None:
        committed = [n for n in committed if int(n[2:]) < before]
    return f"{root.rstrip('/')}/{max(committed)}" if committed else None


def read_latest(spark: SparkSession, root: str, schema) -> DataFrame:
    """The newest committed version written by ``versioned_result``."""
    path = latest_version_path(spark, root)
    if path is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)
