"""Intermediate tables of a running job, kept where every executor can read them."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from quayside.plans.workspace import Workspace


#: The columns of a documents table.
DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
#: With this setting, Spark removes an action's shuffle files when the action ends.
_CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def texts_by_id(documents: DataFrame) -> DataFrame:
    """doc_id and text of the rows that have an id; other columns can't clash with what an operator adds."""
    return documents.where("doc_id IS NOT NULL").select("doc_id", "text")


def keep(df: DataFrame, job: str) -> DataFrame:
    """Compute ``df`` once, write it to the session's shared checkpoint folder and read it from there.

    The plan of what follows starts at the written files, so an executor that
    is lost later costs its own tasks only. Nothing reads the shuffle files
    behind the table again, so they are removed once it is written.
    """
    return keep_all([df], job)


def keep_all(parts: Iterable[DataFrame], job: str) -> DataFrame:
    """Keep the rows of all ``parts``, which have the same columns, as one table.

    They are computed one after the other, so only one part's shuffle files take up disk at a time.
    """
    parts = list(parts)
    spark = parts[0].sparkSession
    path = Workspace.fresh(spark, job).path("table")
    before = spark.conf.get(_CLEAN_UP, "false")
    spark.conf.set(_CLEAN_UP, "true")
    try:
        for part in parts:
            part.write.mode("append").parquet(path)
    finally:
        spark.conf.set(_CLEAN_UP, before)
    return spark.read.schema(parts[0].schema).parquet(path)
