"""Materialising an intermediate result that several branches of a plan read."""

from __future__ import annotations

from pyspark.sql import DataFrame


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the session's shared checkpoint folder and read it from there.

    Used where one plan reads the same expensive intermediate (decoded
    payloads, sketch summaries) from several branches, which Spark would
    otherwise recompute per branch. The reliable checkpoint survives executor
    loss. Without a configured checkpoint folder the frame is returned as is.
    """
    if df.sparkSession.sparkContext.getCheckpointDir():
        return df.checkpoint(eager=True)
    return df
