"""What a stopped run leaves behind: half-finished appends, planned batches and missing sources."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from quayside.operators.delivery import landing_report
from quayside.streaming.archiver import UnsafeRestart, check_restart


def test_restart_guard(spark, tmp_path):
    archive, checkpoint = tmp_path / "archive", tmp_path / "checkpoint"
    for folder in (archive / "_spark_metadata", checkpoint / "offsets"):
        folder.mkdir(parents=True)
    Path(archive / "_spark_metadata" / "0").touch()
    with pytest.raises(UnsafeRestart):
        check_restart(spark, str(archive), str(checkpoint))
    # Planned but not committed: the stream resumes with this batch.
    Path(checkpoint / "offsets" / "0").touch()
    check_restart(spark, str(archive), str(checkpoint))


def test_report_counts_messages_that_the_topic_lacks(spark):
    sent = spark.range(6).select(F.lit("t").alias("topic"), (F.col("id") % 2).cast("int").alias("partition"), "id")
    report = landing_report(sent, sent.where("id <> 3"))
    assert sorted(map(tuple, report.collect()), key=str) == [("t", 0, 3, 0), ("t", 1, 2, 0), ("t", None, 0, 1)]
