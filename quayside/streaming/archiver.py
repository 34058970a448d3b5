"""The archiver: stream a topic into an append-only Parquet archive.

Every envelope is copied unchanged (nothing is parsed, filtered or
deduplicated) by Spark's streaming file sink, on a processing-time trigger.
Progress lives in the checkpoint, apart from the data. On restart the
checkpoint decides where reading resumes and the starting position is
ignored; a batch that was planned but not committed is rerun over the same
offsets, and the sink's own log skips a batch id it already committed, so each
source row lands exactly once.

One unsafe case is refused: a new (or emptied) checkpoint on an archive that
already has commits. Spark would restart at batch 0, the sink would skip the
batch ids it already has, and data would be lost without an error.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener
from pyspark.sql.streaming.listener import StreamingQueryProgress

from quayside.functions.envelope import ENVELOPE_COLUMNS
from quayside.sources import fs

DEFAULT_TRIGGER = "10 seconds"


class UnsafeRestart(RuntimeError):
    """Raised instead of starting a stream that would lose or repeat data."""


def _committed_batches(spark: SparkSession, directory: str) -> list[str]:
    return [n for n in fs.list_names(spark, directory) if not n.startswith(".")]


def _writers(archive_path: str) -> str:
    """Folder with an empty file named after the id of the query that writes the archive; readers skip it."""
    return f"{archive_path.rstrip('/')}/_writers"


def check_restart(spark: SparkSession, archive_path: str, checkpoint: str) -> None:
    """Refuse a start that would silently skip or repeat archived data.

    * The archive has sink commits but the checkpoint has planned no batch: a
      new checkpoint on an old archive. A checkpoint that planned its first
      batch and stopped before committing it resumes safely.
    * The archive was written with another checkpoint. The sink would skip the
      batch ids it already has, and their rows would be lost.
    * The archive holds data files but no sink log: another kind of writer
      produced it, and the file sink would hide those files from readers.
    """
    sink_log = _committed_batches(spark, f"{archive_path.rstrip('/')}/_spark_metadata")
    planned = _committed_batches(spark, f"{checkpoint.rstrip('/')}/offsets")
    if sink_log and not planned:
        raise UnsafeRestart(
            f"archive {archive_path} has committed batches but checkpoint {checkpoint} has none; "
            "restart with the archive's own checkpoint"
        )
    writers = _committed_batches(spark, _writers(archive_path))
    if sink_log and writers and spark.read.json(f"{checkpoint.rstrip('/')}/metadata").first().id not in writers:
        raise UnsafeRestart(f"archive {archive_path} was not written with checkpoint {checkpoint}")
    if not sink_log and fs.has_data_files(spark, archive_path):
        raise UnsafeRestart(f"{archive_path} holds files written by another kind of writer")


def start_archive(
    source: DataFrame,
    archive_path: str,
    checkpoint: str,
    trigger: str | None = DEFAULT_TRIGGER,
    available_now: bool = False,
    query_name: str | None = None,
) -> StreamingQuery:
    """Start appending every envelope of ``source`` to the archive at ``archive_path``."""
    spark = source.sparkSession
    check_restart(spark, archive_path, checkpoint)
    writer = (
        source.select(*ENVELOPE_COLUMNS)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
    )
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif trigger:
        writer = writer.trigger(processingTime=trigger)
    query = writer.start(archive_path)
    fs.write_marker(spark, f"{_writers(archive_path)}/{query.id}")
    return query


@dataclass
class RunReport:
    """Rows processed and batches run by one start of a streaming query."""

    batches: list[int] = field(default_factory=list)
    rows: int = 0


class _Progress(StreamingQueryListener):
    """Rows of each batch of one query. The query itself remembers only its last batches."""

    def __init__(self, query: StreamingQuery) -> None:
        self.run_id, self.rows = str(query.runId), {}

    def add(self, progress: StreamingQueryProgress) -> None:
        if str(progress.runId) == self.run_id:
            self.rows[progress.batchId] = max(progress.numInputRows, self.rows.get(progress.batchId, 0))

    def onQueryProgress(self, event) -> None:
        self.add(event.progress)

    def onQueryStarted(self, event) -> None: ...

    def onQueryIdle(self, event) -> None: ...

    def onQueryTerminated(self, event) -> None: ...


def run_until_idle(query: StreamingQuery) -> RunReport:
    """Process everything available, then stop; report rows per batch.

    Raises the query's own error if it failed.
    """
    spark, progress = SparkSession.active(), _Progress(query)
    spark.streams.addListener(progress)
    try:
        for p in query.recentProgress:
            progress.add(p)
        if query.isActive:
            query.processAllAvailable()
        for p in query.recentProgress:
            progress.add(p)
        batches = sorted(b for b, rows in progress.rows.items() if rows)
        return RunReport(batches, sum(progress.rows.values()))
    finally:
        spark.streams.removeListener(progress)
        query.stop()
        err = query.exception()
        if err is not None:
            raise RuntimeError(f"streaming query failed: {err}")


def await_finish(query: StreamingQuery, timeout_seconds: float = 86_400.0) -> RunReport:
    """Wait for an ``availableNow`` query to end by itself and report its progress; stop it and raise if it takes longer."""
    if not query.awaitTermination(timeout_seconds):
        query.stop()
        raise TimeoutError(f"streaming query still ran after {timeout_seconds} s")
    return run_until_idle(query)
