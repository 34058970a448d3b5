"""Per-partition views of an archived topic log: offsets, gaps, copies and lag.

A single topic partition can hold a large share of all messages, so nothing
here orders a whole partition in one task. Ordered questions (the previous
offset, the largest earlier timestamp) are answered in two levels: exactly
inside fixed-width offset buckets, whose size is bounded, and then across the
per-bucket summaries, which are tiny in comparison.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.envelope import MESSAGE_ID, distinct_messages

# Width of an offset bucket: at most this many distinct offsets are ordered together.
OFFSET_BUCKET = 1 << 20

PART = ["topic", "partition"]


def _bucketed(df: DataFrame) -> DataFrame:
    return df.withColumn("_bucket", F.floor(F.col("offset") / F.lit(OFFSET_BUCKET)))


def distinct_in_buckets(rows: DataFrame) -> DataFrame:
    """Distinct messages, laid out by (topic, partition, offset bucket).

    One shuffle serves the deduplication, the per-bucket ordered windows and
    the per-bucket summaries, since all three need exactly this clustering.
    """
    return _bucketed(rows).repartition(*PART, "_bucket").distinct()


def previous_offsets(messages: DataFrame) -> DataFrame:
    """For distinct messages, add ``prev_offset``: the next smaller offset in the partition."""
    b = messages if "_bucket" in messages.columns else _bucketed(messages.select(*MESSAGE_ID))
    local = b.withColumn(
        "_prev_local",
        F.lag("offset").over(Window.partitionBy(*PART, "_bucket").orderBy("offset")),
    )
    summary = (
        b.groupBy(*PART, "_bucket")
        .agg(F.max("offset").alias("_bucket_max"))
        .withColumn(
            "_prev_bucket_max",
            F.lag("_bucket_max").over(Window.partitionBy(*PART).orderBy("_bucket")),
        )
        .drop("_bucket_max")
    )
    joined = local.join(summary, [*PART, "_bucket"], "left")
    return joined.select(
        *MESSAGE_ID,
        F.coalesce("_prev_local", "_prev_bucket_max").alias("prev_offset"),
    )


def prior_max_timestamp(messages: DataFrame) -> DataFrame:
    """For distinct messages, add ``prior_max``: the largest timestamp at a smaller offset."""
    b = messages if "_bucket" in messages.columns else _bucketed(messages)
    w_local = (
        Window.partitionBy(*PART, "_bucket")
        .orderBy("offset")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    local = b.withColumn("_prior_local", F.max("timestamp").over(w_local))
    w_buckets = Window.partitionBy(*PART).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    summary = (
        b.groupBy(*PART, "_bucket")
        .agg(F.max("timestamp").alias("_bucket_max"))
        .withColumn("_prior_buckets", F.max("_bucket_max").over(w_buckets))
        .drop("_bucket_max")
    )
    joined = local.join(summary, [*PART, "_bucket"], "left")
    return joined.withColumn("prior_max", F.greatest("_prior_local", "_prior_buckets")).drop(
        "_bucket", "_prior_local", "_prior_buckets"
    )


def partition_offset_summary(archive: DataFrame) -> DataFrame:
    """Rows, distinct messages, offset range, unseen offsets and time range per partition."""
    return (
        archive.groupBy("topic", "partition")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("offset").alias("messages"),
            F.min("offset").alias("first_offset"),
            F.max("offset").alias("last_offset"),
            F.min("timestamp").alias("first_ts"),
            F.max("timestamp").alias("last_ts"),
        )
        .select(
            "topic",
            F.col("partition").alias("msg_partition"),
            "rows",
            "messages",
            "first_offset",
            "last_offset",
            (F.col("last_offset") - F.col("first_offset") + 1 - F.col("messages")).alias("missing_offsets"),
            "first_ts",
            "last_ts",
        )
    )


PARTITION_OFFSET_SUMMARY_SQL = """
SELECT topic, partition AS msg_partition, count(*) AS rows,
       count(DISTINCT "offset") AS messages,
       min("offset") AS first_offset, max("offset") AS last_offset,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing_offsets,
       min(timestamp) AS first_ts, max(timestamp) AS last_ts
FROM topic_messages GROUP BY topic, partition
"""


def offset_gaps(archive: DataFrame) -> DataFrame:
    """Every run of offsets missing between two seen offsets of a partition."""
    prev = previous_offsets(distinct_in_buckets(archive.select(*MESSAGE_ID)))
    gaps = prev.where(F.col("offset") > F.col("prev_offset") + 1)
    return gaps.select(
        "topic",
        F.col("partition").alias("msg_partition"),
        (F.col("prev_offset") + 1).alias("gap_start"),
        (F.col("offset") - 1).alias("gap_end"),
        (F.col("offset") - F.col("prev_offset") - 1).alias("missing"),
    )


OFFSET_GAP_REPORT_SQL = """
WITH d AS (SELECT DISTINCT topic, partition, "offset" FROM topic_messages),
l AS (SELECT topic, partition, "offset",
             lag("offset") OVER (PARTITION BY topic, partition ORDER BY "offset") AS prev
      FROM d)
SELECT topic, partition AS msg_partition, prev + 1 AS gap_start, "offset" - 1 AS gap_end,
       "offset" - prev - 1 AS missing
FROM l WHERE "offset" > prev + 1
"""


def duplicate_envelopes(archive: DataFrame) -> DataFrame:
    """Message ids held by more than one row, flagging copies that disagree.

    Rows are compared on key, value, timestamp and timestampType, bytes
    exactly and null equal to null: the copies conflict when more than one
    distinct combination occurs. Copies are counted first on the ids alone, so
    payloads are shuffled only for the few ids that have copies.
    """
    copies = (
        archive.groupBy(*MESSAGE_ID)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )
    content = F.struct("key", "value", "timestamp", "timestampType")
    versions = (
        archive.join(copies.select(*MESSAGE_ID), MESSAGE_ID, "left_semi")
        .select(*MESSAGE_ID, content.alias("_content"))
        .distinct()
        .groupBy(*MESSAGE_ID)
        .agg(F.count(F.lit(1)).alias("_versions"))
    )
    return copies.join(versions, MESSAGE_ID).select(
        "topic",
        F.col("partition").alias("msg_partition"),
        F.col("offset").alias("msg_offset"),
        F.col("copies").cast("bigint").alias("copies"),
        (F.col("_versions") > 1).alias("conflicting"),
    )


DUPLICATE_ENVELOPE_REPORT_SQL = """
SELECT topic, partition AS msg_partition, "offset" AS msg_offset, count(*) AS copies,
       count(DISTINCT (coalesce(hex(key), '~null'), coalesce(hex(value), '~null'),
                       coalesce(CAST(timestamp AS VARCHAR), '~null'),
                       coalesce(CAST(timestampType AS VARCHAR), '~null'))) > 1 AS conflicting
FROM topic_messages GROUP BY topic, partition, "offset" HAVING count(*) > 1
"""


def late_messages(archive: DataFrame, threshold_seconds: float = 60.0) -> DataFrame:
    """Create-time messages stamped more than ``threshold_seconds`` before an earlier offset."""
    msgs = distinct_in_buckets(archive.select(*MESSAGE_ID, "timestamp", "timestampType"))
    with_prior = prior_max_timestamp(msgs)
    lateness_us = F.unix_micros("prior_max") - F.unix_micros("timestamp")
    late = with_prior.where(
        (F.col("timestampType") == 0) & (lateness_us > F.lit(int(threshold_seconds * 1_000_000)))
    )
    return late.select(
        "topic",
        F.col("partition").alias("msg_partition"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("msg_timestamp"),
        "prior_max",
        (lateness_us / F.lit(1_000_000.0)).alias("lateness_seconds"),
    )


LATE_MESSAGE_REPORT_SQL = """
WITH d AS (SELECT DISTINCT topic, partition, "offset", timestamp, timestampType FROM topic_messages),
p AS (SELECT *, max(timestamp) OVER (PARTITION BY topic, partition ORDER BY "offset"
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
      FROM d)
SELECT topic, partition AS msg_partition, "offset" AS msg_offset, timestamp AS msg_timestamp, prior_max,
       (epoch_us(prior_max) - epoch_us(timestamp)) / 1000000.0 AS lateness_seconds
FROM p WHERE timestampType = 0 AND epoch_us(prior_max) - epoch_us(timestamp) > 60000000
"""


def partition_skew(archive: DataFrame) -> DataFrame:
    """How evenly each topic's distinct messages spread over the partitions that have any."""
    per_part = (
        distinct_messages(archive.select(*MESSAGE_ID))
        .groupBy("topic", "partition")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        per_part.groupBy("topic")
        .agg(
            F.count(F.lit(1)).cast("int").alias("partitions_seen"),
            F.sum("n").cast("bigint").alias("messages"),
            F.max("n").alias("max_partition_messages"),
            F.min("n").alias("min_partition_messages"),
        )
        .withColumn(
            "skew",
            F.col("max_partition_messages") / (F.col("messages") / F.col("partitions_seen")),
        )
    )


PARTITION_SKEW_REPORT_SQL = """
WITH p AS (SELECT topic, partition, count(DISTINCT "offset") AS n FROM topic_messages GROUP BY 1, 2)
SELECT topic, CAST(count(*) AS INTEGER) AS partitions_seen, CAST(sum(n) AS BIGINT) AS messages,
       max(n) AS max_partition_messages, min(n) AS min_partition_messages,
       max(n) / (sum(n) / count(*)) AS skew
FROM p GROUP BY topic
"""


def archive_lag(archive: DataFrame, committed_at) -> DataFrame:
    """How far committed progress trails each partition's log.

    Committed progress is the first offset whose timestamp is at or after
    ``committed_at`` (or the log end when there is none); everything from there
    on is pending.
    """
    ts0 = F.lit(committed_at).cast("timestamp")
    msgs = distinct_messages(archive.select(*MESSAGE_ID, "timestamp"))
    ends = msgs.groupBy(*PART).agg(
        F.max("offset").alias("latest_offset"),
        F.min(F.when(F.col("timestamp") >= ts0, F.col("offset"))).alias("_first_after"),
    )
    ends = ends.withColumn("committed_end", F.coalesce("_first_after", F.col("latest_offset") + 1))
    pending = (
        # One row for each topic partition.
        msgs.join(F.broadcast(ends.select(*PART, "committed_end")), PART)
        .where(F.col("offset") >= F.col("committed_end"))
        .groupBy(*PART)
        .agg(F.count(F.lit(1)).alias("_pending"), F.min("timestamp").alias("oldest_pending_ts"))
    )
    return ends.join(pending, PART, "left").select(
        "topic",
        F.col("partition").alias("msg_partition"),
        "latest_offset",
        "committed_end",
        F.coalesce("_pending", F.lit(0)).cast("bigint").alias("pending"),
        "oldest_pending_ts",
    )


ARCHIVE_LAG_REPORT_SQL = """
WITH d AS (SELECT DISTINCT topic, partition, "offset", timestamp FROM topic_messages),
e AS (SELECT topic, partition, max("offset") AS latest_offset,
             coalesce(min(CASE WHEN timestamp >= TIMESTAMPTZ '2026-03-25 00:00:00+00' THEN "offset" END),
                      max("offset") + 1) AS committed_end
      FROM d GROUP BY 1, 2)
SELECT e.topic, e.partition AS msg_partition, e.latest_offset, e.committed_end,
       count(d."offset") AS pending, min(d.timestamp) AS oldest_pending_ts
FROM e LEFT JOIN d ON d.topic = e.topic AND d.partition = e.partition AND d."offset" >= e.committed_end
GROUP BY 1, 2, 3, 4
"""


def appended_and_archived(archive: DataFrame, appends: DataFrame) -> DataFrame:
    """Every message id in the archive or the broker's record, once: when it was appended (null: not recorded) and whether it is archived."""
    held = archive.select(*MESSAGE_ID, F.lit(None).cast("timestamp").alias("appended_at"), F.lit(True).alias("archived"))
    recorded = appends.select(*MESSAGE_ID, "appended_at", F.lit(False).alias("archived"))
    return held.union(recorded).groupBy(*MESSAGE_ID).agg(F.min("appended_at").alias("appended_at"), F.max("archived").alias("archived"))


def archive_completeness(messages: DataFrame) -> DataFrame:
    """Per topic partition: messages appended, archived, missing from the archive and missing from the record."""
    appended, archived = F.col("appended_at").isNotNull(), F.col("archived")
    return messages.groupBy("topic", F.col("partition").alias("msg_partition")).agg(
        F.count_if(appended).alias("appended"),
        F.count_if(archived).alias("archived"),
        F.count_if(appended & ~archived).alias("missing"),
        F.count_if(archived & ~appended).alias("unrecorded"),
        F.min(F.when(~archived, F.col("appended_at"))).alias("first_missing_at"),
    )


ARCHIVE_COMPLETENESS_SQL = """
WITH a AS (SELECT topic, partition, "offset", min(appended_at) AS appended FROM message_appends GROUP BY ALL),
m AS (SELECT DISTINCT topic, partition, "offset", true AS held FROM topic_messages)
SELECT topic, partition AS msg_partition, count(a.appended) AS appended, count(held) AS archived,
       count(*) FILTER (WHERE held IS NULL) AS missing, count(*) FILTER (WHERE a.appended IS NULL) AS unrecorded,
       min(a.appended) FILTER (WHERE held IS NULL) AS first_missing_at
FROM a FULL JOIN m USING (topic, partition, "offset") GROUP BY 1, 2
"""
