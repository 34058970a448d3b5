"""Message volume and payload size per topic and time bucket.

All of these aggregate distinct messages with partial (map-side) aggregation,
so a hot topic or hour only ever ships one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.envelope import MESSAGE_ID, distinct_messages, payload_bytes, utc_hour_start


def volume_anomalies(appends: DataFrame, factor: float = 10.0) -> DataFrame:
    """Hours in which a topic took in far more or fewer messages than at other times with the same weekday and hour.

    Each topic has every hour between the first and the last of the whole
    table; hours without messages count 0. ``expected`` is the median of the
    alike hours, ``deviation`` the median distance from it, at least 1. Hours
    further away than ``factor`` deviations are returned.

    Messages are counted per topic and hour first. What follows has one row for
    each of these, and groups of one row a week.
    """
    messages = distinct_messages(appends.select(*MESSAGE_ID, utc_hour_start("appended_at").alias("hour_start")))
    counts = messages.groupBy("topic", "hour_start").agg(F.count("*").alias("messages"))
    span = counts.agg(F.min("hour_start").alias("first"), F.max("hour_start").alias("last")).where("first IS NOT NULL")
    hours = span.select(F.explode(F.expr("sequence(first, last, INTERVAL 1 HOUR)")).alias("hour_start"))
    # The span is a single row and topics are few; this makes the grid of hours, not pairs of messages.
    grid = counts.select("topic").distinct().crossJoin(hours)
    filled = grid.join(counts, ["topic", "hour_start"], "left").fillna(0, ["messages"])
    hour_of_week = F.pmod(F.floor(F.unix_micros("hour_start") / 3_600_000_000), F.lit(7 * 24))
    alike = Window.partitionBy("topic", hour_of_week)
    judged = filled.withColumn("expected", F.median("messages").over(alike))
    distance = F.abs(F.col("messages") - F.col("expected"))
    judged = judged.withColumn("deviation", F.greatest(F.median(distance).over(alike), F.lit(1.0)))
    return judged.where(distance > factor * F.col("deviation")).select("topic", "hour_start", "messages", "expected", "deviation")


def hourly_topic_volume(archive: DataFrame) -> DataFrame:
    """Messages, payload bytes and null payloads per topic per UTC hour."""
    msgs = distinct_messages(archive.select(*MESSAGE_ID, utc_hour_start().alias("hour_start"), payload_bytes().alias("_n")))
    return (
        msgs.groupBy("topic", "hour_start")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("payload_bytes"),
            F.count_if(F.col("_n").isNull()).alias("null_values"),
        )
    )


HOURLY_TOPIC_VOLUME_SQL = """
WITH d AS (SELECT DISTINCT ON (topic, partition, "offset") topic, partition, "offset", timestamp, value
           FROM topic_messages)
SELECT topic, date_trunc('hour', timestamp AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start,
       count(*) AS messages, CAST(coalesce(sum(octet_length(value)), 0) AS BIGINT) AS payload_bytes,
       count(*) FILTER (WHERE value IS NULL) AS null_values
FROM d GROUP BY 1, 2
"""


def payload_size_stats(archive: DataFrame) -> DataFrame:
    """Counts, null and empty payloads, and size range, mean and total per topic."""
    msgs = distinct_messages(archive.select(*MESSAGE_ID, payload_bytes().alias("_n")))
    size = F.col("_n")
    return msgs.groupBy("topic").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(size.isNull()).alias("null_values"),
        F.count_if(size == 0).alias("empty_values"),
        F.min(size).cast("int").alias("min_bytes"),
        F.max(size).cast("int").alias("max_bytes"),
        F.avg(size).alias("avg_bytes"),
        F.sum(size).cast("bigint").alias("total_bytes"),
    )


PAYLOAD_SIZE_STATS_SQL = """
WITH d AS (SELECT DISTINCT ON (topic, partition, "offset") topic, value FROM topic_messages)
SELECT topic, count(*) AS messages, count(*) FILTER (WHERE value IS NULL) AS null_values,
       count(*) FILTER (WHERE octet_length(value) = 0) AS empty_values,
       CAST(min(octet_length(value)) AS INTEGER) AS min_bytes,
       CAST(max(octet_length(value)) AS INTEGER) AS max_bytes,
       avg(octet_length(value)) AS avg_bytes, CAST(sum(octet_length(value)) AS BIGINT) AS total_bytes
FROM d GROUP BY topic
"""


def payload_size_percentiles(archive: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile payload size per topic.

    ``percentile_approx`` keeps a bounded sketch per group (relative rank error
    1/accuracy) and always returns a size that occurs in the data.
    """
    msgs = distinct_messages(archive.where(F.col("value").isNotNull()).select(*MESSAGE_ID, payload_bytes().alias("_n")))
    q = F.percentile_approx("_n", [0.5, 0.9, 0.99], accuracy)
    return msgs.groupBy("topic").agg(q.alias("_q")).select(
        "topic",
        F.col("_q")[0].cast("int").alias("p50_bytes"),
        F.col("_q")[1].cast("int").alias("p90_bytes"),
        F.col("_q")[2].cast("int").alias("p99_bytes"),
    )


def repeated_payloads(archive: DataFrame) -> DataFrame:
    """Payloads carried by two or more messages of one topic, with their time range.

    The aggregation key is the 32-byte digest rather than the payload, so a
    payload of tens of kilobytes never crosses a shuffle.
    """
    msgs = distinct_messages(
        archive.where(F.col("value").isNotNull()).select(*MESSAGE_ID, "timestamp", F.sha2("value", 256).alias("payload_sha256"))
    )
    return (
        msgs.groupBy("topic", "payload_sha256")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.count_distinct("partition").cast("int").alias("partitions"),
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
        )
        .where(F.col("messages") >= 2)
    )


REPEATED_PAYLOAD_REPORT_SQL = """
WITH d AS (SELECT DISTINCT ON (topic, partition, "offset") topic, partition, timestamp, value
           FROM topic_messages WHERE value IS NOT NULL)
SELECT topic, sha256(value) AS payload_sha256, count(*) AS messages,
       CAST(count(DISTINCT partition) AS INTEGER) AS partitions,
       min(timestamp) AS first_seen, max(timestamp) AS last_seen
FROM d GROUP BY 1, 2 HAVING count(*) >= 2
"""


def hot_payloads(archive: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` payloads carried by the most distinct messages across all topics.

    Counting is a partial aggregation by digest; the top-k is taken with a
    global ordering whose input is already one row per distinct payload, and
    ``limit`` over a sort plans as a bounded per-task top-k (TakeOrderedAndProject).
    """
    msgs = distinct_messages(
        archive.where(F.col("value").isNotNull()).select(*MESSAGE_ID, F.sha2("value", 256).alias("payload_sha256"))
    )
    counts = (
        msgs.groupBy("payload_sha256")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.count_distinct("topic").cast("int").alias("topics"),
        )
    )
    # Every distinct non-null message is counted under exactly one digest, so
    # the total is the sum of the counts (the same exchange feeds both).
    total = counts.agg(F.sum("messages")).scalar()
    top = counts.orderBy(F.col("messages").desc(), F.col("payload_sha256").asc()).limit(k)
    rank = Window.orderBy(F.col("messages").desc(), F.col("payload_sha256").asc())
    return top.select(
        F.row_number().over(rank).cast("int").alias("payload_rank"),
        "payload_sha256",
        "messages",
        "topics",
        (F.col("messages") / total).alias("share"),
    )


HOT_PAYLOAD_TOPK_SQL = """
WITH d AS (SELECT DISTINCT ON (topic, partition, "offset") topic, value
           FROM topic_messages WHERE value IS NOT NULL),
c AS (SELECT sha256(value) AS payload_sha256, count(*) AS messages,
             CAST(count(DISTINCT topic) AS INTEGER) AS topics FROM d GROUP BY 1),
r AS (SELECT CAST(row_number() OVER (ORDER BY messages DESC, payload_sha256) AS INTEGER) AS payload_rank,
             payload_sha256, messages, topics, messages / (SELECT count(*) FROM d) AS share FROM c)
SELECT * FROM r WHERE payload_rank <= 10
"""


def approx_distinct_payloads_daily(archive: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct payloads per topic per UTC day, via HyperLogLog++.

    ``approx_count_distinct`` is exact for small sets (sparse HLL++ encoding)
    and stays within a few ``rsd`` of the true count for large ones. Repeated
    rows are the same payload, so no deduplication is needed first.
    """
    from quayside.functions.envelope import utc_date

    return (
        archive.where(F.col("value").isNotNull())
        .groupBy("topic", utc_date().alias("msg_date"))
        .agg(F.approx_count_distinct(F.sha2("value", 256), rsd).alias("distinct_payloads"))
    )


def partition_throughput(archive: DataFrame) -> DataFrame:
    """Distinct messages and payload bytes per topic partition per UTC hour.

    Shows partitions that fall behind or run hot within a topic, hour by hour.
    """
    msgs = distinct_messages(
        archive.select(*MESSAGE_ID, utc_hour_start().alias("hour_start"), payload_bytes().alias("_n"))
    )
    return msgs.groupBy("topic", F.col("partition").alias("msg_partition"), "hour_start").agg(
        F.count(F.lit(1)).alias("messages"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("payload_bytes"),
    )


TOPIC_PARTITION_THROUGHPUT_SQL = """
WITH d AS (SELECT DISTINCT topic, partition, "offset", date_trunc('hour', timestamp AT TIME ZONE 'UTC') AS h,
                  octet_length(value) AS n FROM topic_messages)
SELECT topic, partition AS msg_partition, h AT TIME ZONE 'UTC' AS hour_start, count(*) AS messages,
       CAST(coalesce(sum(n), 0) AS BIGINT) AS payload_bytes
FROM d GROUP BY 1, 2, 3
"""


def approx_top_payloads(archive: DataFrame, support: float = 0.01) -> DataFrame:
    """Payloads carrying at least ``support`` of all non-null messages, approximately.

    Spark's frequent-items sketch keeps 10,000 counters for an input of any
    size, so a count is off by a small part of a thousandth of all messages.
    """
    found = archive.where(F.col("value").isNotNull()).agg(
        F.expr(f"approx_top_k(sha2(value, 256), {int(2 / support)}, 10000)").alias("top"), F.count(F.lit(1)).alias("total")
    )
    return found.select(F.explode("top").alias("t"), "total").where(F.col("t.count") >= F.lit(support) * F.col("total")).select(
        F.col("t.item").alias("payload_sha256"), F.col("t.count").alias("messages"), (F.col("t.count") / F.col("total")).alias("share")
    )
