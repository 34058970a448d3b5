"""Reconcile what producers sent with what landed.

A send is one (run_id, seq) of the producer's delivery log; repeated log rows
are copies. A landed message is one (topic, partition, offset) of the topic or
archive. Equal payloads are separate messages, so sends and landings are
matched by counting per (topic, payload) and never by collapsing equal values.
Payloads are compared through their SHA-256 digests, so a multi-kilobyte value
is hashed once where it is read and only 32 bytes move in the shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.envelope import MESSAGE_ID, distinct_messages

SEND_ID = ["run_id", "seq"]


def distinct_sends(send_log: DataFrame) -> DataFrame:
    """One row per send: repeated log rows are equal copies, so ``distinct`` (a hash aggregate) keeps one."""
    return send_log.distinct()


def delivery_report(send_log: DataFrame, landed: DataFrame) -> DataFrame:
    """Sends, callback outcomes, matched and missing messages per topic.

    For each (topic, payload) with s sends and l landed messages, min(s, l)
    sends are matched and the rest are missing. Landed messages that no send
    explains are ignored.
    """
    sends = distinct_sends(send_log.select(*SEND_ID, "topic", F.sha2("value", 256).alias("_h"), "partition", "error"))
    per_payload_sent = sends.groupBy("topic", "_h").agg(F.count(F.lit(1)).alias("_s"))
    per_payload_landed = (
        distinct_messages(landed.where(F.col("value").isNotNull()).select(*MESSAGE_ID, F.sha2("value", 256).alias("_h")))
        .groupBy("topic", "_h")
        .agg(F.count(F.lit(1)).alias("_l"))
    )
    matched = (
        per_payload_sent.join(per_payload_landed, ["topic", "_h"], "left")
        .withColumn("_m", F.least("_s", F.coalesce("_l", F.lit(0))))
        .groupBy("topic")
        .agg(
            F.sum("_m").cast("bigint").alias("landed_matched"),
            F.sum(F.col("_s") - F.col("_m")).cast("bigint").alias("missing"),
        )
    )
    callbacks = sends.groupBy("topic").agg(
        F.count(F.lit(1)).alias("sent"),
        F.count_if(F.col("partition").isNotNull()).alias("callback_delivered"),
        F.count_if(F.col("error").isNotNull()).alias("callback_failed"),
    )
    return callbacks.join(matched, "topic").select(
        "topic", "sent", "callback_delivered", "callback_failed", "landed_matched", "missing"
    )


def landing_report(sent: DataFrame, landed: DataFrame) -> DataFrame:
    """What a publishing run delivered: messages per topic and partition, and the number that failed to land.

    Failures have no partition, so a topic that misses messages gets one row more, with a null partition.
    """
    counts = landed.groupBy("topic", "partition").agg(F.count("*").alias("messages"))
    arrived = counts.groupBy("topic").agg(F.sum("messages").alias("_arrived"))
    failed = sent.groupBy("topic").agg(F.count("*").alias("_sent")).join(arrived, "topic", "left")
    failed = failed.withColumn("failed", F.col("_sent") - F.coalesce("_arrived", F.lit(0))).where("failed > 0")
    return counts.withColumn("failed", F.lit(0).cast("bigint")).unionByName(
        failed.select("topic", F.lit(None).cast("int").alias("partition"), F.lit(0).cast("bigint").alias("messages"), "failed")
    )


DELIVERY_REPORT_SQL = """
WITH s AS (SELECT DISTINCT ON (run_id, seq) topic, value, partition, error FROM send_log),
l AS (SELECT DISTINCT ON (topic, partition, "offset") topic, value FROM topic_messages WHERE value IS NOT NULL),
sp AS (SELECT topic, value, count(*) AS n FROM s GROUP BY 1, 2),
lp AS (SELECT topic, value, count(*) AS n FROM l GROUP BY 1, 2),
m AS (SELECT sp.topic, sum(least(sp.n, coalesce(lp.n, 0))) AS matched, sum(sp.n - least(sp.n, coalesce(lp.n, 0))) AS missing
      FROM sp LEFT JOIN lp ON sp.topic = lp.topic AND sp.value = lp.value GROUP BY 1),
c AS (SELECT topic, count(*) AS sent, count(partition) AS callback_delivered, count(error) AS callback_failed
      FROM s GROUP BY 1)
SELECT c.topic, c.sent, c.callback_delivered, c.callback_failed,
       CAST(m.matched AS BIGINT) AS landed_matched, CAST(m.missing AS BIGINT) AS missing
FROM c JOIN m ON c.topic = m.topic
"""


def delivery_failure_summary(send_log: DataFrame) -> DataFrame:
    """Failed sends per topic and exact error text, with runs and time range."""
    failed = distinct_sends(send_log.select(*SEND_ID, "topic", "error", "sent_at")).where(
        F.col("error").isNotNull()
    )
    return failed.groupBy("topic", "error").agg(
        F.count(F.lit(1)).alias("failures"),
        F.count_distinct("run_id").alias("runs"),
        F.min("sent_at").alias("first_failed_at"),
        F.max("sent_at").alias("last_failed_at"),
    )


DELIVERY_FAILURE_SUMMARY_SQL = """
WITH s AS (SELECT DISTINCT ON (run_id, seq) run_id, topic, error, sent_at FROM send_log)
SELECT topic, error, count(*) AS failures, count(DISTINCT run_id) AS runs,
       min(sent_at) AS first_failed_at, max(sent_at) AS last_failed_at
FROM s WHERE error IS NOT NULL GROUP BY 1, 2
"""


def producer_run_summary(runs: DataFrame, send_log: DataFrame) -> DataFrame:
    """Planned, sent, delivered and failed messages and time span per producer run."""
    per_run = (
        distinct_sends(send_log.select(*SEND_ID, "partition", "error", "sent_at"))
        .groupBy("run_id")
        .agg(
            F.count(F.lit(1)).alias("_sent"),
            F.count_if(F.col("partition").isNotNull()).alias("_delivered"),
            F.count_if(F.col("error").isNotNull()).alias("_failed"),
            F.min("sent_at").alias("first_sent_at"),
            F.max("sent_at").alias("last_sent_at"),
        )
    )
    j = runs.select("run_id", "planned_messages").join(per_run, "run_id", "left")
    sent = F.coalesce("_sent", F.lit(0)).cast("bigint")
    return j.select(
        "run_id",
        "planned_messages",
        sent.alias("sent"),
        F.coalesce("_delivered", F.lit(0)).cast("bigint").alias("delivered"),
        F.coalesce("_failed", F.lit(0)).cast("bigint").alias("failed"),
        "first_sent_at",
        "last_sent_at",
        (sent < F.col("planned_messages")).alias("incomplete"),
    )


PRODUCER_RUN_SUMMARY_SQL = """
WITH s AS (SELECT DISTINCT ON (run_id, seq) run_id, partition, error, sent_at FROM send_log),
a AS (SELECT run_id, count(*) AS sent, count(partition) AS delivered, count(error) AS failed,
             min(sent_at) AS first_sent_at, max(sent_at) AS last_sent_at FROM s GROUP BY 1)
SELECT r.run_id, r.planned_messages, coalesce(a.sent, 0) AS sent, coalesce(a.delivered, 0) AS delivered,
       coalesce(a.failed, 0) AS failed, a.first_sent_at, a.last_sent_at,
       coalesce(a.sent, 0) < r.planned_messages AS incomplete
FROM producer_runs r LEFT JOIN a ON r.run_id = a.run_id
"""


def resend_detection(send_log: DataFrame) -> DataFrame:
    """Payloads sent two or more times to a topic, delivered or not."""
    sends = distinct_sends(send_log.select(*SEND_ID, "topic", F.sha2("value", 256).alias("payload_sha256"), "sent_at"))
    return (
        sends.groupBy("topic", "payload_sha256")
        .agg(
            F.count(F.lit(1)).alias("sends"),
            F.count_distinct("run_id").alias("runs"),
            F.min("sent_at").alias("first_sent_at"),
            F.max("sent_at").alias("last_sent_at"),
        )
        .where(F.col("sends") >= 2)
    )


RESEND_DETECTION_SQL = """
WITH s AS (SELECT DISTINCT ON (run_id, seq) run_id, topic, value, sent_at FROM send_log)
SELECT topic, sha256(value) AS payload_sha256, count(*) AS sends, count(DISTINCT run_id) AS runs,
       min(sent_at) AS first_sent_at, max(sent_at) AS last_sent_at
FROM s GROUP BY 1, 2 HAVING count(*) >= 2
"""


def _sends_and_appends(send_log: DataFrame, appends: DataFrame) -> DataFrame:
    """Each send with the broker's record of it: how often it was appended (null: never) and when first.

    Producers name run and position in the message headers, so a send is
    matched exactly, however often its payload was sent.
    """
    sends = distinct_sends(send_log.select(*SEND_ID, "topic", "partition", "error", "sent_at"))
    recorded = appends.where("run_id IS NOT NULL AND seq IS NOT NULL").select(*MESSAGE_ID, *SEND_ID, "appended_at").distinct()
    per_send = recorded.groupBy(*SEND_ID).agg(F.count("*").alias("appends"), F.min("appended_at").alias("appended_at"))
    return sends.join(per_send, SEND_ID, "left")


def sent_vs_landed_by_run(send_log: DataFrame, appends: DataFrame) -> DataFrame:
    """Per producer run: sends, callback outcomes, and what the broker really appended.

    ``lost_after_ack`` counts sends reported as delivered that were never
    appended, ``landed_after_error`` those reported as failed that were, and
    ``landed_twice`` those appended more than once.
    """
    delivered, landed = F.col("partition").isNotNull(), F.col("appends").isNotNull()
    return _sends_and_appends(send_log, appends).groupBy("run_id", "topic").agg(
        F.count("*").alias("sent"),
        F.count_if(delivered).alias("callback_delivered"),
        F.count_if(~delivered).alias("callback_failed"),
        F.count_if(landed).alias("landed"),
        F.count_if(delivered & ~landed).alias("lost_after_ack"),
        F.count_if(~delivered & landed).alias("landed_after_error"),
        F.count_if(F.col("appends") > 1).alias("landed_twice"),
    )


SENT_VS_LANDED_BY_RUN_SQL = """
WITH s AS (SELECT DISTINCT ON (run_id, seq) run_id, seq, topic, partition FROM send_log),
a AS (SELECT run_id, seq, count(DISTINCT (topic, partition, "offset")) AS n FROM message_appends GROUP BY 1, 2)
SELECT s.run_id, s.topic, count(*) AS sent, count(s.partition) AS callback_delivered,
       count(*) - count(s.partition) AS callback_failed, count(a.n) AS landed,
       count(*) FILTER (WHERE s.partition IS NOT NULL AND a.n IS NULL) AS lost_after_ack,
       count(*) FILTER (WHERE s.partition IS NULL AND a.n IS NOT NULL) AS landed_after_error,
       count(*) FILTER (WHERE a.n > 1) AS landed_twice
FROM s LEFT JOIN a ON s.run_id = a.run_id AND s.seq = a.seq GROUP BY 1, 2
"""


def send_to_land_latency(send_log: DataFrame, appends: DataFrame) -> DataFrame:
    """Milliseconds from each send to its first append by the broker, per topic: mean, approximate percentiles, largest."""
    landed = _sends_and_appends(send_log, appends).where("appends IS NOT NULL")
    ms = (F.unix_micros("appended_at") - F.unix_micros("sent_at")) / F.lit(1000.0)
    found = landed.groupBy("topic").agg(
        F.count("*").alias("matched_sends"),
        F.avg(ms).alias("avg_ms"),
        F.percentile_approx(ms, [0.5, 0.9, 0.99], 10_000).alias("_q"),
        F.max(ms).alias("max_ms"),
    )
    percentiles = [F.col("_q")[i].alias(name) for i, name in enumerate(("p50_ms", "p90_ms", "p99_ms"))]
    return found.select("topic", "matched_sends", "avg_ms", *percentiles, "max_ms")


def producer_host_failures(runs: DataFrame, send_log: DataFrame) -> DataFrame:
    """Failed sends per producer host and error text, with the runs and topics affected.

    Runs are one row per producer start, so they are joined to the (much
    larger) send log after the sends are reduced to failures.
    """
    failed = distinct_sends(send_log.select(*SEND_ID, "topic", "error")).where(F.col("error").isNotNull())
    hosts = runs.select("run_id", "host")
    return (
        failed.join(hosts, "run_id")
        .groupBy("host", "error")
        .agg(
            F.count(F.lit(1)).alias("failures"),
            F.count_distinct("run_id").alias("runs"),
            F.count_distinct("topic").alias("topics"),
        )
    )


PRODUCER_HOST_FAILURES_SQL = """
WITH s AS (SELECT DISTINCT run_id, seq, topic, error FROM send_log WHERE error IS NOT NULL)
SELECT r.host, s.error, count(*) AS failures, count(DISTINCT s.run_id) AS runs, count(DISTINCT s.topic) AS topics
FROM s JOIN producer_runs r USING (run_id) GROUP BY 1, 2
"""
