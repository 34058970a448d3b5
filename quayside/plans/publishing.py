"""Producer-side jobs: encode table rows as messages, publish them, read them back.

Each job takes the topics to publish to as ``store``: a Kafka cluster
(``KafkaTopics``) or a folder (``ParquetTopics``). Without one it writes to a
fresh folder below the session's shared checkpoint directory. Partition counts
come from ``topic_config`` when the topic is registered there.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.decode import PROFILE_FIELDS
from quayside.functions.encode import decode_rows, json_message, json_text
from quayside.functions.envelope import ENVELOPE_COLUMNS, MESSAGE_ID, one_row_per_id
from quayside.functions.normalize import strip_space
from quayside.operators import delivery, offsets, payloads, profiles, registry
from quayside.plans.workspace import Workspace
from quayside.sources import archive
from quayside.sources.object_store import apply_s3a_settings
from quayside.sources.tables import read_table
from quayside.sources.topics import ParquetTopics, Topics
from quayside.streaming import jobs
from quayside.streaming.archiver import await_finish, run_until_idle, start_archive

PROFILE_SCHEMA = ", ".join(f"{f} string" for f in PROFILE_FIELDS)
EVENTS_COLUMNS = ["event_id", "ts", "user_id", "event_type", "value", "props"]
EVENTS_SCHEMA = "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double, props string"


def _partitions(spark: SparkSession, data_dir: str, topic: str, default: int) -> int:
    cfg = read_table(spark, data_dir, "topic_config").where(F.col("topic") == topic).select("partitions").collect()
    return int(cfg[0].partitions) if cfg else default


def _published(spark: SparkSession, store: Topics, messages: DataFrame, partitions: int | Column = 1, headers: str = "") -> DataFrame:
    """Publish messages and read back those that arrived, told from others by a run id in their headers."""
    run = uuid.uuid4().hex
    store.publish(messages.withColumn("run_id", F.lit(run)), partitions)
    return store.read(spark, headers=f"run_id string, {headers}".rstrip(", ")).where(F.col("run_id") == run).drop("run_id")


def _parsed_profiles(messages: DataFrame) -> DataFrame:
    return decode_rows(messages, PROFILE_SCHEMA)


def profile_publish_run(spark: SparkSession, data_dir: str, topic: str = "user-profiles", store: Topics | None = None) -> DataFrame:
    """Publish every profile record as one keyless JSON message and read the topic back.

    ``record_id`` is not sent. The delivery report (messages landed per
    partition, and how many of those sent are missing) is written as a table;
    a failed write raises.
    """
    ws = Workspace.fresh(spark, "publish")
    store = store or ParquetTopics(ws.path("topics"))
    records = read_table(spark, data_dir, "profile_records")
    msgs = records.select(json_message(list(PROFILE_FIELDS)).alias("value"), F.lit(topic).alias("topic"))
    landed = _published(spark, store, msgs, _partitions(spark, data_dir, topic, 12))
    delivery.landing_report(msgs, landed).write.parquet(ws.path("deliveries"))
    return _parsed_profiles(landed).select(
        *[F.col(f"row.{f}").alias(f) for f in PROFILE_FIELDS],
        "topic",
        F.col("partition").alias("msg_partition"),
        F.col("offset").alias("msg_offset"),
        F.col("key").isNull().alias("msg_key_null"),
    )


def changed_profile_publish(spark: SparkSession, data_dir: str, topic: str = "user-profiles", store: Topics | None = None) -> DataFrame:
    """Publish only the profiles that the topic doesn't carry yet, and return those messages.

    A profile is a distinct combination of the four fields, compared exactly,
    nulls included. What the topic carries is looked up anew each time, so a
    run after an update sends the changes, and one after a crash the rest.
    Without a ``store`` the topic is the archived one, continued in a folder.
    With one it is the store's; a folder of topics continues the archive too.
    """
    ws = Workspace.fresh(spark, "changes")
    store = store or ParquetTopics(ws.path("topics"))
    held = read_table(spark, data_dir, "topic_messages").where(F.col("topic") == topic)
    last = held.agg(F.max("offset")).first()[0]
    if not isinstance(store, ParquetTopics):
        held = store.read(spark, topic)
    elif store.exists(spark, topic):
        held = held.union(store.read(spark, topic))
        last = max(last or 0, store.read(spark, topic).agg(F.max("offset")).first()[0] or 0)
    new = profiles.profiles_not_carried(read_table(spark, data_dir, "profile_records"), held)
    msgs = new.select(json_message(list(PROFILE_FIELDS)).alias("value"), F.lit(topic).alias("topic"))
    if isinstance(store, ParquetTopics):
        msgs = msgs.withColumn("offset", F.monotonically_increasing_id() + (0 if last is None else last + 1))
    landed = _published(spark, store, msgs, _partitions(spark, data_dir, topic, 12))
    return _parsed_profiles(landed).select(
        *[F.col(f"row.{f}").alias(f) for f in PROFILE_FIELDS],
        "topic",
        F.col("partition").alias("msg_partition"),
        F.col("offset").alias("msg_offset"),
        F.col("key").isNull().alias("msg_key_null"),
    )


def signup_keyed_publish(spark: SparkSession, data_dir: str, topic: str = "signup-profiles", store: Topics | None = None) -> DataFrame:
    """Publish records with an email, keyed by normalised email, in record_id order per key."""
    ws = Workspace.fresh(spark, "signup")
    store = store or ParquetTopics(ws.path("topics"))
    records = read_table(spark, data_dir, "profile_records").where(F.col("email").isNotNull())
    key = F.encode(F.lower(strip_space(F.col("email"))), "UTF-8").alias("key")
    value = json_message(list(PROFILE_FIELDS)).alias("value")
    msgs = records.select(key, value, F.lit(topic).alias("topic"), F.col("record_id").alias("offset"))
    landed = _published(spark, store, msgs, _partitions(spark, data_dir, topic, 6))
    return _parsed_profiles(landed).select(
        F.col("key").cast("string").alias("key_text"),
        *[F.col(f"row.{f}").alias(f) for f in PROFILE_FIELDS],
        F.col("partition").alias("msg_partition"),
        F.col("offset").alias("msg_offset"),
    )


def failed_send_republish(spark: SparkSession, data_dir: str, store: Topics | None = None) -> DataFrame:
    """Publish the exact payload of every failed send once more to its own topic, keyless."""
    ws = Workspace.fresh(spark, "retry")
    store = store or ParquetTopics(ws.path("topics"))
    sends = read_table(spark, data_dir, "send_log").where(F.col("error").isNotNull()).dropDuplicates(["run_id", "seq"])
    counts = read_table(spark, data_dir, "topic_config").select("topic", "partitions")
    failed = sends.select("value", "topic").join(counts, "topic", "left")
    spread = F.pmod(F.spark_partition_id(), F.coalesce("partitions", F.lit(1)))
    return _published(spark, store, failed.select("value", "topic", spread.alias("partition"))).select(
        "topic",
        "value",
        F.col("key").isNull().alias("msg_key_null"),
        F.col("partition").alias("msg_partition"),
        F.col("offset").alias("msg_offset"),
    )


def archive_replay_to_topic(
    spark: SparkSession,
    data_dir: str,
    source_topic: str = "user-profiles",
    target_topic: str = "user-profiles-replay",
    store: Topics | None = None,
) -> DataFrame:
    """Replay one topic's archive into a new topic, keeping keys, bytes, partitions and order.

    Every message carries its old offset as a header.
    """
    ws = Workspace.fresh(spark, "replay")
    store = store or ParquetTopics(ws.path("topics"))
    source = one_row_per_id(read_table(spark, data_dir, "topic_messages").where(F.col("topic") == source_topic))
    msgs = source.select("key", "value", F.lit(target_topic).alias("topic"), "partition", "offset", F.col("offset").alias("source_offset"))
    return _published(spark, store, msgs, headers="source_offset bigint").select(
        F.col("partition").alias("msg_partition"), F.col("offset").alias("msg_offset"), "key", "value", "source_offset"
    )


def paced_feed(
    spark: SparkSession, data_dir: str, topic: str = "profile-imports", instalment: int = 100, store: Topics | None = None
) -> DataFrame:
    """Backfill profile records as JSON messages, ``instalment`` records per trigger."""
    ws = Workspace.fresh(spark, "feed")
    store = store or ParquetTopics(ws.path("topics"))
    records = read_table(spark, data_dir, "profile_records").select(*PROFILE_FIELDS)
    target = jobs.TopicTarget(store, topic, _partitions(spark, data_dir, topic, 4))
    feed = jobs.paced_feed(
        spark, records, list(PROFILE_FIELDS), ws.path("staged"), target, ws.path("checkpoint"), instalment, available_now=True
    )
    await_finish(feed)
    return _parsed_profiles(store.read(spark, topic, headers="batch_id bigint")).select(
        "batch_id",
        *[F.col(f"row.{f}").alias(f) for f in PROFILE_FIELDS],
        "topic",
        F.col("partition").alias("msg_partition"),
        F.col("offset").alias("msg_offset"),
    )


def pre_publish_validation(
    spark: SparkSession, data_dir: str, subject: str = "user-profiles-value", topic: str = "user-profiles", store: Topics | None = None
) -> DataFrame:
    """Quarantine records missing a required property; publish only the passing ones."""
    ws = Workspace.fresh(spark, "validate")
    store = store or ParquetTopics(ws.path("topics"))
    records = read_table(spark, data_dir, "profile_records")
    passing, failing = registry.pre_publish_split(records, read_table(spark, data_dir, "payload_schemas"), subject)
    failing.write.parquet(ws.path("quarantine"))
    msgs = passing.select(json_message(list(PROFILE_FIELDS)).alias("value"), F.lit(topic).alias("topic"))
    store.publish(msgs, _partitions(spark, data_dir, topic, 12))
    return spark.read.parquet(ws.path("quarantine"))


def json_message_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode documents (doc_id, lang, text) as compact JSON; return each payload's MD5."""
    docs = read_table(spark, data_dir, "documents")
    return docs.select("doc_id", F.md5(F.encode(json_text(["doc_id", "lang", "text"]), "UTF-8")).alias("payload_md5"))


JSON_MESSAGE_ENCODE_SQL = """
SELECT doc_id, md5(CAST(json_object('doc_id', doc_id, 'lang', lang, 'text', text) AS VARCHAR)) AS payload_md5
FROM documents
"""


def _events_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each events row as one message: coordinates derived from event_id, time from ts read as UTC."""
    events = read_table(spark, data_dir, "events")
    return events.select(
        F.lit(None).cast("binary").alias("key"),
        json_message(EVENTS_COLUMNS).alias("value"),
        F.lit("events").alias("topic"),
        F.pmod(F.col("event_id"), F.lit(4)).cast("int").alias("partition"),
        F.floor(F.col("event_id") / F.lit(4)).cast("bigint").alias("offset"),
        # The wall-clock ts read as UTC, whatever the session time zone.
        F.concat(F.col("ts").cast("string"), F.lit("Z")).cast("timestamp").alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )


def _land_events(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = Workspace.fresh(spark, "events")
    store = ParquetTopics(ws.path("topics"))
    store.publish(_events_envelopes(spark, data_dir))
    q = start_archive(store.read_stream(spark, "events"), ws.path("archive"), ws.path("checkpoint"), available_now=True)
    q.awaitTermination(1200)
    run_until_idle(q)
    return archive.read_archive(spark, ws.path("archive"))


def events_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode events, publish them to a topic, archive the topic by stream, and return what landed."""
    landed = _land_events(spark, data_dir)
    return landed.select(
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("payload"),
        "topic",
        F.col("partition").alias("msg_partition"),
        F.col("offset").alias("msg_offset"),
        F.unix_micros("timestamp").alias("ts_us"),
        F.col("timestampType").alias("timestamp_type"),
    )


EVENTS_LANDING_SQL = """
SELECT CAST(NULL AS VARCHAR) AS msg_key,
       CAST(json_object('event_id', event_id, 'ts', strftime(ts, '%Y-%m-%dT%H:%M:%S.%f'),
                        'user_id', user_id, 'event_type', event_type,
                        'value', value, 'props', props) AS VARCHAR) AS payload,
       'events' AS topic, CAST(event_id % 4 AS INTEGER) AS msg_partition, event_id // 4 AS msg_offset,
       epoch_us(ts) AS ts_us, 0 AS timestamp_type
FROM events
"""


def events_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode, publish, archive and decode events back into their original typed rows."""
    landed = _land_events(spark, data_dir)
    decoded = decode_rows(landed, EVENTS_SCHEMA)
    return decoded.select(*[F.col(f"row.{c}").alias(c) for c in EVENTS_COLUMNS])


EVENTS_ROUND_TRIP_SQL = "SELECT event_id, ts, user_id, event_type, value, props FROM events"


def archive_partitioned_rewrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the flat archive as a table partitioned by topic and UTC day, read back."""
    ws = Workspace.fresh(spark, "by-day")
    name = f"archive_by_day_{ws.root.rsplit('-', 1)[-1]}"
    return archive.partitioned_rewrite(spark, read_table(spark, data_dir, "topic_messages"), name, ws.path("versions"))


def archive_dedup_by_message_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the archive with each message id once as a new table, read back."""
    ws = Workspace.fresh(spark, "dedup-table")
    name = f"archive_dedup_{ws.root.rsplit('-', 1)[-1]}"
    return archive.dedup_rewrite(spark, read_table(spark, data_dir, "topic_messages"), name, ws.path("versions"))


ARCHIVE_DEDUP_BY_MESSAGE_ID_SQL = """
SELECT DISTINCT ON (topic, partition, "offset") key, value, topic, partition, "offset", timestamp, timestampType
FROM topic_messages
"""


def malformed_payload_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean decoded table and the byte-exact quarantine; return the quarantine."""
    ws = Workspace.fresh(spark, "quarantine")
    clean, quarantine = payloads.quarantine_split(read_table(spark, data_dir, "topic_messages"))
    clean.write.parquet(ws.path("clean"))
    quarantine.write.parquet(ws.path("quarantine"))
    return spark.read.parquet(ws.path("quarantine"))


def topic_offset_range_read(
    spark: SparkSession, data_dir: str, topic: str = "user-profiles", start_after_first: int = 100, length: int = 1000
) -> DataFrame:
    """Bounded read of one topic: per partition, offsets [first + start, first + start + length)."""
    m = read_table(spark, data_dir, "topic_messages").where(F.col("topic") == topic)
    firsts = m.groupBy("partition").agg(F.min("offset").alias("_first"))
    ranges = firsts.select(
        "partition",
        (F.col("_first") + start_after_first).alias("_start"),
        (F.col("_first") + start_after_first + length).alias("_end"),
    )
    # One row for each partition of the topic, so no payload is shuffled.
    j = m.join(F.broadcast(ranges), "partition")
    return j.where((F.col("offset") >= F.col("_start")) & (F.col("offset") < F.col("_end"))).select(*ENVELOPE_COLUMNS)


TOPIC_OFFSET_RANGE_READ_SQL = """
WITH t AS (SELECT * FROM topic_messages WHERE topic = 'user-profiles'),
f AS (SELECT partition, min("offset") AS m FROM t GROUP BY 1)
SELECT t.key, t.value, t.topic, t.partition, t."offset", t.timestamp, t.timestampType
FROM t JOIN f USING (partition) WHERE t."offset" >= f.m + 100 AND t."offset" < f.m + 1100
"""


def topic_timestamp_start_read(
    spark: SparkSession, data_dir: str, topic: str = "user-profiles", instant: str = "2026-03-20T00:00:00Z"
) -> DataFrame:
    """Read one topic from the first offset per partition whose timestamp reaches ``instant``."""
    m = read_table(spark, data_dir, "topic_messages").where(F.col("topic") == topic)
    t0 = F.lit(instant).cast("timestamp")
    starts = m.where(F.col("timestamp") >= t0).groupBy("partition").agg(F.min("offset").alias("_start"))
    return m.join(F.broadcast(starts), "partition").where(F.col("offset") >= F.col("_start")).select(*ENVELOPE_COLUMNS)


TOPIC_TIMESTAMP_START_READ_SQL = """
WITH t AS (SELECT * FROM topic_messages WHERE topic = 'user-profiles'),
s AS (SELECT partition, min("offset") AS s FROM t WHERE timestamp >= TIMESTAMPTZ '2026-03-20 00:00:00+00' GROUP BY 1)
SELECT t.key, t.value, t.topic, t.partition, t."offset", t.timestamp, t.timestampType
FROM t JOIN s USING (partition) WHERE t."offset" >= s.s
"""


def object_store_archive(
    spark: SparkSession,
    data_dir: str,
    data_uri: str | None = None,
    checkpoint_uri: str | None = None,
    endpoint: str | None = None,
    access_key: str | None = None,
    secret_key: str | None = None,
    tls: bool = True,
    source: DataFrame | None = None,
) -> DataFrame:
    """Run the archiver with data and checkpoint under separate URIs, then read the archive.

    With an ``endpoint``, the session gets the settings for S3-compatible
    storage (static keys, path-style access), and both URIs must be given, as
    ``s3a://``. Without it and them, the job writes below the session's
    checkpoint folder. ``source`` is the stream of envelopes to archive, such
    as ``KafkaTopics.read_stream``. Without one it is the ``topic_messages`` table.
    """
    from quayside.plans.streams import envelope_stream

    if endpoint is not None:
        if data_uri is None or checkpoint_uri is None:
            raise ValueError("an object store needs data_uri and checkpoint_uri")
        apply_s3a_settings(spark, endpoint=endpoint, access_key=access_key, secret_key=secret_key, tls=tls)
    ws = Workspace.fresh(spark, "object-store")
    data_uri = data_uri or _as_uri(ws.path("bucket/data"))
    checkpoint_uri = checkpoint_uri or _as_uri(ws.path("bucket/spark/checkpoint"))
    q = start_archive(source if source is not None else envelope_stream(spark, data_dir), data_uri, checkpoint_uri)
    run_until_idle(q)
    return archive.read_archive(spark, data_uri)


def archive_completeness_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the archive with the broker's record of appended messages, per topic partition.

    The ids of all messages that the archive lacks are written to a table, to fetch them again.
    """
    ws = Workspace.fresh(spark, "completeness")
    messages = offsets.appended_and_archived(read_table(spark, data_dir, "topic_messages"), read_table(spark, data_dir, "message_appends"))
    messages.where("NOT archived").select(*MESSAGE_ID).write.parquet(ws.path("missing"))
    return offsets.archive_completeness(messages)


def _as_uri(path: str) -> str:
    return path if "://" in path or path.startswith("file:") else f"file://{path}"


ARCHIVE_PARTITIONED_REWRITE_SQL = """
SELECT key, value, topic, partition, "offset", timestamp, timestampType,
       CAST(timestamp AT TIME ZONE 'UTC' AS DATE) AS msg_date
FROM topic_messages
"""
