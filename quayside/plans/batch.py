"""Batch jobs over a data directory of named Parquet tables.

Each job takes a session and the directory holding the tables
(``topic_messages``, ``send_log``, ``producer_runs``, ``profile_records``,
``topic_config``, ``payload_schemas``) and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.decode import decode_profiles
from quayside.operators import delivery, offsets, payloads, profiles, registry, volume
from quayside.sources.tables import read_table

# The instant up to which the archiver is taken to have committed, for the lag report.
LAG_COMMITTED_AT = "2026-03-25T00:00:00Z"
# Audit window for the time-range extract: start inclusive, end exclusive.
EXTRACT_START = "2026-03-10T00:00:00Z"
EXTRACT_END = "2026-03-11T00:00:00Z"


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "topic_messages")


def partition_offset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return offsets.partition_offset_summary(_messages(spark, data_dir))


def offset_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return offsets.offset_gaps(_messages(spark, data_dir))


def duplicate_envelope_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return offsets.duplicate_envelopes(_messages(spark, data_dir))


def late_message_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return offsets.late_messages(_messages(spark, data_dir))


def partition_skew_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return offsets.partition_skew(_messages(spark, data_dir))


def archive_lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return offsets.archive_lag(_messages(spark, data_dir), LAG_COMMITTED_AT)


def archive_time_range_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archived rows whose message timestamp lies in [start, end), all topics, copies kept.

    The bounds are instants, so the comparison ignores the session time zone,
    and the predicate reaches the Parquet scan as a pushed filter.
    """
    m = _messages(spark, data_dir)
    start = F.lit(EXTRACT_START).cast("timestamp")
    end = F.lit(EXTRACT_END).cast("timestamp")
    return m.where((F.col("timestamp") >= start) & (F.col("timestamp") < end))


def hourly_topic_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return volume.hourly_topic_volume(_messages(spark, data_dir))


def payload_size_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return volume.payload_size_stats(_messages(spark, data_dir))


def payload_size_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return volume.payload_size_percentiles(_messages(spark, data_dir))


def repeated_payload_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return volume.repeated_payloads(_messages(spark, data_dir))


def hot_payload_topk(spark: SparkSession, data_dir: str) -> DataFrame:
    return volume.hot_payloads(_messages(spark, data_dir))


def approx_distinct_payloads_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    from quayside.functions.envelope import utc_date

    m = _messages(spark, data_dir).where(F.col("value").isNotNull())
    dated = m.select("topic", utc_date().alias("msg_date"), F.sha2("value", 256).alias("_h"))
    return profiles.distinct_estimate(dated, ["topic", "msg_date"], "_h", "distinct_payloads")


def approx_top_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return volume.approx_top_payloads(_messages(spark, data_dir))


def json_message_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode_profiles(_messages(spark, data_dir))


def payload_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return payloads.payload_status_summary(_messages(spark, data_dir))


def payload_tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return payloads.payload_tag_counts(_messages(spark, data_dir))


def address_city_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return payloads.address_city_counts(_messages(spark, data_dir))


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return payloads.schema_drift(_messages(spark, data_dir))


def payload_sample_per_topic(spark: SparkSession, data_dir: str, seed: int = 7) -> DataFrame:
    return payloads.sample_messages(_messages(spark, data_dir), 0.01, seed)


def approx_distinct_emails_per_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.approx_distinct_emails(_messages(spark, data_dir))


def email_domain_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.email_domain_counts(_messages(spark, data_dir))


def job_title_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.job_title_counts(_messages(spark, data_dir))


def job_title_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.job_title_daily_counts(_messages(spark, data_dir))


def gender_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.gender_value_profile(_messages(spark, data_dir))


def email_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.email_name_conflicts(_messages(spark, data_dir))


def record_landing_match(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.record_landing_match(read_table(spark, data_dir, "profile_records"), _messages(spark, data_dir))


def keyed_topic_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return registry.keyed_hot_keys(_messages(spark, data_dir))


def compacted_topic_view(spark: SparkSession, data_dir: str) -> DataFrame:
    return registry.compacted_view(_messages(spark, data_dir), read_table(spark, data_dir, "topic_config"))


def envelope_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return registry.envelope_issues(_messages(spark, data_dir), read_table(spark, data_dir, "topic_config"))


def registry_schema_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    return registry.registry_schema_validation(
        _messages(spark, data_dir),
        read_table(spark, data_dir, "topic_config"),
        read_table(spark, data_dir, "payload_schemas"),
    )


def registry_schema_decode(spark: SparkSession, data_dir: str, topic: str = "user-profiles") -> DataFrame:
    return registry.registry_schema_decode(
        _messages(spark, data_dir),
        read_table(spark, data_dir, "topic_config"),
        read_table(spark, data_dir, "payload_schemas"),
        topic,
    )


def delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery.delivery_report(read_table(spark, data_dir, "send_log"), _messages(spark, data_dir))


def delivery_failure_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery.delivery_failure_summary(read_table(spark, data_dir, "send_log"))


def producer_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery.producer_run_summary(
        read_table(spark, data_dir, "producer_runs"), read_table(spark, data_dir, "send_log")
    )


def resend_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery.resend_detection(read_table(spark, data_dir, "send_log"))


def sent_vs_landed_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery.sent_vs_landed_by_run(read_table(spark, data_dir, "send_log"), read_table(spark, data_dir, "message_appends"))


def send_to_land_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery.send_to_land_latency(read_table(spark, data_dir, "send_log"), read_table(spark, data_dir, "message_appends"))


def profile_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.profile_versions(_messages(spark, data_dir))


ARCHIVE_TIME_RANGE_EXTRACT_SQL = """
SELECT key, value, topic, partition, "offset", timestamp, timestampType FROM topic_messages
WHERE timestamp >= TIMESTAMPTZ '2026-03-10 00:00:00+00' AND timestamp < TIMESTAMPTZ '2026-03-11 00:00:00+00'
"""


def topic_partition_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    return volume.partition_throughput(_messages(spark, data_dir))


def producer_host_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery.producer_host_failures(
        read_table(spark, data_dir, "producer_runs"), read_table(spark, data_dir, "send_log")
    )


def volume_anomalies(spark: SparkSession, data_dir: str, factor: float = 10.0) -> DataFrame:
    """Hours in which a topic took in far more or fewer messages than usual at that time of the week."""
    return volume.volume_anomalies(read_table(spark, data_dir, "message_appends"), factor)
