"""Payload structure and decode status across topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.decode import EMPTY, MALFORMED, OK, classify, enable_duplicate_keys, top_level_fields, with_payload_object
from quayside.functions.envelope import MESSAGE_ID, one_row_per_id


def _objects(archive: DataFrame, *extra: str) -> DataFrame:
    """Distinct messages whose payload is exactly one JSON object, with ``_obj``."""
    enable_duplicate_keys(archive.sparkSession)
    parsed = with_payload_object(archive.select(*MESSAGE_ID, "value", *extra))
    return parsed.where(F.col("_obj").isNotNull()).drop("value", "_empty")


def payload_tag_counts(archive: DataFrame) -> DataFrame:
    """Messages carrying each string tag of the optional ``tags`` array."""
    objs = _objects(archive)
    is_array = F.schema_of_variant(F.variant_get("_obj", "$.tags", "variant")).startswith("ARRAY")
    elements = F.try_variant_get("_obj", "$.tags", "array<variant>")
    strings = F.filter(
        F.transform(
            elements,
            lambda e: F.when(F.schema_of_variant(e) == "STRING", F.try_variant_get(e, "$", "string")),
        ),
        lambda s: s.isNotNull(),
    )
    tagged = objs.where(is_array).select(*MESSAGE_ID, F.array_distinct(strings).alias("_tags"))
    one_per_message = tagged.distinct()
    return (
        one_per_message.select("topic", F.explode("_tags").alias("tag"))
        .groupBy("topic", "tag")
        .agg(F.count(F.lit(1)).alias("messages"))
    )


def address_city_counts(archive: DataFrame) -> DataFrame:
    """Messages per city string of the optional nested ``address`` object."""
    objs = _objects(archive)
    addr_is_obj = F.schema_of_variant(F.variant_get("_obj", "$.address", "variant")).startswith("OBJECT")
    city_is_str = F.schema_of_variant(F.variant_get("_obj", "$.address.city", "variant")) == "STRING"
    cities = objs.where(addr_is_obj & city_is_str).select(
        *MESSAGE_ID, F.try_variant_get("_obj", "$.address.city", "string").alias("city")
    )
    return (
        cities.distinct()
        .groupBy("topic", "city")
        .agg(F.count(F.lit(1)).alias("messages"))
    )


def schema_drift(archive: DataFrame) -> DataFrame:
    """Top-level field sets per topic, with counts and first and last sighting."""
    objs = _objects(archive, "timestamp")
    sets = objs.select(
        *MESSAGE_ID, "timestamp", F.array_join(top_level_fields(F.col("_obj")), ",").alias("field_set")
    )
    return (
        sets.distinct()
        .groupBy("topic", "field_set")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
        )
    )


def classified(archive: DataFrame) -> DataFrame:
    """Every input row with its decode status and profile fields (json_message_decode)."""
    enable_duplicate_keys(archive.sparkSession)
    return classify(archive)


def payload_status_summary(archive: DataFrame) -> DataFrame:
    """Rows, distinct messages and message share per topic and decode status.

    Copies of one message carry the same bytes and so the same status.
    """
    c = classified(archive.select(*MESSAGE_ID, "value")).select(*MESSAGE_ID, "status")
    per_msg = c.groupBy(*MESSAGE_ID, "status").agg(F.count(F.lit(1)).alias("_rows"))
    per_status = per_msg.groupBy("topic", "status").agg(
        F.sum("_rows").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("messages")
    )
    # At most three rows per topic remain, so the share is a window over them.
    topic_total = F.sum("messages").over(Window.partitionBy("topic"))
    return per_status.select("topic", "status", "rows", "messages", (F.col("messages") / topic_total).alias("share"))


def quarantine_split(archive: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows into (clean decoded profiles, quarantine of malformed or empty rows).

    Every input row lands in exactly one of the two, repeated rows kept. The
    quarantine keeps the original bytes untouched.
    """
    c = classified(archive)
    clean = c.where(F.col("status") == OK).select(
        "topic",
        F.col("partition").alias("msg_partition"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("msg_timestamp"),
        "name",
        "gender",
        "email",
        "job_title",
    )
    quarantine = c.where(F.col("status").isin(MALFORMED, EMPTY)).select(
        "topic",
        F.col("partition").alias("msg_partition"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("msg_timestamp"),
        "status",
        "value",
    )
    return clean, quarantine


def sample_messages(archive: DataFrame, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """A reproducible Bernoulli sample of distinct messages.

    Each message is kept when a seeded hash of its id falls under the fraction,
    so the choice does not depend on how the input is split into files or
    tasks, and copies of a message are chosen together.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in MESSAGE_ID])
    u = (F.pmod(h, F.lit(1 << 53)).cast("double")) / F.lit(float(1 << 53))
    return one_row_per_id(archive.where(u < F.lit(fraction)))
