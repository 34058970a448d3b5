"""Checks against the topic registry and the payload schema registry.

The registries are catalog metadata: one row per topic and one per schema
version. The latest schema of each subject is read on the driver (its size is
bounded by the number of subjects, and is checked) and compiled into Spark
column expressions, so every message is validated on the executors by JVM
expressions, never in Python.

Supported JSON Schema keywords: ``type`` (string, integer, number, boolean,
object, array, null), ``format: date-time`` (RFC 3339), ``properties``,
``required`` and ``items``, which is what the registered profile schemas use.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.decode import EMPTY, MALFORMED, OK, enable_duplicate_keys, with_payload_object
from quayside.functions.envelope import MESSAGE_ID, distinct_messages

# More registered subjects than this would not be metadata any more.
MAX_SUBJECTS = 10_000

# RFC 3339 date-time: full-date "T" full-time, time zone required.
RFC3339 = (
    r"(?i)^\d{4}-(0[1-9]|1[0-2])-(0[1-9]|[12]\d|3[01])t([01]\d|2[0-3]):[0-5]\d:([0-5]\d|60)"
    r"(\.\d+)?(z|[+-]([01]\d|2[0-3]):[0-5]\d)$"
)


@dataclass
class SchemaVersion:
    subject: str
    version: int
    schema: dict = field(default_factory=dict)

    @property
    def properties(self) -> dict:
        return self.schema.get("properties", {})

    @property
    def required(self) -> list[str]:
        return list(self.schema.get("required", []))


def latest_schemas(payload_schemas: DataFrame) -> dict[str, SchemaVersion]:
    """The highest version of every subject, as parsed JSON Schema documents."""
    latest = (
        payload_schemas.groupBy("subject")
        .agg(F.max_by(F.struct("version", "schema_str"), "version").alias("_v"))
        .select("subject", "_v.version", "_v.schema_str")
    )
    rows = latest.limit(MAX_SUBJECTS + 1).collect()
    if len(rows) > MAX_SUBJECTS:
        raise ValueError(f"more than {MAX_SUBJECTS} schema subjects; not registry metadata")
    return {r.subject: SchemaVersion(r.subject, r.version, json.loads(r.schema_str)) for r in rows}


def _kind(v: Column) -> Column:
    return F.schema_of_variant(v)


def _type_ok(v: Column, spec: dict) -> Column:
    """True when a present, non-null JSON value matches a schema node (null matches no type)."""
    kind = _kind(v)
    t = spec.get("type")
    types = t if isinstance(t, list) else ([t] if t else [])
    checks = []
    for ty in types:
        if ty == "string":
            c = kind == "STRING"
            if spec.get("format") == "date-time":
                c = c & F.try_variant_get(v, "$", "string").rlike(RFC3339) & _instant(
                    F.try_variant_get(v, "$", "string")
                ).isNotNull()
            checks.append(c)
        elif ty == "integer":
            checks.append(kind.isin("TINYINT", "SMALLINT", "INT", "BIGINT") | kind.rlike(r"^DECIMAL\(\d+,0\)$"))
        elif ty == "number":
            checks.append(kind.isin("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE") | kind.startswith("DECIMAL"))
        elif ty == "boolean":
            checks.append(kind == "BOOLEAN")
        elif ty == "null":
            checks.append(kind == "VOID")
        elif ty == "object":
            c = kind.startswith("OBJECT")
            for name, sub in spec.get("properties", {}).items():
                child = F.variant_get(v, f"$.{name}", "variant")
                c = c & (child.isNull() | _type_ok(child, sub))
            for name in spec.get("required", []):
                child = F.variant_get(v, f"$.{name}", "variant")
                c = c & child.isNotNull() & (_kind(child) != "VOID")
            checks.append(c)
        elif ty == "array":
            c = kind.startswith("ARRAY")
            items = spec.get("items")
            if isinstance(items, dict):
                elems = F.try_variant_get(v, "$", "array<variant>")
                c = c & F.forall(elems, lambda e: _type_ok(e, items))
            checks.append(c)
    if not checks:
        return F.lit(True)
    out = checks[0]
    for c in checks[1:]:
        out = out | c
    return F.coalesce(out, F.lit(False))


def _instant(s: Column) -> Column:
    """The instant an RFC 3339 date-time denotes (session-zone independent)."""
    return F.try_to_timestamp(F.upper(s), F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]XXX"))


def property_checks(obj: Column, schema: SchemaVersion, *, with_required: bool) -> Column:
    """Validity of a payload object against a schema's top-level properties."""
    ok = F.lit(True)
    for name, spec in schema.properties.items():
        child = F.variant_get(obj, f"$.{name}", "variant")
        ok = ok & (child.isNull() | (_kind(child) == "VOID") | _type_ok(child, spec))
    if with_required:
        for name in schema.required:
            child = F.variant_get(obj, f"$.{name}", "variant")
            ok = ok & child.isNotNull() & (_kind(child) != "VOID")
    return ok


def _strict_present_types(obj: Column, schema: SchemaVersion) -> Column:
    """Present properties must match their type; a JSON null counts as a mismatch."""
    ok = F.lit(True)
    for name, spec in schema.properties.items():
        child = F.variant_get(obj, f"$.{name}", "variant")
        ok = ok & (child.isNull() | _type_ok(child, spec))
    return ok


def _topic_subjects(topic_config: DataFrame) -> dict[str, str]:
    rows = (
        topic_config.where(F.col("value_subject").isNotNull())
        .select("topic", "value_subject")
        .limit(MAX_SUBJECTS + 1)
        .collect()
    )
    if len(rows) > MAX_SUBJECTS:
        raise ValueError(f"more than {MAX_SUBJECTS} registered topics; not registry metadata")
    return {r.topic: r.value_subject for r in rows}


def registry_schema_validation(archive: DataFrame, topic_config: DataFrame, payload_schemas: DataFrame) -> DataFrame:
    """Valid and invalid distinct messages per registered topic under its latest value schema.

    Valid means exactly one JSON object, every required property present and
    non-null, and every present declared property of its declared type (JSON
    null matches no type), nested objects and array items included.
    """
    enable_duplicate_keys(archive.sparkSession)
    subjects = _topic_subjects(topic_config)
    schemas = latest_schemas(payload_schemas)
    topics = {t: schemas[s] for t, s in subjects.items() if s in schemas}
    if not topics:
        return archive.sparkSession.createDataFrame([], "topic string, schema_version int, valid boolean, messages bigint")
    rows = archive.where(F.col("topic").isin(list(topics))).select(*MESSAGE_ID, "value")
    parsed = with_payload_object(rows)
    obj = F.col("_obj")
    valid = F.lit(False)
    version = F.lit(None).cast("int")
    for t, sv in topics.items():
        check = obj.isNotNull() & _strict_present_types(obj, sv) & property_checks(obj, sv, with_required=True)
        valid = F.when(F.col("topic") == t, F.coalesce(check, F.lit(False))).otherwise(valid)
        version = F.when(F.col("topic") == t, F.lit(sv.version)).otherwise(version)
    # Copies of a message get the same verdict; one per id is kept after the
    # verdict is computed, so no payload crosses the shuffle.
    verdicts = distinct_messages(parsed.select(*MESSAGE_ID, version.alias("schema_version"), valid.alias("valid")))
    return verdicts.groupBy("topic", "schema_version", "valid").agg(F.count(F.lit(1)).alias("messages"))


def schema_in_force_validation(archive: DataFrame, topic_config: DataFrame, payload_schemas: DataFrame) -> DataFrame:
    """Valid and invalid distinct messages per registered topic, each judged by the schema of its time.

    In force at an instant is the highest version registered by then, that
    instant included. ``valid`` means the same as in
    ``registry_schema_validation``. Messages older than every version have
    null in schema_version and valid.

    Versions are few and are compiled into the expression, so messages find
    theirs without a join. Versions that share a schema share its check.
    """
    spark = archive.sparkSession
    enable_duplicate_keys(spark)
    subjects = _topic_subjects(topic_config)
    versions = payload_schemas.select("subject", "version", "schema_str", F.unix_micros(F.col("registered_at").cast("timestamp")).alias("since"))
    rows = versions.join(F.broadcast(topic_config.select(F.col("value_subject").alias("subject")).distinct()), "subject").limit(MAX_SUBJECTS + 1).collect()
    if len(rows) > MAX_SUBJECTS:
        raise ValueError(f"more than {MAX_SUBJECTS} schema versions; not registry metadata")
    texts = sorted({r.schema_str for r in rows})
    in_force = F.lit(None).cast("struct<version: int, text: int>")
    for topic, subject in subjects.items():
        # The last condition added comes first, so higher versions go before lower ones.
        for r in sorted((r for r in rows if r.subject == subject), key=lambda r: r.version):
            applies = (F.col("topic") == topic) & (F.unix_micros("timestamp") >= r.since)
            in_force = F.when(applies, F.struct(F.lit(r.version).alias("version"), F.lit(texts.index(r.schema_str)).alias("text"))).otherwise(in_force)
    registered = archive.where(F.col("topic").isin(list(subjects))).select(*MESSAGE_ID, "value", in_force.alias("_schema"))
    obj, valid = F.col("_obj"), F.lit(None).cast("boolean")
    for i, text in enumerate(texts):
        schema = SchemaVersion("", 0, json.loads(text))
        check = obj.isNotNull() & _strict_present_types(obj, schema) & property_checks(obj, schema, with_required=True)
        valid = F.when(F.col("_schema.text") == i, F.coalesce(check, F.lit(False))).otherwise(valid)
    verdicts = with_payload_object(registered).select(*MESSAGE_ID, F.col("_schema.version").alias("schema_version"), valid.alias("valid"))
    return distinct_messages(verdicts).groupBy("topic", "schema_version", "valid").agg(F.count("*").alias("messages"))


_SPARK_TYPES = {"string": "string", "integer": "bigint", "number": "double", "boolean": "boolean"}


def _typed_field(obj: Column, name: str, spec: dict) -> Column:
    if spec.get("type") == "string" and spec.get("format") == "date-time":
        return _instant(F.try_variant_get(obj, f"$.{name}", "string"))
    target = _SPARK_TYPES.get(spec.get("type"), "string")
    if target == "string" and spec.get("type") in ("object", "array"):
        return F.to_json(F.variant_get(obj, f"$.{name}", "variant"))
    return F.try_variant_get(obj, f"$.{name}", target)


def registry_schema_decode(
    archive: DataFrame, topic_config: DataFrame, payload_schemas: DataFrame, topic: str
) -> DataFrame:
    """Decode one topic's payloads with the latest schema of its value subject.

    Status follows the profile decoder, with every declared property checked
    for its declared type (and date-time for RFC 3339); required-property rules
    are not applied. Declared fields come out typed; date-times as instants.
    """
    enable_duplicate_keys(archive.sparkSession)
    subject = _topic_subjects(topic_config).get(topic)
    if subject is None:
        raise ValueError(f"topic {topic!r} has no registered value subject")
    sv = latest_schemas(payload_schemas)[subject]
    rows = archive.where(F.col("topic") == topic).select(*MESSAGE_ID, "value")
    parsed = with_payload_object(rows)
    obj = F.col("_obj")
    status = (
        F.when(F.col("_empty"), F.lit(EMPTY))
        .when(obj.isNull(), F.lit(MALFORMED))
        .when(F.coalesce(property_checks(obj, sv, with_required=False), F.lit(False)), F.lit(OK))
        .otherwise(F.lit(MALFORMED))
    )
    staged = parsed.withColumn("status", status)
    ok = F.col("status") == OK
    fields = [F.when(ok, _typed_field(obj, n, s)).alias(n) for n, s in sv.properties.items()]
    return staged.select(
        "topic",
        F.col("partition").alias("msg_partition"),
        F.col("offset").alias("msg_offset"),
        F.lit(sv.version).alias("schema_version"),
        "status",
        *fields,
    )


def pre_publish_failures(records: DataFrame, payload_schemas: DataFrame, subject: str) -> DataFrame:
    """Records missing a required property of the subject's latest schema.

    A required property fails when the record has no such column or its value
    is null; empty strings are present. ``missing`` lists the failing names,
    sorted by code point and joined with ','.
    """
    sv = latest_schemas(payload_schemas)[subject]
    cols = set(records.columns)
    names = sorted(sv.required)
    flags = [F.when(F.col(n).isNull(), F.lit(n)) if n in cols else F.lit(n) for n in names]
    missing = F.array_join(F.filter(F.array(*flags) if flags else F.array().cast("array<string>"), lambda x: x.isNotNull()), ",")
    return (
        records.select("record_id", missing.alias("missing"))
        .where(F.col("missing") != "")
    )


def pre_publish_split(records: DataFrame, payload_schemas: DataFrame, subject: str) -> tuple[DataFrame, DataFrame]:
    """(passing records, failing records with their missing properties)."""
    failing = pre_publish_failures(records, payload_schemas, subject)
    passing = records.join(failing.select("record_id"), "record_id", "left_anti")
    return passing, failing


ISSUE_COLUMNS = ["unregistered_topic", "partition_out_of_range", "timestamp_type_mismatch", "null_value", "pre_epoch_timestamp"]


def envelope_issues(archive: DataFrame, topic_config: DataFrame) -> DataFrame:
    """Distinct messages per topic and issue found against the topic registry.

    The registry has one row per topic, so it is broadcast (its row count is
    checked first) and the check stays a narrow, map-side operation followed
    by a partial aggregation.
    """
    n_topics = topic_config.count()
    if n_topics > MAX_SUBJECTS:
        raise ValueError(f"topic registry has {n_topics} rows; too large to broadcast")
    cfg = F.broadcast(
        topic_config.select(
            "topic", F.col("partitions").alias("_partitions"), F.col("timestamp_type").alias("_tstype"), F.lit(True).alias("_registered")
        )
    )
    msgs = distinct_messages(archive.select(*MESSAGE_ID, "timestamp", "timestampType", F.col("value").isNull().alias("_null")))
    j = msgs.join(cfg, "topic", "left")
    reg = F.coalesce(F.col("_registered"), F.lit(False))
    issues = F.array(
        F.when(~reg, F.lit("unregistered_topic")),
        F.when(reg & ((F.col("partition") < 0) | (F.col("partition") >= F.col("_partitions"))), F.lit("partition_out_of_range")),
        F.when(
            reg
            & (
                ((F.col("_tstype") == "LogAppendTime") & (F.col("timestampType") != 1))
                | ((F.col("_tstype") == "CreateTime") & (F.col("timestampType") != 0))
            ),
            F.lit("timestamp_type_mismatch"),
        ),
        F.when(F.col("_null"), F.lit("null_value")),
        F.when(F.unix_micros("timestamp") < 0, F.lit("pre_epoch_timestamp")),
    )
    return (
        j.select("topic", F.explode(F.filter(issues, lambda x: x.isNotNull())).alias("issue"))
        .groupBy("topic", "issue")
        .agg(F.count(F.lit(1)).alias("messages"))
    )


ENVELOPE_VALIDATION_REPORT_SQL = """
WITH d AS (SELECT DISTINCT ON (topic, partition, "offset") topic, partition, timestamp, timestampType,
                  value IS NULL AS is_null FROM topic_messages),
j AS (SELECT d.*, c.topic IS NOT NULL AS reg, c.partitions, c.timestamp_type FROM d LEFT JOIN topic_config c USING (topic)),
i AS (
  SELECT topic, 'unregistered_topic' AS issue FROM j WHERE NOT reg
  UNION ALL SELECT topic, 'partition_out_of_range' FROM j WHERE reg AND (partition < 0 OR partition >= partitions)
  UNION ALL SELECT topic, 'timestamp_type_mismatch' FROM j
    WHERE reg AND ((timestamp_type = 'LogAppendTime' AND timestampType <> 1) OR (timestamp_type = 'CreateTime' AND timestampType <> 0))
  UNION ALL SELECT topic, 'null_value' FROM j WHERE is_null
  UNION ALL SELECT topic, 'pre_epoch_timestamp' FROM j WHERE epoch_us(timestamp) < 0)
SELECT topic, issue, count(*) AS messages FROM i GROUP BY 1, 2
"""


def compacted_view(archive: DataFrame, topic_config: DataFrame) -> DataFrame:
    """Latest value per (topic, partition, key) of compacted topics, tombstones removed.

    The largest offset wins regardless of timestamps; a null value deletes the
    key while an empty value is kept. ``max_by`` aggregates partially, so a
    key updated millions of times ships one candidate per task.
    """
    compact = topic_config.where(F.col("cleanup_policy") == "compact").select("topic")
    if topic_config.count() <= MAX_SUBJECTS:
        compact = F.broadcast(compact)
    rows = archive.where(F.col("key").isNotNull()).join(compact, "topic", "left_semi")
    latest = rows.groupBy("topic", "partition", "key").agg(
        F.max_by(F.struct("offset", "value", "timestamp"), "offset").alias("_w")
    )
    return latest.where(F.col("_w.value").isNotNull()).select(
        "topic",
        F.col("partition").alias("msg_partition"),
        "key",
        F.col("_w.offset").alias("msg_offset"),
        F.col("_w.value").alias("value"),
        F.col("_w.timestamp").alias("msg_timestamp"),
    )


COMPACTED_TOPIC_VIEW_SQL = """
WITH r AS (SELECT m.* FROM topic_messages m JOIN topic_config c USING (topic)
           WHERE c.cleanup_policy = 'compact' AND m.key IS NOT NULL),
w AS (SELECT *, row_number() OVER (PARTITION BY topic, partition, key ORDER BY "offset" DESC) AS rn FROM r)
SELECT topic, partition AS msg_partition, key, "offset" AS msg_offset, value, timestamp AS msg_timestamp
FROM w WHERE rn = 1 AND value IS NOT NULL
"""


def keyed_hot_keys(archive: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent keys of each topic with keyed messages.

    Counts come from a partial aggregation on (topic, key). The per-topic rank
    then orders one row per distinct key of a topic; ties go to the smaller
    key bytes (unsigned, as binary ordering is).
    """
    msgs = distinct_messages(archive.where(F.col("key").isNotNull()).select(*MESSAGE_ID, "key"))
    counts = msgs.groupBy("topic", "key").agg(
        F.count(F.lit(1)).alias("messages"), F.count_distinct("partition").cast("int").alias("partitions")
    )
    w = Window.partitionBy("topic").orderBy(F.col("messages").desc(), F.col("key").asc())
    return (
        counts.withColumn("key_rank", F.row_number().over(w).cast("int"))
        .where(F.col("key_rank") <= k)
        .select("topic", "key_rank", "key", "messages", "partitions")
    )


KEYED_TOPIC_HOT_KEYS_SQL = """
WITH d AS (SELECT DISTINCT ON (topic, partition, "offset") topic, partition, key FROM topic_messages WHERE key IS NOT NULL),
c AS (SELECT topic, key, count(*) AS messages, CAST(count(DISTINCT partition) AS INTEGER) AS partitions FROM d GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY topic ORDER BY messages DESC, key) AS INTEGER) AS key_rank FROM c)
SELECT topic, key_rank, key, messages, partitions FROM r WHERE key_rank <= 10
"""
