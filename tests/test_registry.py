"""Schema-registry checks against a small plain-Python JSON Schema validator."""

from __future__ import annotations

import datetime as dt
import json
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from quayside.operators import registry
from quayside.plans import batch, publishing
from tests import brute

RFC3339 = re.compile(
    r"^\d{4}-(0[1-9]|1[0-2])-(0[1-9]|[12]\d|3[01])[Tt]([01]\d|2[0-3]):[0-5]\d:([0-5]\d|60)(\.\d+)?([Zz]|[+-]([01]\d|2[0-3]):[0-5]\d)$"
)


def _instant(s):
    if not RFC3339.match(s):
        return None
    try:
        return dt.datetime.fromisoformat(s.upper().replace("Z", "+00:00"))
    except ValueError:
        return None


def _type_ok(v, spec):
    if v is None:
        return False
    t = spec.get("type")
    types = t if isinstance(t, list) else [t]
    for ty in types:
        if ty == "string" and isinstance(v, str):
            if spec.get("format") != "date-time" or _instant(v) is not None:
                return True
        elif ty == "integer" and isinstance(v, int) and not isinstance(v, bool):
            return True
        elif ty == "number" and isinstance(v, (int, float)) and not isinstance(v, bool):
            return True
        elif ty == "boolean" and isinstance(v, bool):
            return True
        elif ty == "object" and isinstance(v, dict):
            if all(k not in v or _type_ok(v[k], s) for k, s in spec.get("properties", {}).items()) and all(
                v.get(k) is not None for k in spec.get("required", [])
            ):
                return True
        elif ty == "array" and isinstance(v, list):
            items = spec.get("items")
            if not isinstance(items, dict) or all(_type_ok(x, items) for x in v):
                return True
    return False


def _latest(folder):
    rows = pq.read_table(f"{folder}/payload_schemas.parquet").to_pylist()
    best = {}
    for r in rows:
        if r["subject"] not in best or r["version"] > best[r["subject"]]["version"]:
            best[r["subject"]] = r
    return {k: (v["version"], json.loads(v["schema_str"])) for k, v in best.items()}


@pytest.mark.parametrize("sf", ["odd", "sf0.01"])
def test_registry_schema_validation(spark, data_root, sf):
    folder = f"{data_root}/{sf}"
    cfg = {r["topic"]: r["value_subject"] for r in pq.read_table(f"{folder}/topic_config.parquet").to_pylist() if r["value_subject"]}
    schemas = _latest(folder)
    want = Counter()
    for r in brute.distinct_by_id(brute.load_messages(f"{folder}/topic_messages.parquet")):
        if r["topic"] not in cfg or cfg[r["topic"]] not in schemas:
            continue
        version, schema = schemas[cfg[r["topic"]]]
        status, obj = brute.parse_object(r["value"])
        valid = status == "ok" and _type_ok(obj, {**schema, "type": "object"})
        want[(r["topic"], version, valid)] += 1
    got = Counter({(r.topic, r.schema_version, r.valid): r.messages for r in batch.registry_schema_validation(spark, folder).collect()})
    assert got == want


@pytest.mark.parametrize("sf", ["odd", "sf0.01"])
def test_registry_schema_decode(spark, data_root, sf):
    folder = f"{data_root}/{sf}"
    version, schema = _latest(folder)["user-profiles-value"]
    props = schema["properties"]
    want = Counter()
    for r in brute.load_messages(f"{folder}/topic_messages.parquet"):
        if r["topic"] != "user-profiles":
            continue
        status, obj = brute.parse_object(r["value"])
        fields = tuple(None for _ in props)
        if status == "ok":
            if all(obj.get(k) is None or _type_ok(obj[k], s) for k, s in props.items()):
                vals = []
                for k, s in props.items():
                    v = obj.get(k)
                    if v is not None and s.get("format") == "date-time":
                        v = int(_instant(v).timestamp() * 1_000_000)
                    vals.append(v)
                fields = tuple(vals)
            else:
                status = "malformed"
        want[(r["partition"], r["offset"], version, status, *fields)] += 1
    out = batch.registry_schema_decode(spark, folder)
    out = out.withColumn("signup_ts", F.unix_micros("signup_ts"))
    cols = ["msg_partition", "msg_offset", "schema_version", "status", *props]
    got = Counter(tuple(r) for r in out.select(*cols).collect())
    assert got == want


def test_pre_publish_validation(spark, data_root):
    folder = f"{data_root}/sf0.01"
    _, schema = _latest(folder)["user-profiles-value"]
    cols = {"name", "gender", "email", "job_title"}
    want = {}
    for r in pq.read_table(f"{folder}/profile_records.parquet").to_pylist():
        missing = sorted(p for p in schema["required"] if p not in cols or r[p] is None)
        if missing:
            want[r["record_id"]] = ",".join(missing)
    got = {r.record_id: r.missing for r in publishing.pre_publish_validation(spark, folder).collect()}
    assert got == want


@pytest.mark.parametrize("sf", ["odd", "sf0.01"])
def test_schema_in_force(spark, data_root, sf):
    folder = f"{data_root}/{sf}"
    cfg = {r["topic"]: r["value_subject"] for r in pq.read_table(f"{folder}/topic_config.parquet").to_pylist() if r["value_subject"]}
    # Versions take force nine days apart from the second day on, so the first messages are older than all.
    since = {v: 1_772_323_200_000_000 + (1 + 9 * (v - 1)) * 86_400_000_000 for v in range(1, 9)}
    schemas = pq.read_table(f"{folder}/payload_schemas.parquet").to_pylist()
    want = Counter()
    for r in brute.distinct_by_id(brute.load_messages(f"{folder}/topic_messages.parquet")):
        versions = [s for s in schemas if s["subject"] == cfg.get(r["topic"]) and since[s["version"]] <= r["timestamp"]]
        if r["topic"] not in cfg:
            continue
        if not versions:
            want[r["topic"], None, None] += 1
            continue
        latest = max(versions, key=lambda s: s["version"])
        status, obj = brute.parse_object(r["value"])
        want[r["topic"], latest["version"], status == "ok" and _type_ok(obj, {**json.loads(latest["schema_str"]), "type": "object"})] += 1
    times = F.element_at(F.create_map(*[F.lit(x) for pair in since.items() for x in pair]), F.col("version"))
    read = lambda name: spark.read.parquet(f"{folder}/{name}.parquet")
    registered = read("payload_schemas").withColumn("registered_at", F.timestamp_micros(times))
    out = registry.schema_in_force_validation(read("topic_messages"), read("topic_config"), registered)
    assert Counter({tuple(r)[:3]: r.messages for r in out.collect()}) == want
    assert len({k[1] for k in want}) > 2
