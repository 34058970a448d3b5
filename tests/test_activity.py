"""Producer sessions and unusual hours against plain Python."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from statistics import median

import pyarrow.parquet as pq
import pytest

from quayside.operators.volume import volume_anomalies
from quayside.plans import batch

FOLDERS = ["odd", "sf0.01"]
HOUR = dt.timedelta(hours=1)


def sessions_plainly(sends, clients, gap=dt.timedelta(minutes=30)):
    by_client = defaultdict(list)
    for s in {(s["run_id"], s["seq"]): s for s in sends}.values():
        if s["run_id"] in clients:
            by_client[clients[s["run_id"]]].append((s["sent_at"].replace(tzinfo=None), s["run_id"], s["error"] is not None))
    out = []
    for client, rows in by_client.items():
        rows.sort()
        parts = [[rows[0]]]
        for before, row in zip(rows, rows[1:]):
            if row[0] - before[0] > gap:
                parts.append([])
            parts[-1].append(row)
        out += [(client, p[0][0], p[-1][0], len({r[1] for r in p}), len(p), sum(r[2] for r in p)) for p in parts]
    return Counter(out)


def found_sessions(df):
    return Counter(tuple(r) for r in df.withColumns({c: df[c].cast("timestamp_ntz") for c in ("session_start", "session_end")}).collect())


@pytest.fixture()
def utc(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    yield
    spark.conf.set("spark.sql.session.timeZone", zone)


def anomalies_plainly(appends, factor):
    ids = {(r["topic"], r["partition"], r["offset"]): r["appended_at"].replace(tzinfo=None, minute=0, second=0, microsecond=0) for r in appends}
    counts = Counter((topic, hour) for (topic, *_), hour in ids.items())
    first, last = min(h for _, h in counts), max(h for _, h in counts)
    hours = [first + i * HOUR for i in range(int((last - first) / HOUR) + 1)]
    out = {}
    for topic in {t for t, _ in counts}:
        alike = defaultdict(list)
        for h in hours:
            alike[h.weekday(), h.hour].append(h)
        for same in alike.values():
            expected = median(counts[topic, h] for h in same)
            deviation = max(1, median(abs(counts[topic, h] - expected) for h in same))
            out |= {(topic, h): (counts[topic, h], expected, deviation) for h in same if abs(counts[topic, h] - expected) > factor * deviation}
    return out


def found_anomalies(df):
    return {(r.topic, r.hour_start): (r.messages, r.expected, r.deviation) for r in df.withColumn("hour_start", df.hour_start.cast("timestamp_ntz")).collect()}


@pytest.mark.parametrize("folder", FOLDERS)
def test_anomalies(spark, utc, data_root, folder):
    appends = pq.read_table(f"{data_root}/{folder}/message_appends.parquet").to_pylist()
    for factor in (3, 10):
        assert found_anomalies(batch.volume_anomalies(spark, f"{data_root}/{folder}", factor)) == anomalies_plainly(appends, factor)


def test_planted_hours_are_found(spark, utc):
    start, rows = dt.datetime(2026, 3, 2), []
    for hour in range(24 * 7 * 5):
        n = {500: 60, 300: 0}.get(hour, 20 + hour % 3)
        rows += [("t", 0, hour * 100 + i, start + hour * HOUR) for i in range(n)]
    out = volume_anomalies(spark.createDataFrame(rows, "topic string, partition int, offset long, appended_at timestamp"))
    assert set(found_anomalies(out)) == {("t", start + 300 * HOUR), ("t", start + 500 * HOUR)}
    assert volume_anomalies(spark.createDataFrame([], "topic string, partition int, offset long, appended_at timestamp")).count() == 0
