"""Archiver, topic store and streaming jobs on small rows built here."""

from __future__ import annotations

import datetime as dt
import inspect
import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from quayside.functions.decode import classify
from quayside.functions.envelope import ENVELOPE
from quayside.sources import fs
from quayside.sources.archive import compact, data_file_count, read_archive
from quayside.streaming.archiver import DEFAULT_TRIGGER, UnsafeRestart, run_until_idle, start_archive

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def _profile(name, email, gender="F", title="QA"):
    # Made-up profile payloads for the tests.
    return json.dumps({"name": name, "gender": gender, "email": email, "job_title": title}).encode()


def _envelopes(spark, rows):
    return spark.createDataFrame(rows, ENVELOPE)


def _rows(n, topic="t", start=0, partitions=2):
    out = []
    for i in range(start, start + n):
        value = None if i % 7 == 0 else (b"\xff\xfe" if i % 11 == 0 else _profile(f"P{i % 5}", f"p{i % 9}@x.test"))
        out.append((None, value, topic, i % partitions, i // partitions, T0 + dt.timedelta(seconds=i), 0))
    return out


def _stream(spark, path, **opts):
    r = spark.readStream.schema(ENVELOPE)
    for k, v in opts.items():
        r = r.option(k, v)
    return r.parquet(path)


def _multiset(df):
    return Counter(tuple(r) for r in df.collect())


def test_archive_restart_resume_and_guard(spark, work_dir):
    src, arch, ckpt = f"{work_dir}/src", f"{work_dir}/archive", f"{work_dir}/ckpt"
    wave_a, wave_b = _rows(40), _rows(30, start=40)
    repeated = wave_a[:3]
    _envelopes(spark, wave_a + repeated).write.parquet(src)
    r1 = run_until_idle(start_archive(_stream(spark, src), arch, ckpt, trigger="1 second"))
    _envelopes(spark, wave_b).write.mode("append").parquet(src)
    r2 = run_until_idle(start_archive(_stream(spark, src), arch, ckpt, trigger="1 second"))
    r3 = run_until_idle(start_archive(_stream(spark, src), arch, ckpt, trigger="1 second"))
    assert (r1.rows, r2.rows, r3.rows) == (43, 30, 0)
    assert _multiset(read_archive(spark, arch)) == _multiset(_envelopes(spark, wave_a + repeated + wave_b))
    with pytest.raises(UnsafeRestart):
        start_archive(_stream(spark, src), arch, f"{work_dir}/new-ckpt")
    assert read_archive(spark, arch).count() == 73


def test_stray_files_are_not_part_of_the_archive(spark, work_dir):
    src, arch, ckpt = f"{work_dir}/src", f"{work_dir}/archive", f"{work_dir}/ckpt"
    _envelopes(spark, _rows(20)).write.parquet(src)
    run_until_idle(start_archive(_stream(spark, src), arch, ckpt, available_now=True))
    _envelopes(spark, _rows(5, start=100)).write.mode("append").parquet(arch)
    assert read_archive(spark, arch).count() == 20


def test_report_covers_more_batches_than_a_query_remembers(spark, work_dir):
    for i in range(12):
        _envelopes(spark, _rows(5, start=5 * i)).coalesce(1).write.mode("append").parquet(f"{work_dir}/src")
    spark.conf.set("spark.sql.streaming.numRecentProgressUpdates", "3")
    try:
        query = start_archive(_stream(spark, f"{work_dir}/src", maxFilesPerTrigger="1"), f"{work_dir}/archive", f"{work_dir}/ckpt", trigger="0 seconds")
        report = run_until_idle(query)
    finally:
        spark.conf.unset("spark.sql.streaming.numRecentProgressUpdates")
    assert report.rows == 60 and report.batches == list(range(12))


def test_archiver_triggers_every_ten_seconds_by_default():
    assert inspect.signature(start_archive).parameters["trigger"].default == DEFAULT_TRIGGER == "10 seconds"


def test_compaction_never_adds_files(spark, work_dir):
    rows = _rows(40)
    _envelopes(spark, rows).repartition(3).write.parquet(f"{work_dir}/archive")
    compacted = compact(spark, f"{work_dir}/archive", "compacted_large_files", f"{work_dir}/versions", target_file_bytes=100)
    assert compacted.count() == 40
    assert data_file_count(spark, f"{work_dir}/versions") <= 3
    spark.sql("DROP TABLE compacted_large_files")
