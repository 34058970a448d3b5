"""The payload decoder against Python's strict JSON parser."""

from __future__ import annotations

import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quayside.functions.decode import classify, decode_profiles, enable_duplicate_keys
from tests import brute

# Made-up payloads covering the awkward shapes producers send.
AWKWARD = [
    b'{"name": "Ana", "gender": "F", "email": "a@x.test", "job_title": "QA"}',
    b'{"name":"Ana","name":"Bo"}',
    b'\xef\xbb\xbf{"name": "Ana"}',
    b'{"name": "Ana"} trailing',
    b'{"name": "Ana"}{"name": "Bo"}',
    b'{"name": "Ana"},{"name": "Bo"}',
    b'{"name": "Ana"}]',
    b'{"name": "Ana"}  \n',
    b"{'name': 'Ana'}",
    b"[1]",
    b"null",
    b'"text"',
    b'{"name":',
    b"\xff\xfe",
    b"",
    None,
    b'{"name": null}',
    b'{"name": true}',
    b'{"name": 5}',
    b'{"name": {"first": "Ana"}}',
    b'{"name": ["Ana"]}',
    b'{"Name": "Ana"}',
    b'{"name": "A\\u00f1a \\"q\\" {not} [a] \\\\"}',
    b'{"name": NaN}',
    b'{"tags": [[[[[[[[[[1]]]]]]]]]]}',
    b'{"tags": [[[[[[[[[[1]]]]]]]]]]} {}',
    b'{"address": {"city": "Lyon"}, "email": "x"}',
    b"name=Ana,email=a@x.test",
    b'{"job_title": "' + ("Engineer " * 3000).encode() + b'"}',
    b'{}',
    b'{"name": "Ana"},0]',
    b'{"name": "Ana"}],[0',
    b'{"name": "Ana"}, null',
    b'{"name": "Ana"}\x00',
    b'  \t{"name": "]"}\r\n',
    b'{"a": [{"b": "}{"}]}',
]


def _frame(spark, values):
    rows = [(v, "t", 0, i) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "value binary, topic string, partition int, offset long")


def _compare(spark, values):
    enable_duplicate_keys(spark)
    got = {r.offset: (r.status, (r.name, r.gender, r.email, r.job_title))
           for r in classify(_frame(spark, values)).collect()}
    for i, v in enumerate(values):
        assert got[i] == brute.classify(v), (v[:80] if v else v, got[i])


def test_awkward_payloads(spark):
    _compare(spark, AWKWARD)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_table_payloads_match_python(spark, data_root, folder):
    m = spark.read.parquet(f"{data_root}/{folder}/topic_messages.parquet")
    values = [r.value for r in m.select("value").distinct().collect()]
    _compare(spark, values)


def test_decode_keeps_every_row(spark, data_root):
    m = spark.read.parquet(f"{data_root}/odd/topic_messages.parquet")
    out = decode_profiles(m)
    assert out.count() == m.count()
    assert set(r.status for r in out.select("status").distinct().collect()) <= {"ok", "malformed", "empty"}


json_values = st.recursive(
    st.none() | st.booleans() | st.integers(-10**6, 10**6) | st.text(max_size=20),
    lambda children: st.lists(children, max_size=3) | st.dictionaries(st.sampled_from(["name", "email", "x"]), children, max_size=3),
    max_leaves=8,
)


@settings(max_examples=40, deadline=None)
@given(st.lists(json_values, min_size=1, max_size=20), st.sampled_from(["", " ", "x", "{}", "]"]))
def test_generated_payloads(spark, docs, tail):
    values = [(json.dumps(d, ensure_ascii=False) + tail).encode("utf-8") for d in docs]
    _compare(spark, values)
