"""Encoding round trips, keyless publishing and delivery reconciliation on built rows."""

from __future__ import annotations

import datetime as dt
from quayside.functions.envelope import ENVELOPE
from quayside.operators.delivery import delivery_report

# A made-up profile record, sent ten times like a smoke test.
PROFILE = ("Alex Example", "Unspecified", "alex@example.com", "Analyst")
PROFILE_SCHEMA = "name string, gender string, email string, job_title string"


def test_three_of_ten_equal_sends_missing(spark):
    t0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    payload = b'{"name": "Alex Example"}'
    sends = spark.createDataFrame(
        [("run-1", i, "p", payload, t0, 0, None) for i in range(10)] + [("run-1", 3, "p", payload, t0, 0, None)],
        "run_id string, seq int, topic string, value binary, sent_at timestamp, partition int, error string",
    )
    landed = spark.createDataFrame([(None, payload, "p", 0, o, t0, 0) for o in range(7)] + [(None, payload, "p", 0, 0, t0, 0)], ENVELOPE)
    r = delivery_report(sends, landed).collect()[0]
    assert (r.sent, r.callback_delivered, r.callback_failed, r.landed_matched, r.missing) == (10, 10, 0, 7, 3)
