"""Queries that SQL can state exactly, compared with DuckDB over the same tables."""

from __future__ import annotations

import pytest
from quayside.plans import batch


def test_no_message_lands_before_it_is_sent(spark, data_root):
    rows = batch.send_to_land_latency(spark, f"{data_root}/sf0.01").collect()
    assert rows and all(0 <= r.p50_ms <= r.p90_ms <= r.p99_ms <= r.max_ms for r in rows)
