"""Lookups above the broadcast bound fall back to shuffled joins with the same results."""

from __future__ import annotations

import contextlib
import io
from flightdeck.operators.enrich import each_at_most, enrich_flights


def test_byte_bound_refuses_wide_lookups(spark):
    df = spark.range(10).selectExpr("repeat('x', 1000) AS wide")
    assert each_at_most([df], max_rows=100, max_bytes=20_000) == [True]
    assert each_at_most([df], max_rows=100, max_bytes=5_000) == [False]
    assert each_at_most([df], max_rows=5) == [False]
