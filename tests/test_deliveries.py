"""Staging that stops anywhere, and the ids of search documents."""

from __future__ import annotations

import glob
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from flightdeck.plans.current import merge_delivery, read_current
from flightdeck.sinks import deliveries
from flightdeck.sources.tables import read_flight_lines


def _keys(df):
    return sorted((r.file_name, r.line_no) for r in df.select("file_name", "line_no").collect())


class Stop(RuntimeError):
    """A stop after Spark has put all part files in place, but before the delivery counts."""


def _stop(*_):
    raise Stop


@pytest.fixture()
def lines(spark, small_dir):
    return read_flight_lines(spark, small_dir)


def _lines_of(spark, files):
    """Made-up landed files: name -> (day it landed, records as date, carrier, number, origin, dest, delay)."""
    rows = []
    for name, (day, records) in files.items():
        for i, (y, m, d, carrier, number, origin, dest, delay) in enumerate(records):
            fields = [y, m, d, "1", "900", "900", "1000", "1000", carrier, number, "N1", "60", "60", "50", delay, "0", origin, dest]
            rows.append((name, i + 1, ",".join(fields + [""] * 11), f"2008-01-{day:02d}"))
    return spark.createDataFrame(rows, "file_name string, line_no long, value string, landed string") \
        .select("file_name", "line_no", "value", F.to_timestamp("landed").alias("landed_at"))


def test_newest_record_of_a_leg_wins_whatever_the_order_of_deliveries(spark, monkeypatch):
    lines = _lines_of(spark, {
        "a": (1, [("2007", "3", "4", "AA", "12", "JFK", "LAX", "1"), ("2007", "3", "5", "AA", "12", "JFK", "LAX", "2")]),
        "b": (3, [("2007", "03", "04", "AA ", "12", " JFK", "LAX", "3"), ("2007", "3", "4", "", "12", "JFK", "LAX", "4")]),
        "c": (2, [("2007", "3", "4", "AA", "12", "JFK", "LAX", "5"), ("2007", "3", "4", "", "12", "JFK", "LAX", "6"),
                  ("2007", "4", "4", "AA", "12", "JFK", "LAX", "7"), ("2007", "4", "4", "AA", "12", "JFK", "LAX", "8")]),
    })
    want = {("b", 1, "3", 3), ("a", 2, "2", 1), ("b", 2, "4", 1), ("c", 2, "6", 1), ("c", 4, "8", 2)}
    for order in (["abc"], ["a", "b", "c"], ["bc", "ab", "c"]):
        path = tempfile.mkdtemp(prefix="current-") + "/t"
        for files in order:
            if files == "b":
                with monkeypatch.context() as patch, pytest.raises(Stop):
                    patch.setattr(deliveries, "_publish", _stop)
                    merge_delivery(lines.where(F.col("file_name").isin(list(files))), path)
            merge_delivery(lines.where(F.col("file_name").isin(list(files))), path)
        got = {(r.file_name, r.line_no, r.ArrDelay, r.versions) for r in read_current(spark, path).collect()}
        assert got == want, order
