"""Raw-line parsing, file round trips, write modes and partition pruning."""

from __future__ import annotations

import io
import contextlib
import os
import tempfile

import pytest
from flightdeck.schema import FLIGHT_COLUMNS, FLIGHT_HEADER

LINE_SCHEMA = "file_name string, line_no bigint, value string, landed_at timestamp"


def _line(**values):
    fields = {c: "NA" for c in FLIGHT_COLUMNS}
    fields.update({"Year": "2003", "Month": "1", "DayofMonth": "6", "DayOfWeek": "1", "DepTime": "930",
                   "CRSDepTime": "925", "ArrTime": "1130", "CRSArrTime": "1120", "UniqueCarrier": "AA",
                   "FlightNum": "1", "ArrDelay": "10", "DepDelay": "5", "Origin": "JFK", "Dest": "LAX"})
    fields.update(values)
    return ",".join(fields[c] for c in FLIGHT_COLUMNS)


@pytest.fixture(scope="module")
def lines(spark):
    # Made-up landed files: a header mid-file, a file without header, carriage
    # returns, an empty line, a quoted field, a short line and broken rules.
    rows = [
        ("a.csv", 1, FLIGHT_HEADER), ("a.csv", 2, _line()), ("a.csv", 3, FLIGHT_HEADER),
        ("a.csv", 4, _line(FlightNum='"7"')), ("a.csv", 5, ""),
        ("b.csv", 1, _line() + "\r"), ("b.csv", 2, FLIGHT_HEADER + "\r"), ("b.csv", 3, "2003,1,6"),
        ("b.csv", 4, _line(DayOfWeek="2")), ("b.csv", 5, _line(DepTime="960")),
        ("b.csv", 6, _line(Origin=" JFK")), ("b.csv", 7, _line(ArrDelay="1.5")),
        ("b.csv", 8, _line(Month="02", DayofMonth="30")), ("b.csv", 9, _line(TailNum="")),
    ]
    return spark.createDataFrame([(f, n, v, None) for f, n, v in rows], LINE_SCHEMA)


def test_merged_csv_parse_keeps_quoted_commas(spark):
    from flightdeck.sources.text import parse_csv_lines

    # Made-up lines of two staged parts: header mid-file, quoted comma, short row.
    rows = [("a", "k,v,w"), ("a", '1,"x, y",z'), ("a", "k,v,w\r"), ("b", '2,"say ""hi""",'),
            ("b", "3,short"), ("b", "")]
    lines = spark.createDataFrame(rows, "file_name string, value string")
    got = sorted(tuple(r) for r in parse_csv_lines(lines, ["k", "v", "w"]).collect())
    assert got == [("1", "x, y", "z"), ("2", 'say "hi"', None), ("3", "short", None)]
