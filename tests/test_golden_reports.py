"""The seven reports and the route paths on a hand-checked twelve-flight fixture.

All rows are invented for the test. They cover the late boundary (15 versus
14 minutes), an exact duplicate, padded keys, NA times and delays, hour 24,
a null model, two codes sharing a carrier name, and one miss per lookup.
"""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from flightdeck.operators.enrich import enrich_flights, join_planes
from flightdeck.operators.reports import all_reports, delay_report
from flightdeck.schema import FLIGHT_COLUMNS

_GIVEN = ["Year", "Month", "DayofMonth", "DayOfWeek", "DepTime", "UniqueCarrier", "FlightNum",
          "TailNum", "ArrDelay", "Origin", "Dest"]
_FLIGHTS = [
    ("2007", "1", "2", "2", "5", "AA", "1", "N1", "15", "JFK", "LAX"),
    ("2007", "1", "2", "2", "45", "AA", "2", "N1", "14", "JFK", "LAX"),
    ("2007", "1", "4", "4", "930", "BB", "3", "N2", "60", "LAX", "ORD"),
    ("2007", "1", "4", "4", "930", "BB", "3", "N2", "60", "LAX", "ORD"),
    ("2008", "2", "1", "5", "1430", "BB ", "5", " N2", "-5", "LAX ", "ORD"),
    ("2008", "2", "1", "5", "NA", "AA", "6", "N1", "NA", "JFK", "LAX"),
    ("2008", "2", "3", "7", "2400", "CC", "7", "N3", "20", "ORD", "JFK"),
    ("2008", "3", "3", "1", "1200", "DD", "8", "N1", "0", "LAX", "JFK"),
    ("2008", "3", "3", "1", "800", "AA", "9", "N9", "99", "JFK", "LAX"),
    ("2008", "3", "3", "1", "800", "ZZ", "10", "N1", "99", "JFK", "LAX"),
    ("2008", "3", "3", "1", "800", "AA", "11", "N1", "99", "XXX", "LAX"),
    ("2008", "3", "3", "1", "800", "AA", "12", "N1", "99", "JFK", "XXX"),
]


@pytest.fixture(scope="module")
def tables(spark):
    rows = [tuple(dict(zip(_GIVEN, r)).get(c, "NA") for c in FLIGHT_COLUMNS) for r in _FLIGHTS]
    flights = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in FLIGHT_COLUMNS))
    planes = spark.createDataFrame(
        [("N1", "MakerA", "M-1", "Fixed Wing", "Turbo-Fan", "1998"),
         ("N2", "MakerB", "M-2", "Fixed Wing", "Turbo-Jet", "2003"),
         ("N3", None, None, None, None, None)],
        "tailnum string, manufacturer string, model string, aircraft_type string, "
        "engine_type string, year string")
    carriers = spark.createDataFrame(
        [("AA", "Alpha Air"), ("BB", 'Beta "Express"'), ("CC", "Shared Air, Inc."),
         ("DD", "Shared Air, Inc.")], "Code string, Description string")
    airports = spark.createDataFrame(
        [("JFK", "East Field", "New York", "NY", "40.64", "-73.78"),
         ("LAX", "West Field", "Los Angeles", "CA", "33.94", "-118.41"),
         ("ORD", "Lake Field, North", "Chicago", "IL", "41.98", "-87.90")],
        "iata string, airport string, city string, state string, lat string, long string")
    return flights, planes, carriers, airports


@pytest.fixture(scope="module")
def enriched(tables):
    return enrich_flights(*tables).cache()


def _report(df):
    return sorted((r[0], r[1], r[2]) for r in df.collect())


def test_join_counts(tables, enriched):
    flights, planes, _, _ = tables
    assert join_planes(flights, planes).count() == 11
    assert enriched.count() == 8
    assert enriched.where(F.col("ArrDelay").try_cast("double") >= 15).count() == 4


@pytest.mark.parametrize("report, legacy, expected", [
    ("year", False, [("2007", 3, 4), ("2008", 1, 4)]),
    ("month", False, [("February", 1, 3), ("January", 3, 4)]),
    ("carrier", False, [("Alpha Air", 1, 3), ('Beta "Express"', 2, 3), ("Shared Air, Inc.", 1, 2)]),
    ("dayOfWeek", False, [("Sunday", 1, 1), ("Thursday", 2, 2), ("Tuesday", 1, 2)]),
    ("dayOfWeek", True, [("Sunday", 1, 1), ("Thursday", 1, 2), ("Tuesday", 2, 2)]),
    ("time", False, [("00", 1, 3), ("09", 2, 2), ("24", 1, 1)]),
    ("OriDes", False, [("JFK-LAX", 1, 3), ("LAX-ORD", 2, 3), ("ORD-JFK", 1, 1)]),
    ("Modelo", False, [("M-1", 1, 4), ("M-2", 2, 3)]),
])
def test_published_reports(enriched, report, legacy, expected):
    assert _report(delay_report(enriched, report, legacy_labels=legacy)) == expected


def test_all_reports_equal_single_reports(enriched):
    long = all_reports(enriched)
    for name in ["year", "month", "carrier", "dayOfWeek", "time", "OriDes", "Modelo"]:
        single = _report(delay_report(enriched, name))
        part = _report(long.where(F.col("report") == name).select("report_key", "late_flights",
                                                                  "total_flights"))
        assert part == single


def test_all_groups_sum_to_enriched_rows(enriched):
    every = all_reports(enriched, keep_all_groups=True, labelled=False)
    totals = {r[0]: r[1] for r in every.groupBy("report").agg(F.sum("total_flights")).collect()}
    assert set(totals.values()) == {8}
    zero = every.where(F.col("late_flights") == 0).count()
    assert zero > 0
