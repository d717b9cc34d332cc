"""Column expressions on small hand-made rows, odd values included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from flightdeck.functions import columns as C


def _one(spark, values, expr_fn, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr_fn(F.col("v"))).collect()]


def test_is_late_reads_numbers_inclusively(spark):
    got = _one(spark, ["15", "15.0", "14", "14.9", "NA", "", None, "abc", "-20", "120"], C.is_late)
    assert got == [True, True, False, False, False, False, False, False, False, True]


def test_departure_hour_pads_and_keeps_two_characters(spark):
    got = _one(spark, ["5", "45", "930", "2400", "NA", "", None, "1200"], C.departure_hour)
    assert got == ["00", "00", "09", "24", "00", "", None, "12"]


def test_route_key_trims_spaces_only(spark):
    df = spark.createDataFrame([(" AB1", "CD2 "), ("AB1\t", "CD2"), (None, "X"), ("lax", "JFK")],
                               "o string, d string")
    got = [r[0] for r in df.select(C.route_key("o", "d")).collect()]
    assert got == ["AB1-CD2", "AB1\t-CD2", None, "lax-JFK"]


def test_route_label_keeps_padding(spark):
    df = spark.createDataFrame([("LAX ", "ORD"), ("A", None)], "o string, d string")
    got = [r[0] for r in df.select(C.route_label("o", "d")).collect()]
    assert got == ["LAX ✈ORD", None]


def test_month_names_only_for_exact_texts(spark):
    got = _one(spark, ["1", "12", "03", "13", None], C.month_name)
    assert got == ["January", "December", "03", "13", None]


def test_weekday_names_correct_and_legacy(spark):
    values = ["1", "2", "3", "4", "5", "6", "7", "8"]
    assert _one(spark, values, C.weekday_name) == [
        "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday", "8"]
    assert _one(spark, values, lambda c: C.weekday_name(c, legacy_labels=True)) == [
        "Monday", "Thursday", "Wednesday", "Tuesday", "Friday", "Saturday", "Sunday", "8"]


def test_as_int_is_strict(spark):
    got = _one(spark, ["03", "-5", "12", "1.5", " 7", "NA", "", None, "99999999999"], C.as_int)
    assert got == [3, -5, 12, None, None, None, None, None, None]


def test_flight_date_rejects_impossible_dates(spark):
    df = spark.createDataFrame([("2001", "2", "28"), ("2001", "02", "29"), ("2000", "2", "29"),
                                ("2001", "13", "1"), ("NA", "1", "1")], "y string, m string, d string")
    got = [r[0] for r in df.select(C.flight_date("y", "m", "d")).collect()]
    assert got == [dt.date(2001, 2, 28), None, dt.date(2000, 2, 29), None, None]


def test_clock_minutes(spark):
    got = _one(spark, ["0", "5", "930", "2400", "2460", "NA", "-5"], C.clock_minutes)
    assert got == [0, 5, 570, 1440, None, None, None]
