"""Texts that only look like numbers, long chains, differing headers and carriage returns."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from flightdeck.functions.columns import as_number, is_late
from flightdeck.operators.flight_stats import delay_by_distance_band
from flightdeck.operators.graph import connected_components, hops_from
from flightdeck.sources.text import read_text_lines, stage_text_lines


def test_only_decimal_numbers_count(spark):
    texts = {"15": 15.0, "-3.5": -3.5, " 20 ": 20.0, "1e3": 1000.0, "NaN": None, "Infinity": None, "inf": None,
             "15f": None, "15D": None, "0x1p5": None, "1e999": None, "NA": None, "": None, "15\n": None}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", as_number("t").alias("n"), is_late("t").alias("late"))
    assert {r["t"]: r["n"] for r in rows.collect()} == texts
    assert {r["t"] for r in rows.where("late").collect()} == {"15", " 20 ", "1e3"}


def test_distance_bands_survive_any_text(spark):
    rows = [("-10",), ("249.9",), ("250",), ("Infinity",), ("1e12",), ("NA",), (None,)]
    flights = spark.createDataFrame(rows, "Distance string").withColumn("ArrDelay", F.lit("0"))
    assert {r["band_start"]: r["flights"] for r in delay_by_distance_band(flights).collect()} == {0: 2, 250: 1, None: 4}


def test_a_long_chain_is_followed_to_its_end(spark):
    edges = spark.createDataFrame([(f"a{i:02d}", f"a{i + 1:02d}", 1) for i in range(12)], "src string, dst string, legs long")
    assert {r["component_size"] for r in connected_components(edges).collect()} == {13}
    assert hops_from(edges, "a00").agg(F.max("hops")).first()[0] == 12


def test_staged_lines_keep_carriage_returns(spark, tmp_path):
    lines = ["a\r", "b\rc", "", "d"]
    stage_text_lines(spark.createDataFrame([(x,) for x in lines], "value string"), str(tmp_path / "t"))
    assert sorted(r["value"] for r in read_text_lines(spark, str(tmp_path / "t")).collect()) == sorted(lines)
