"""Physical plans: broadcast lookups, pruned scans, no Python evaluation or cross joins."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from flightdeck.plans import reporting, statistics, summaries


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("fn", [reporting.carrier_delay, reporting.delay_reports_long,
                                statistics.delay_cube_carrier_month])
def test_reports_broadcast_lookups_and_prune_flights(spark, small_dir, fn):
    plan = _plan(fn(spark, small_dir))
    assert plan.count("BroadcastHashJoin Inner") == 4
    assert "SortMergeJoin" not in plan
    flight_scan = [s for s in re.findall(r"ReadSchema: struct<([^>]*)>", plan) if "ArrDelay" in s][0]
    assert len(flight_scan.split(",")) <= 9


@pytest.mark.parametrize("fn", [reporting.delay_reports_long, statistics.route_network_degree,
                                statistics.busiest_airports, summaries.heavy_hitter_routes_approx])
def test_no_python_or_cross_joins(spark, small_dir, fn):
    plan = _plan(fn(spark, small_dir))
    for op in ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"]:
        assert op not in plan


def test_all_reports_is_one_aggregate(spark, small_dir):
    plan = _plan(reporting.delay_reports_long(spark, small_dir))
    scans = re.findall(r"^\(\d+\) Scan parquet", plan, re.M)
    assert len(scans) == 5
    assert len(re.findall(r"^\(\d+\) HashAggregate", plan, re.M)) == 2
    assert "inline" in plan
