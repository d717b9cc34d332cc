"""Shifts of punctuality, legs at which delays began, typed times and reports kept current, on made-up flights."""

from __future__ import annotations

import datetime as dt
import glob
import itertools
import json
import math
import tempfile

import numpy as np
import pytest

from conftest import canonical
from flightdeck.operators.sequences import delay_origins
from flightdeck.operators.shifts import delay_shifts, period_starts
from flightdeck.plans import running_reports
from flightdeck.plans.typed import read_typed_flights, typed_flights, write_typed_flights
from flightdeck.schema import FLIGHT_COLUMNS
from flightdeck.sinks import deliveries
from flightdeck.sources.tables import read_flight_lines, read_table

SCHEMA = ", ".join(f"{c} string" for c in FLIGHT_COLUMNS)


def _flights(spark, rows):
    """Flights with the given values; all other fields are NA."""
    base = dict.fromkeys(FLIGHT_COLUMNS, "NA") | {"Year": "2007", "Month": "3", "DayofMonth": "9", "Cancelled": "0"}
    return spark.createDataFrame([tuple((base | r)[c] for c in FLIGHT_COLUMNS) for r in rows], SCHEMA)


def _every_division(flights, late, period_cost):
    """The best division by trying all of them."""
    def cost(a, b):
        n, k = sum(flights[a:b]), sum(late[a:b])
        return period_cost - sum(x * math.log(x / n) for x in (k, n - k) if x)

    days, found = len(flights), []
    for size in range(days):
        for cuts in itertools.combinations(range(1, days), size):
            starts = [0, *cuts]
            found.append((round(sum(map(cost, starts, [*cuts, days])), 9), len(starts), starts))
    return min(found)[2]


@pytest.mark.parametrize("seed", range(40))
def test_periods_equal_the_best_of_all_divisions(seed):
    rng = np.random.default_rng(seed)
    flights = rng.integers(1, 12, 9) if seed % 2 else np.full(9, 4)
    late = np.minimum(flights, rng.integers(0, 5, 9) * rng.integers(0, 2, 9))
    for period_cost in (0.5, 2.0, 6.0):
        assert period_starts(flights, late, period_cost) == _every_division(flights, late, period_cost)


def test_planted_shift_is_found_and_a_steady_carrier_has_one_period(spark):
    rows = []
    for day in range(1, 31):
        for n in range(10):
            shifted = n < (1 if day < 16 else 6)
            rows.append({"DayofMonth": str(day), "UniqueCarrier": "AA ", "ArrDelay": "40" if shifted else "0"})
            rows.append({"DayofMonth": str(day), "UniqueCarrier": "BB", "ArrDelay": "15" if n < 3 else "NA"})
    rows += [{"DayofMonth": "32", "UniqueCarrier": "AA"}, {"UniqueCarrier": None}, {"UniqueCarrier": " "}]
    got = canonical(map(tuple, delay_shifts(_flights(spark, rows)).collect()))
    assert got == canonical([("AA", dt.date(2007, 3, 1), dt.date(2007, 3, 15), 150, 15, 0.1, None),
                             ("AA", dt.date(2007, 3, 16), dt.date(2007, 3, 30), 150, 90, 0.6, 0.5),
                             ("BB", dt.date(2007, 3, 1), dt.date(2007, 3, 30), 300, 90, 0.3, None)])
    assert delay_shifts(_flights(spark, rows).limit(0)).count() == 0


def test_delays_are_traced_to_their_first_leg(spark):
    planes = spark.createDataFrame([("N1 ",), ("N1",)], "tailnum string")

    def leg(sched, origin, dest, delay, **more):
        return {"TailNum": "N1", "CRSDepTime": sched, "Origin": origin, "Dest": dest, "ArrDelay": delay, **more}

    rows = [leg("600", "A", "B", "3"), leg("800", "B", "C", "20"), leg("800", "B", "C", "20"), leg("1000", " C", "D", "30"),
            leg("1100", "D", "E", "50"), leg("1100", "D", "E", "51"),   # contradict each other
            leg("1200", "D ", "E", "15"), leg("1400", "X", "Y", "16"), leg("1500", "Y", "Z", "99", Cancelled="1"),
            leg("1600", "Y", "Z", "14"), leg("1700", "Z", "A", "70"), leg("900", "Q", "R", "70", TailNum="N2")]
    got = {r.sched: (r.first_sched, r.first_origin, r.first_dest, r.legs_back)
           for r in delay_origins(_flights(spark, rows), planes).collect()}
    assert got == {800: (800, "B", "C", 0), 1000: (800, "B", "C", 1), 1200: (800, "B", "C", 2),
                   1400: (1400, "X", "Y", 0), 1700: (1700, "Z", "A", 0)}


def test_typed_times_cross_midnight_and_time_zones(spark):
    rows = [{"CRSDepTime": "2330", "DepDelay": "45", "CRSElapsedTime": "120", "CRSArrTime": "130", "ArrDelay": "-5"},
            {"CRSDepTime": "10", "CRSElapsedTime": "60", "CRSArrTime": "2310"},      # lands the day before by its clock
            {"CRSDepTime": "2400", "CRSElapsedTime": "720", "CRSArrTime": "2400"},   # half a day either way
            {"CRSDepTime": "1260", "DayofMonth": "31", "Month": "4", "FlightNum": "+7", "TailNum": " N1 "}]
    df = _flights(spark, rows)

    def at(day, hour, minute):
        return dt.datetime(2007, 3, day, hour, minute)

    got = [tuple(r) for r in typed_flights(df).select("sched_dep", "dep", "sched_arr", "arr").collect()]
    assert got == [(at(9, 23, 30), at(10, 0, 15), at(10, 1, 30), at(10, 1, 25)), (at(9, 0, 10), None, at(8, 23, 10), None),
                   (at(10, 0, 0), None, at(10, 0, 0), None), (None, None, None, None)]
    report = write_typed_flights(df, tempfile.mkdtemp(prefix="typed-") + "/t")
    assert {c: n for c, n in report.unreadable.items() if n} == {"FlightNum": 1, "flight_date": 1, "sched_dep": 1}
    assert read_typed_flights(spark, report.path).count() == 4
    assert not any(write_typed_flights(df.limit(0), tempfile.mkdtemp(prefix="typed-") + "/t").unreadable.values())


def test_reports_stay_current_one_landing_at_a_time_and_after_a_stop(spark, small_dir, monkeypatch):
    lines = read_flight_lines(spark, small_dir)
    lookups = [read_table(spark, small_dir, n) for n in ("planes", "carriers", "airports")]
    times = sorted(r[0] for r in lines.select("landed_at").distinct().collect())
    whole, steps, documents = (tempfile.mkdtemp(prefix="running-") + "/t" for _ in range(3))
    running_reports.count_deliveries(lines, *lookups, whole)

    def stop(*_):
        raise RuntimeError("stopped before the delivery counts")

    for last in (times[len(times) // 3], times[-2], times[-1]):
        landed = lines.where(lines.landed_at <= last)
        with monkeypatch.context() as patch:
            patch.setattr(deliveries, "_publish", stop)
            with pytest.raises(RuntimeError):
                running_reports.count_deliveries(landed, *lookups, steps)
        running_reports.count_deliveries(landed, *lookups, steps)
        with monkeypatch.context() as patch:
            patch.setattr(deliveries, "_publish", stop)
            with pytest.raises(RuntimeError):
                running_reports.publish_changes(spark, steps, documents)
        running_reports.publish_changes(spark, steps, documents)
    assert running_reports.count_deliveries(lines, *lookups, steps) is None
    assert running_reports.publish_changes(spark, steps, documents) is None
    changes = running_reports.report_changes(spark, steps)
    assert canonical(map(tuple, changes.collect())) == \
        canonical(map(tuple, running_reports.report_changes(spark, whole).collect()))

    # Loaded in the order of their deliveries, the documents end with the newest row of each year.
    newest = {r.report_key: r.total_flights for r in changes.where("report = 'year'").orderBy("landed_at").collect()}
    loaded = {}
    for name in deliveries.published_deliveries(spark, documents):
        for file in glob.glob(f"{documents}/index_name=delay-year/delivery={name}/part-*"):
            for document in open(file).read().splitlines()[1::2]:
                row = json.loads(document)
                loaded[row["FlightsYear"]] = row["FlightTotYear"]
    assert loaded == newest
