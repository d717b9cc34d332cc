"""Properties of the reports and route paths on generated flight tables.

All rows are made up by the generator: small alphabets for codes (with
padding, lower case and unknown values) make joins, misses and repeats
frequent.
"""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from flightdeck.operators.enrich import enrich_flights
from flightdeck.operators.reports import all_reports
from flightdeck.schema import FLIGHT_COLUMNS

CODES = st.sampled_from(["AAA", "BBB", "CCC", " AAA", "BBB ", "aaa", "ZZZ", "AAA\t"])
CARRIERS = st.sampled_from(["C1", "C2", " C1", "C9", None])
TAILS = st.sampled_from(["T1", "T2", "T3 ", "NA", "T9", None])
DELAYS = st.sampled_from(["-5", "0", "14", "15", "15.0", "120", "NA", "", None])
TIMES = st.sampled_from(["5", "45", "930", "2400", "NA", "", None])

FLIGHT = st.fixed_dictionaries({
    "Year": st.sampled_from(["2001", "2002"]), "Month": st.sampled_from(["1", "2", "03"]),
    "DayOfWeek": st.sampled_from(["1", "2", "7", None]), "DepTime": TIMES,
    "UniqueCarrier": CARRIERS, "TailNum": TAILS, "ArrDelay": DELAYS, "Origin": CODES, "Dest": CODES,
})


def _tables(spark, flights, unique_keys):
    rows = [tuple(f.get(c, "NA") if c not in ("DayofMonth",) else "1" for c in FLIGHT_COLUMNS)
            for f in flights]
    fdf = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in FLIGHT_COLUMNS))
    planes = [("T1", "M", "A", "t", "e", "1990"), ("T2", "M", None, "t", "e", "2000"),
              ("T3", "N", "B", "t", "e", None)]
    carriers = [("C1", "One"), ("C2", "Two")]
    airports = [("AAA", "a", "x", "s", "1", "2"), ("BBB", "b", "y", "s", "3", "4"),
                ("CCC", "c", None, None, None, None)]
    if not unique_keys:
        planes.append(("T1 ", "M2", "A", "t", "e", "1991"))
        airports.append((" AAA", "a2", "x", "s", "1", "2"))
    p = spark.createDataFrame(planes, "tailnum string, manufacturer string, model string, "
                                      "aircraft_type string, engine_type string, year string")
    c = spark.createDataFrame(carriers, "Code string, Description string")
    a = spark.createDataFrame(airports, "iata string, airport string, city string, state string, "
                                        "lat string, long string")
    return fdf, p, c, a


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(flights=st.lists(FLIGHT, min_size=1, max_size=30), unique=st.booleans())
def test_report_totals_and_partitioning(spark, flights, unique):
    fdf, p, c, a = _tables(spark, flights, unique)
    enriched = enrich_flights(fdf, p, c, a)
    n = enriched.count()
    every = all_reports(enriched, keep_all_groups=True, labelled=False).collect()
    totals = {}
    for r in every:
        assert 0 <= r.late_flights <= r.total_flights
        totals[r.report] = totals.get(r.report, 0) + r.total_flights
    assert all(t == n for t in totals.values())
    assert all(0 < r.late_flights <= r.total_flights for r in all_reports(enriched).collect())
    spread = enrich_flights(fdf.repartition(5), p, c, a)
    assert sorted(map(tuple, all_reports(spread).collect())) == \
        sorted(map(tuple, all_reports(enriched).collect()))
