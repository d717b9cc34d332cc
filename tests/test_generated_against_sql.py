"""Parsing, validation and reports on generated inputs, against their SQL statements.

Every line and row here is made up by the generator, from small alphabets
chosen to hit the odd cases: quoted fields, carriage returns, short and long
lines, header lines anywhere, padded and unknown keys, NA and empty values.
"""

from __future__ import annotations

import datetime as dt

import duckdb
import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from conftest import canonical
from flightdeck.operators.enrich import enrich_flights
from flightdeck.operators.reports import all_reports
from flightdeck.plans.reporting import DELAY_ALL_REPORTS_SQL, DELAY_REPORTS_ALL_GROUPS_SQL
from flightdeck.schema import FLIGHT_COLUMNS, FLIGHT_HEADER

FIELD = st.sampled_from(["2003", "1", "6", "7", "930", "2400", "2460", "NA", "", " AA", "AA", "JFK",
                         "LAX ", "-5", "15", "15.0", '"7"', '""', "03", "x"])


@st.composite
def line(draw):
    kind = draw(st.sampled_from(["data", "data", "data", "header", "empty", "short", "long"]))
    if kind == "header":
        text = FLIGHT_HEADER
    elif kind == "empty":
        text = ""
    else:
        n = {"data": 29, "short": draw(st.integers(1, 28)), "long": 30}[kind]
        text = ",".join(draw(st.lists(FIELD, min_size=n, max_size=n)))
    return text + ("\r" if draw(st.booleans()) else "")


def _lines_frame(values):
    landed = dt.datetime(2003, 2, 1, tzinfo=dt.timezone.utc)
    return pd.DataFrame({"file_name": "ontime/2003/01/f.csv", "line_no": range(1, len(values) + 1),
                         "value": values, "landed_at": landed})


KEY = st.sampled_from(["A", "B", " A", "B ", "a", "Z", None])
ROW = st.fixed_dictionaries({
    "Year": st.sampled_from(["2001", "2002"]), "Month": st.sampled_from(["1", "12", "03", "13"]),
    "DayOfWeek": st.sampled_from(["1", "2", "4", "8", None]),
    "DepTime": st.sampled_from(["5", "930", "2400", "NA", "", None]),
    "UniqueCarrier": KEY, "TailNum": KEY, "Origin": KEY, "Dest": KEY,
    "ArrDelay": st.sampled_from(["14", "15", "15.0", "-3", "NA", "", None]),
})


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=st.lists(ROW, min_size=1, max_size=25),
       lookup_keys=st.lists(st.sampled_from(["A", "B", " A", "Z"]), min_size=1, max_size=4))
def test_reports_match_sql(spark, rows, lookup_keys):
    flights = pd.DataFrame([{c: r.get(c, "NA") for c in FLIGHT_COLUMNS} for r in rows], dtype=object)
    planes = pd.DataFrame({"tailnum": lookup_keys, "manufacturer": "m",
                           "model": [k.strip() or None for k in lookup_keys],
                           "aircraft_type": "t", "engine_type": "e", "year": "1990"}, dtype=object)
    carriers = pd.DataFrame({"Code": lookup_keys, "Description": [f"{k} air" for k in lookup_keys]},
                            dtype=object)
    airports = pd.DataFrame({"iata": lookup_keys, "airport": "x", "city": "c", "state": "s",
                             "lat": "1", "long": "2"}, dtype=object)
    con = duckdb.connect()
    frames = {"flights": flights, "planes": planes, "carriers": carriers, "airports": airports}
    for name, df in frames.items():
        con.register(name + "_frame", df)
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM {name}_frame")
    sdfs = {n: spark.createDataFrame(df.astype(object).where(df.notna(), None),
                                     ", ".join(f"`{c}` string" for c in df.columns))
            for n, df in frames.items()}
    enriched = enrich_flights(sdfs["flights"], sdfs["planes"], sdfs["carriers"], sdfs["airports"])
    assert canonical(map(tuple, all_reports(enriched).collect())) == \
        canonical(con.execute(DELAY_ALL_REPORTS_SQL).fetchall())
    every = all_reports(enriched, keep_all_groups=True, labelled=False)
    assert canonical(map(tuple, every.collect())) == \
        canonical(con.execute(DELAY_REPORTS_ALL_GROUPS_SQL).fetchall())


TEXT = st.one_of(st.none(), st.text(alphabet="0123456789 \tNAé✈x", max_size=7))


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=st.lists(st.tuples(TEXT, TEXT, TEXT), min_size=1, max_size=30))
def test_flight_keys_match_sql(spark, rows):
    from flightdeck.plans.reporting import FLIGHT_KEYS_SQL
    from flightdeck.functions.columns import departure_hour, route_key, route_label

    frame = pd.DataFrame(rows, columns=["Origin", "Dest", "DepTime"], dtype=object)
    con = duckdb.connect()
    con.register("flights", frame)
    df = spark.createDataFrame(rows, "Origin string, Dest string, DepTime string")
    got = df.select("Origin", "Dest", "DepTime", departure_hour("DepTime"), route_key("Origin", "Dest"),
                    route_label("Origin", "Dest"))
    assert canonical(map(tuple, got.collect())) == canonical(con.execute(FLIGHT_KEYS_SQL).fetchall())
