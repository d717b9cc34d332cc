"""Repeated flight records: equal hashes are not enough, and only candidates are shuffled whole."""

from __future__ import annotations

import pytest

from flightdeck.operators.quality import duplicate_flight_records
from flightdeck.schema import FLIGHT_COLUMNS, FLIGHT_SCHEMA


def _record(**values) -> tuple:
    return tuple(values.get(c) for c in FLIGHT_COLUMNS)


@pytest.mark.parametrize("broadcast_rows", [None, 100])
def test_only_equal_records_count_as_copies(spark, broadcast_rows):
    # The two records with one text hash alike, since nulls leave a hash as it is.
    rows = [_record(Origin="JFK"), _record(Dest="JFK"), _record(), _record(), _record(),
            _record(Year="1999", Origin="JFK "), _record(Year="1999", Origin="JFK"), _record(Year="1999", Origin="JFK")]
    found = duplicate_flight_records(spark.createDataFrame(rows, FLIGHT_SCHEMA), broadcast_rows)
    assert {(r["Year"], r["Origin"], r["copies"]) for r in found.collect()} == {(None, None, 3), ("1999", "JFK", 2)}


def test_records_without_a_repeated_hash_are_left_out_before_the_shuffle(spark):
    flights = spark.createDataFrame([_record(Year=str(y)) for y in (2000, 2001, 2001)], FLIGHT_SCHEMA)
    plan = duplicate_flight_records(flights)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Aggregate") < plan.index("Join LeftSemi")
