"""Aircraft and schedule queries: rotations, delay propagation, utilisation, connections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightdeck.operators import sequences as Q
from flightdeck.sources.tables import read_flights, read_table


def aircraft_daily_rotations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each registered aircraft's legs of a day numbered in scheduled order, with continuity."""
    return Q.daily_rotations(read_flights(spark, data_dir), read_table(spark, data_dir, "planes"))


def delay_propagation_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often a leg departs late after the aircraft's previous leg arrived late, per carrier."""
    return Q.delay_propagation(read_flights(spark, data_dir), read_table(spark, data_dir, "planes"))


def aircraft_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legs, flown legs, airborne minutes and days in service per registered aircraft and year."""
    return Q.aircraft_utilization(read_flights(spark, data_dir), read_table(spark, data_dir, "planes"))


def connection_opportunities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Same-carrier connections per airport: arrivals followed 45 to 180 minutes later by a departure."""
    return Q.connection_counts(read_flights(spark, data_dir))


def delay_origin_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every late arrival with the leg of its aircraft's day at which the delay began."""
    return Q.delay_origins(read_table(spark, data_dir, "fleet_flights"), read_table(spark, data_dir, "planes"))


def _int(x: str) -> str:
    return f"(CASE WHEN regexp_full_match({x}, '[+-]?[0-9]+') THEN TRY_CAST({x} AS INTEGER) END)"


def _date_sql() -> str:
    y, m, d = _int("Year"), _int("Month"), _int("DayofMonth")
    return (f"(CASE WHEN {m} BETWEEN 1 AND 12 AND {d} BETWEEN 1 AND 31 AND {y} BETWEEN 1 AND 9999 "
            f"THEN try_strptime(printf('%04d-%02d-%02d', {y}, {m}, {d}), '%Y-%m-%d')::DATE END)")


def _minutes_sql(x: str) -> str:
    v = _int(x)
    return f"(CASE WHEN {v} BETWEEN 0 AND 2400 AND {v} % 100 < 60 THEN ({v} // 100) * 60 + {v} % 100 END)"


_LEGS = (f"SELECT trim(TailNum) AS tail, {_date_sql()} AS flight_date, {_int('CRSDepTime')} AS sched, "
         "* FROM flights WHERE trim(TailNum) IN (SELECT trim(tailnum) FROM planes)")

AIRCRAFT_DAILY_ROTATIONS_SQL = f"""
WITH l AS (SELECT * FROM ({_LEGS}) WHERE flight_date IS NOT NULL AND sched IS NOT NULL),
p AS (SELECT l.*, (SELECT max(b.sched) FROM l b WHERE b.tail = l.tail AND b.flight_date = l.flight_date
                   AND b.sched < l.sched) AS psched,
             (SELECT count(*) FROM l b WHERE b.tail = l.tail AND b.flight_date = l.flight_date
              AND b.sched < l.sched) + 1 AS leg_no FROM l),
q AS (SELECT p.*, (SELECT CASE WHEN count(DISTINCT trim(b.Dest)) = 1 AND count(trim(b.Dest)) = count(*)
                        THEN min(trim(b.Dest)) END
                   FROM l b WHERE b.tail = p.tail AND b.flight_date = p.flight_date AND b.sched = p.psched)
             AS prev_dest FROM p)
SELECT tail, flight_date, sched, CAST(leg_no AS INTEGER) AS leg_no, FlightNum, trim(Origin) AS origin,
       trim(Dest) AS dest, prev_dest, prev_dest = trim(Origin) AS continuous FROM q
"""

DELAY_PROPAGATION_BY_CARRIER_SQL = f"""
WITH l AS (SELECT tail, flight_date, sched, trim(UniqueCarrier) AS carrier,
                  coalesce(TRY_CAST(ArrDelay AS DOUBLE) >= 15, false) AS arr_late,
                  coalesce(TRY_CAST(DepDelay AS DOUBLE) >= 15, false) AS dep_late
           FROM ({_LEGS}) WHERE flight_date IS NOT NULL AND sched IS NOT NULL),
pr AS (SELECT l.carrier, p.arr_late AS p_late, l.dep_late FROM l JOIN l p
       ON p.tail = l.tail AND p.flight_date = l.flight_date
       AND p.sched = (SELECT max(b.sched) FROM l b WHERE b.tail = l.tail AND b.flight_date = l.flight_date
                      AND b.sched < l.sched)
       WHERE l.carrier IS NOT NULL)
SELECT carrier, count(*) AS pairs, count(*) FILTER (WHERE p_late) AS after_late,
       count(*) FILTER (WHERE p_late AND dep_late) AS late_after_late,
       count(*) FILTER (WHERE NOT p_late AND dep_late) AS late_after_ontime,
       CASE WHEN count(*) FILTER (WHERE p_late) > 0 THEN
         count(*) FILTER (WHERE p_late AND dep_late) / count(*) FILTER (WHERE p_late) END AS p_late_after_late,
       CASE WHEN count(*) FILTER (WHERE NOT p_late) > 0 THEN
         count(*) FILTER (WHERE NOT p_late AND dep_late) / count(*) FILTER (WHERE NOT p_late) END
         AS p_late_after_ontime
FROM pr GROUP BY carrier
"""

AIRCRAFT_UTILIZATION_SQL = f"""
SELECT tail, Year, count(*) AS legs, count(*) FILTER (WHERE Cancelled IS DISTINCT FROM '1') AS flown_legs,
       CAST(coalesce(sum({_int('AirTime')}), 0) AS BIGINT) AS air_minutes,
       count(DISTINCT (Month, DayofMonth)) AS days
FROM ({_LEGS}) GROUP BY tail, Year
"""

CONNECTION_OPPORTUNITIES_SQL = f"""
WITH l AS (SELECT row_number() OVER () AS id, {_date_sql()} AS d, trim(UniqueCarrier) AS carrier,
                  trim(Origin) AS origin, trim(Dest) AS dest,
                  {_minutes_sql('CRSDepTime')} AS dep, {_minutes_sql('CRSArrTime')} AS arr
           FROM flights WHERE Cancelled IS DISTINCT FROM '1'),
v AS (SELECT * FROM l WHERE d IS NOT NULL AND carrier IS NOT NULL AND origin IS NOT NULL
      AND dest IS NOT NULL AND dep IS NOT NULL AND arr IS NOT NULL)
SELECT a.dest AS airport, a.carrier, count(*) AS connections, count(DISTINCT a.id) AS inbound_legs
FROM v a JOIN v b ON a.carrier = b.carrier AND a.d = b.d AND a.dest = b.origin
WHERE b.dest <> a.origin AND b.dep - a.arr BETWEEN 45 AND 180
GROUP BY 1, 2
"""

# Walks back from every late leg, one leg at a time.
DELAY_ORIGIN_LEGS_SQL = f"""
WITH RECURSIVE r AS (SELECT DISTINCT * REPLACE (trim(UniqueCarrier) AS UniqueCarrier, trim(TailNum) AS TailNum,
                                      trim(Origin) AS Origin, trim(Dest) AS Dest)
           FROM fleet_flights
           WHERE Cancelled IS DISTINCT FROM '1' AND trim(TailNum) IN (SELECT trim(tailnum) FROM planes)),
d AS (SELECT TailNum AS tail, {_date_sql()} AS flight_date, {_int('CRSDepTime')} AS sched, Origin AS origin,
             Dest AS dest, coalesce(TRY_CAST(ArrDelay AS DOUBLE) >= 15, false) AS late FROM r),
l AS (SELECT tail, flight_date, sched, any_value(origin) AS origin, any_value(dest) AS dest, any_value(late) AS late
      FROM d WHERE flight_date IS NOT NULL AND sched IS NOT NULL GROUP BY ALL HAVING count(*) = 1),
p AS (SELECT l.tail, l.flight_date, l.sched, max(b.sched) AS before
      FROM l JOIN l b ON b.tail = l.tail AND b.flight_date = l.flight_date AND b.sched < l.sched GROUP BY ALL),
s AS (SELECT l.tail, l.flight_date, l.sched, b.sched AS before, b.origin, b.dest
      FROM l JOIN p USING (tail, flight_date, sched)
      JOIN l b ON b.tail = l.tail AND b.flight_date = l.flight_date AND b.sched = p.before
      WHERE l.late AND b.late AND b.dest = l.origin),
w AS (SELECT tail, flight_date, sched, origin, dest, sched AS first_sched, origin AS first_origin,
             dest AS first_dest, 0 AS legs_back FROM l WHERE late
      UNION ALL
      SELECT w.tail, w.flight_date, w.sched, w.origin, w.dest, s.before, s.origin, s.dest, w.legs_back + 1
      FROM w JOIN s ON s.tail = w.tail AND s.flight_date = w.flight_date AND s.sched = w.first_sched)
SELECT * FROM w QUALIFY row_number() OVER (PARTITION BY tail, flight_date, sched ORDER BY legs_back DESC) = 1
"""
