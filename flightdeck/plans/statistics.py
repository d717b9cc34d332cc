"""Operational reports over raw and enriched flights, and data-quality checks.

Each function takes a session and the folder of the staged tables. The SQL
constants state the same results over tables named flights, planes,
carriers and airports and serve as checks of the DataFrame code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightdeck.functions.columns import route_key
from flightdeck.operators import flight_stats as S
from flightdeck.operators import quality as Q
from flightdeck.plans.reporting import ENRICHED_FLIGHTS_SQL, enriched
from flightdeck.sources.tables import read_flight_tables, read_flights, read_table


# ---------------------------------------------------------------------------
# Over enriched flights


def delay_by_year_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late share of enriched flights per year and month, months without late flights kept."""
    return S.delay_by_keys(enriched(spark, data_dir), [F.col("Year"), F.col("Month")])


def delay_by_carrier_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late share of enriched flights per carrier name and year, all groups kept."""
    return S.delay_by_keys(enriched(spark, data_dir), [F.col("Description"), F.col("Year")])


def delay_by_origin_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late share of enriched flights per departure airport, with its name and state."""
    return S.delay_by_airport(enriched(spark, data_dir), "origin")


def delay_by_dest_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late share of enriched flights per arrival airport, with its name and state."""
    return S.delay_by_airport(enriched(spark, data_dir), "dest")


def state_to_state_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched flight counts and late share between origin and destination states."""
    return S.delay_by_keys(enriched(spark, data_dir), [F.col("stateo").alias("origin_state"),
                                                      F.col("stated").alias("dest_state")])


def delay_by_manufacturer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late share of enriched flights per aircraft manufacturer and engine type."""
    return S.delay_by_keys(enriched(spark, data_dir), [F.col("manufacturer"), F.col("engine_type")])


def delay_by_aircraft_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late share of enriched flights by aircraft age in years at the time of flight."""
    age = S.aircraft_age(F.col("Year"), F.col("plane_year")).alias("age")
    return S.delay_by_keys(enriched(spark, data_dir), [age])


def delay_cube_carrier_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late counts per carrier name and month with subtotals per carrier, per month and overall."""
    return S.delay_cube(enriched(spark, data_dir))


def top_late_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 routes with the highest late share among routes with at least 100 enriched flights."""
    return S.top_late_routes(enriched(spark, data_dir))


def year_over_year_delay_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late share per carrier name and year and its change from the previous reported year."""
    return S.year_over_year_change(enriched(spark, data_dir))


def route_map_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One line per route and coordinate pair with enriched flight count and late share."""
    return S.route_map_lines(enriched(spark, data_dir))


def delay_by_route_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late share of enriched flights per directed route and flight year, all groups."""
    return S.delay_by_keys(enriched(spark, data_dir), [route_key().alias("route"), F.col("Year")])


def hub_hour_congestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late share per scheduled hour at the ten busiest departure airports."""
    return S.hub_hour_congestion(read_flights(spark, data_dir))


# ---------------------------------------------------------------------------
# Over raw flights


def delay_by_distance_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late share of all records per 250-mile distance band."""
    return S.delay_by_distance_band(read_flights(spark, data_dir))


def delay_by_scheduled_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records, cancellations and late share per scheduled departure hour."""
    return S.delay_by_scheduled_hour(read_flights(spark, data_dir))


def flights_per_carrier_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records, late arrivals, cancellations and diversions per year and carrier code."""
    return S.flights_per_carrier_year(read_flights(spark, data_dir))


def cancellation_rate_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of records cancelled and diverted per carrier code."""
    return S.cancellation_rate_by_carrier(read_flights(spark, data_dir))


def cancellation_reasons_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cancelled records per year and reason code, with each code's share of the year."""
    return S.cancellation_reasons_by_year(read_flights(spark, data_dir))


def diversion_rate_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of records diverted per directed route."""
    return S.diversion_rate_by_route(read_flights(spark, data_dir))


def delay_cause_minutes_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrival-delay minutes per cause and carrier code from the reported cause fields."""
    return S.delay_cause_minutes_by_carrier(read_flights(spark, data_dir))


def arrival_delay_stats_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, minimum, maximum and early share of numeric arrival delays per carrier code."""
    return S.arrival_delay_stats_by_carrier(read_flights(spark, data_dir))


def taxi_times_by_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average taxi-out per departure airport and taxi-in per arrival airport."""
    return S.taxi_times_by_airport(read_flights(spark, data_dir))


def schedule_padding_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much scheduled block time exceeds actual elapsed time per route."""
    return S.schedule_padding_by_route(read_flights(spark, data_dir))


def busiest_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 25 airports with the most departures plus arrivals, ranked."""
    return S.busiest_airports(read_flights(spark, data_dir))


def carrier_share_by_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each carrier's share and rank of departures at each origin airport."""
    return S.carrier_share_by_airport(read_flights(spark, data_dir))


def carrier_rank_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carrier codes ranked within each year by late share (at least 50 records), ties sharing a rank."""
    return S.carrier_rank_by_year(read_flights(spark, data_dir))


def route_service_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last year and number of years each directed route was flown."""
    return S.route_service_span(read_flights(spark, data_dir))


def carrier_running_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly records per carrier code with a running total since its first month."""
    return S.carrier_running_flights(read_flights(spark, data_dir))


def daily_delay_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily records and late arrivals with a trailing seven-day late share."""
    return S.daily_delay_series(read_flights(spark, data_dir))


def route_network_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct destinations and origins, departures and arrivals per airport."""
    return S.route_network_degree(read_flights(spark, data_dir))


# ---------------------------------------------------------------------------
# Data quality


def enrichment_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flight key values matching no lookup row, per lookup role, with the records they lose."""
    t = read_flight_tables(spark, data_dir)
    return Q.enrichment_misses(t.flights, t.planes, t.carriers, t.airports)


def enrichment_loss_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows before enrichment and after each of the four lookup joins, in order."""
    t = read_flight_tables(spark, data_dir)
    return Q.enrichment_loss(t.flights, t.planes, t.carriers, t.airports)


def duplicate_flight_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flight records occurring more than once, with their number of copies."""
    return Q.duplicate_flight_records(read_flights(spark, data_dir))


def lookup_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lookup keys held by several rows after trimming, which multiply matching flights."""
    return Q.lookup_duplicate_keys({
        "planes": (read_table(spark, data_dir, "planes"), "tailnum"),
        "carriers": (read_table(spark, data_dir, "carriers"), "Code"),
        "airports": (read_table(spark, data_dir, "airports"), "iata"),
    })


# ---------------------------------------------------------------------------
# SQL statements of the same results

_LATE = "TRY_CAST(ArrDelay AS DOUBLE) >= 15"
_N_LATE = f"count(*) FILTER (WHERE {_LATE})"


def _int(x: str) -> str:
    return f"(CASE WHEN regexp_full_match({x}, '[+-]?[0-9]+') THEN TRY_CAST({x} AS INTEGER) END)"


def _enriched_counts(keys: str, names: str | None = None) -> str:
    names = names or keys
    return (f"WITH e AS ({ENRICHED_FLIGHTS_SQL}) SELECT {names}, {_N_LATE} AS late_flights, "
            f"count(*) AS total_flights, {_N_LATE} / count(*) AS ratio FROM e GROUP BY {keys}")


DELAY_BY_YEAR_MONTH_SQL = _enriched_counts("Year, Month")
DELAY_BY_CARRIER_YEAR_SQL = _enriched_counts("Description, Year")
DELAY_BY_ORIGIN_AIRPORT_SQL = _enriched_counts(
    "trim(Origin), airporto, stateo", "trim(Origin) AS origin, airporto AS airport, stateo AS state")
DELAY_BY_DEST_AIRPORT_SQL = _enriched_counts(
    "trim(Dest), airportd, stated", "trim(Dest) AS dest, airportd AS airport, stated AS state")
STATE_TO_STATE_FLOWS_SQL = _enriched_counts(
    "stateo, stated", "stateo AS origin_state, stated AS dest_state")
DELAY_BY_MANUFACTURER_SQL = _enriched_counts("manufacturer, engine_type")
DELAY_BY_AIRCRAFT_AGE_SQL = (
    f"WITH e AS ({ENRICHED_FLIGHTS_SQL}), a AS (SELECT *, CASE WHEN {_int('plane_year')} >= 1900 "
    f"AND {_int('plane_year')} <= {_int('Year')} THEN {_int('Year')} - {_int('plane_year')} END "
    f"AS age FROM e) SELECT age, {_N_LATE} AS late_flights, count(*) AS total_flights, "
    f"{_N_LATE} / count(*) AS ratio FROM a GROUP BY age")
DELAY_CUBE_CARRIER_MONTH_SQL = (
    f"WITH e AS ({ENRICHED_FLIGHTS_SQL}) SELECT Description, Month, "
    "grouping(Description) = 1 AS all_carriers, grouping(Month) = 1 AS all_months, "
    f"{_N_LATE} AS late_flights, count(*) AS total_flights, {_N_LATE} / count(*) AS ratio "
    "FROM e GROUP BY CUBE (Description, Month)")
TOP_LATE_ROUTES_SQL = (
    f"WITH e AS ({ENRICHED_FLIGHTS_SQL}), r AS (SELECT trim(Origin) || '-' || trim(Dest) AS route, "
    f"{_N_LATE} AS late_flights, count(*) AS total_flights, {_N_LATE} / count(*) AS ratio "
    "FROM e GROUP BY 1 HAVING count(*) >= 100) "
    "SELECT CAST(row_number() OVER (ORDER BY ratio DESC, total_flights DESC, route) AS INTEGER) AS rank, "
    "route, late_flights, total_flights, ratio FROM r ORDER BY rank LIMIT 20")
YEAR_OVER_YEAR_DELAY_CHANGE_SQL = (
    f"WITH e AS ({ENRICHED_FLIGHTS_SQL}), y AS (SELECT Description, {_int('Year')} AS year, "
    f"count(*) AS total_flights, {_N_LATE} / count(*) AS ratio FROM e "
    f"WHERE Description IS NOT NULL AND {_int('Year')} IS NOT NULL GROUP BY 1, 2) "
    "SELECT Description, year, total_flights, ratio, "
    "lag(year) OVER (PARTITION BY Description ORDER BY year) AS prev_year, "
    "lag(ratio) OVER (PARTITION BY Description ORDER BY year) AS prev_ratio, "
    "ratio - lag(ratio) OVER (PARTITION BY Description ORDER BY year) AS change FROM y")
ROUTE_MAP_LINES_SQL = (
    f"WITH e AS ({ENRICHED_FLIGHTS_SQL}) SELECT trim(Origin) || '-' || trim(Dest) AS route, "
    "TRY_CAST(lato AS DOUBLE) AS origin_lat, TRY_CAST(longo AS DOUBLE) AS origin_long, "
    "TRY_CAST(latd AS DOUBLE) AS dest_lat, TRY_CAST(longd AS DOUBLE) AS dest_long, "
    f"count(*) AS total_flights, {_N_LATE} AS late_flights, {_N_LATE} / count(*) AS ratio "
    "FROM e GROUP BY 1, 2, 3, 4, 5")

DELAY_BY_DISTANCE_BAND_SQL = (
    "SELECT CAST(trunc(TRY_CAST(Distance AS DOUBLE) / 250) * 250 AS INTEGER) AS band_start, "
    f"count(*) AS flights, {_N_LATE} AS late, {_N_LATE} / count(*) AS ratio FROM flights GROUP BY 1")
DELAY_BY_SCHEDULED_HOUR_SQL = (
    f"SELECT CAST({_int('CRSDepTime')} // 100 AS INTEGER) AS hour, count(*) AS flights, "
    "count(*) FILTER (WHERE Cancelled = '1') AS cancelled, "
    f"{_N_LATE} AS late, {_N_LATE} / count(*) AS ratio FROM flights GROUP BY 1")
FLIGHTS_PER_CARRIER_YEAR_SQL = (
    f"SELECT Year, trim(UniqueCarrier) AS carrier, count(*) AS flights, {_N_LATE} AS late, "
    "count(*) FILTER (WHERE Cancelled = '1') AS cancelled, "
    "count(*) FILTER (WHERE Diverted = '1') AS diverted FROM flights GROUP BY 1, 2")
CANCELLATION_RATE_BY_CARRIER_SQL = (
    "SELECT trim(UniqueCarrier) AS carrier, count(*) AS flights, "
    "count(*) FILTER (WHERE Cancelled = '1') AS cancelled, "
    "count(*) FILTER (WHERE Diverted = '1') AS diverted, "
    "count(*) FILTER (WHERE Cancelled = '1') / count(*) AS cancel_rate, "
    "count(*) FILTER (WHERE Diverted = '1') / count(*) AS divert_rate FROM flights GROUP BY 1")
CANCELLATION_REASONS_BY_YEAR_SQL = (
    "WITH c AS (SELECT Year, CancellationCode, count(*) AS cancelled FROM flights "
    "WHERE Cancelled = '1' GROUP BY 1, 2) "
    "SELECT Year, CancellationCode, cancelled, "
    "cancelled / sum(cancelled) OVER (PARTITION BY Year) AS share FROM c")
DIVERSION_RATE_BY_ROUTE_SQL = (
    "SELECT trim(Origin) || '-' || trim(Dest) AS route, count(*) AS flights, "
    "count(*) FILTER (WHERE Diverted = '1') AS diverted, "
    "count(*) FILTER (WHERE Diverted = '1') / count(*) AS divert_rate FROM flights GROUP BY 1")
_CAUSES = [("carrier_minutes", "CarrierDelay"), ("weather_minutes", "WeatherDelay"),
           ("nas_minutes", "NASDelay"), ("security_minutes", "SecurityDelay"),
           ("late_aircraft_minutes", "LateAircraftDelay")]
DELAY_CAUSE_MINUTES_BY_CARRIER_SQL = (
    "SELECT trim(UniqueCarrier) AS carrier, count(*) FILTER (WHERE "
    + " OR ".join(f"{_int(c)} IS NOT NULL" for _, c in _CAUSES) + ") AS flights_with_causes, "
    + ", ".join(f"CAST(coalesce(sum({_int(c)}), 0) AS BIGINT) AS {n}" for n, c in _CAUSES)
    + ", CAST(" + " + ".join(f"coalesce(sum({_int(c)}), 0)" for _, c in _CAUSES)
    + " AS BIGINT) AS total_minutes FROM flights GROUP BY 1")
ARRIVAL_DELAY_STATS_BY_CARRIER_SQL = (
    "SELECT trim(UniqueCarrier) AS carrier, count(TRY_CAST(ArrDelay AS DOUBLE)) AS reported, "
    "avg(TRY_CAST(ArrDelay AS DOUBLE)) AS mean_delay, min(TRY_CAST(ArrDelay AS DOUBLE)) AS min_delay, "
    "max(TRY_CAST(ArrDelay AS DOUBLE)) AS max_delay, "
    "CASE WHEN count(TRY_CAST(ArrDelay AS DOUBLE)) > 0 THEN "
    "count(*) FILTER (WHERE TRY_CAST(ArrDelay AS DOUBLE) < 0) / count(TRY_CAST(ArrDelay AS DOUBLE)) "
    "END AS early_share FROM flights GROUP BY 1")
TAXI_TIMES_BY_AIRPORT_SQL = (
    "WITH s AS (SELECT trim(Origin) AS airport, TRY_CAST(TaxiOut AS DOUBLE) AS o, NULL::DOUBLE AS i "
    "FROM flights UNION ALL SELECT trim(Dest), NULL, TRY_CAST(TaxiIn AS DOUBLE) FROM flights) "
    "SELECT airport, count(o) AS taxi_out_flights, avg(o) AS avg_taxi_out, count(i) AS taxi_in_flights, "
    "avg(i) AS avg_taxi_in FROM s WHERE airport IS NOT NULL GROUP BY 1")
SCHEDULE_PADDING_BY_ROUTE_SQL = (
    "WITH p AS (SELECT trim(Origin) || '-' || trim(Dest) AS route, "
    "TRY_CAST(CRSElapsedTime AS DOUBLE) - TRY_CAST(ActualElapsedTime AS DOUBLE) AS pad FROM flights) "
    "SELECT route, count(*) AS flights, avg(pad) AS avg_padding, "
    "count(*) FILTER (WHERE pad > 0) / count(*) AS early_share FROM p WHERE pad IS NOT NULL GROUP BY 1")
BUSIEST_AIRPORTS_SQL = (
    "WITH s AS (SELECT trim(Origin) AS airport, 1 AS dep, 0 AS arr FROM flights "
    "UNION ALL SELECT trim(Dest), 0, 1 FROM flights), "
    "m AS (SELECT airport, CAST(sum(dep) AS BIGINT) AS departures, CAST(sum(arr) AS BIGINT) AS arrivals, "
    "CAST(sum(dep) + sum(arr) AS BIGINT) AS movements FROM s WHERE airport IS NOT NULL GROUP BY 1) "
    "SELECT CAST(row_number() OVER (ORDER BY movements DESC, airport) AS INTEGER) AS rank, "
    "airport, departures, arrivals, movements FROM m ORDER BY rank LIMIT 25")
CARRIER_SHARE_BY_AIRPORT_SQL = (
    "WITH d AS (SELECT trim(Origin) AS airport, trim(UniqueCarrier) AS carrier, count(*) AS departures "
    "FROM flights WHERE trim(Origin) IS NOT NULL AND trim(UniqueCarrier) IS NOT NULL GROUP BY 1, 2) "
    "SELECT airport, carrier, departures, departures / sum(departures) OVER (PARTITION BY airport) AS share, "
    "CAST(rank() OVER (PARTITION BY airport ORDER BY departures DESC) AS INTEGER) AS rank FROM d")
CARRIER_RANK_BY_YEAR_SQL = (
    f"WITH c AS (SELECT Year, trim(UniqueCarrier) AS carrier, count(*) AS flights, {_N_LATE} AS late, "
    f"{_N_LATE} / count(*) AS ratio FROM flights WHERE UniqueCarrier IS NOT NULL GROUP BY 1, 2 "
    "HAVING count(*) >= 50) SELECT Year, carrier, flights, late, ratio, "
    "CAST(rank() OVER (PARTITION BY Year ORDER BY ratio) AS INTEGER) AS rank FROM c")
ROUTE_SERVICE_SPAN_SQL = (
    f"SELECT trim(Origin) || '-' || trim(Dest) AS route, min({_int('Year')}) AS first_year, "
    f"max({_int('Year')}) AS last_year, count(DISTINCT {_int('Year')}) AS years, count(*) AS flights "
    f"FROM flights WHERE {_int('Year')} IS NOT NULL AND Cancelled <> '1' "
    "AND Origin IS NOT NULL AND Dest IS NOT NULL GROUP BY 1")
CARRIER_RUNNING_FLIGHTS_SQL = (
    f"WITH m AS (SELECT trim(UniqueCarrier) AS carrier, {_int('Year')} AS year, {_int('Month')} AS month, "
    "count(*) AS flights FROM flights WHERE UniqueCarrier IS NOT NULL "
    f"AND {_int('Year')} IS NOT NULL AND {_int('Month')} BETWEEN 1 AND 12 GROUP BY 1, 2, 3) "
    "SELECT carrier, year, month, year * 12 + month - 1 AS month_index, flights, "
    "CAST(sum(flights) OVER (PARTITION BY carrier ORDER BY year * 12 + month "
    "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_flights FROM m")
DAILY_DELAY_SERIES_SQL = (
    f"WITH d AS (SELECT try_strptime(printf('%04d-%02d-%02d', {_int('Year')}, {_int('Month')}, "
    f"{_int('DayofMonth')}), '%Y-%m-%d')::DATE AS flight_date, ArrDelay FROM flights "
    f"WHERE {_int('Year')} BETWEEN 1 AND 9999 AND {_int('Month')} BETWEEN 1 AND 12 "
    f"AND {_int('DayofMonth')} BETWEEN 1 AND 31), "
    f"c AS (SELECT flight_date, count(*) AS flights, {_N_LATE} AS late FROM d "
    "WHERE flight_date IS NOT NULL GROUP BY 1) "
    "SELECT a.flight_date, a.flights, a.late, a.late / a.flights AS ratio, "
    "(SELECT sum(b.late) / sum(b.flights) FROM c b WHERE b.flight_date BETWEEN a.flight_date - 6 "
    "AND a.flight_date) AS ratio_7d FROM c a")
ROUTE_NETWORK_DEGREE_SQL = (
    "WITH e AS (SELECT trim(Origin) AS s, trim(Dest) AS d, count(*) AS n FROM flights "
    "WHERE Cancelled <> '1' AND Origin IS NOT NULL AND Dest IS NOT NULL AND trim(Origin) <> trim(Dest) "
    "GROUP BY 1, 2), a AS (SELECT s AS airport FROM e UNION SELECT d FROM e) "
    "SELECT airport, (SELECT count(*) FROM e WHERE s = airport) AS out_degree, "
    "(SELECT count(*) FROM e WHERE d = airport) AS in_degree, "
    "(SELECT CAST(coalesce(sum(n), 0) AS BIGINT) FROM e WHERE s = airport) AS departures, "
    "(SELECT CAST(coalesce(sum(n), 0) AS BIGINT) FROM e WHERE d = airport) AS arrivals FROM a")

ENRICHMENT_MISSES_SQL = (
    "WITH k AS (SELECT 'plane' AS role, trim(TailNum) AS key_value FROM flights "
    "UNION ALL SELECT 'carrier', trim(UniqueCarrier) FROM flights "
    "UNION ALL SELECT 'origin', trim(Origin) FROM flights "
    "UNION ALL SELECT 'dest', trim(Dest) FROM flights), "
    "l AS (SELECT 'plane' AS role, trim(tailnum) AS key_value FROM planes "
    "UNION SELECT 'carrier', trim(Code) FROM carriers "
    "UNION SELECT 'origin', trim(iata) FROM airports UNION SELECT 'dest', trim(iata) FROM airports) "
    "SELECT role, key_value, count(*) AS flight_rows FROM k "
    "WHERE NOT EXISTS (SELECT 1 FROM l WHERE l.role = k.role AND l.key_value = k.key_value) "
    "GROUP BY 1, 2")
ENRICHMENT_LOSS_SUMMARY_SQL = (
    "SELECT 'flights' AS stage, 1 AS step, (SELECT count(*) FROM flights) AS rows_after "
    "UNION ALL SELECT 'planes', 2, (SELECT count(*) FROM flights f JOIN planes p "
    "ON trim(f.TailNum) = trim(p.tailnum)) "
    "UNION ALL SELECT 'carriers', 3, (SELECT count(*) FROM flights f JOIN planes p "
    "ON trim(f.TailNum) = trim(p.tailnum) JOIN carriers c ON trim(f.UniqueCarrier) = trim(c.Code)) "
    "UNION ALL SELECT 'origin', 4, (SELECT count(*) FROM flights f JOIN planes p "
    "ON trim(f.TailNum) = trim(p.tailnum) JOIN carriers c ON trim(f.UniqueCarrier) = trim(c.Code) "
    "JOIN airports o ON trim(f.Origin) = trim(o.iata)) "
    f"UNION ALL SELECT 'dest', 5, (SELECT count(*) FROM ({ENRICHED_FLIGHTS_SQL}))")
DUPLICATE_FLIGHT_RECORDS_SQL = (
    "SELECT *, count(*) AS copies FROM flights GROUP BY ALL HAVING count(*) >= 2")
def _dup_keys_sql(table: str, key: str) -> str:
    return (f"SELECT '{table}' AS lookup, trim({key}) AS key_value, count(*) AS key_rows, "
            f"count(DISTINCT md5(to_json(t))) AS distinct_rows FROM {table} t "
            f"GROUP BY trim({key}) HAVING count(*) >= 2")


LOOKUP_DUPLICATE_KEYS_SQL = " UNION ALL ".join(
    _dup_keys_sql(t, k) for t, k in [("planes", "tailnum"), ("carriers", "Code"), ("airports", "iata")])

DELAY_BY_ROUTE_YEAR_SQL = _enriched_counts(
    "trim(Origin) || '-' || trim(Dest), Year", "trim(Origin) || '-' || trim(Dest) AS route, Year")
HUB_HOUR_CONGESTION_SQL = (
    "WITH p AS (SELECT trim(Origin) AS airport, "
    f"CAST({_int('CRSDepTime')} // 100 AS INTEGER) AS hour, count(*) AS flights, {_N_LATE} AS late "
    "FROM flights WHERE Origin IS NOT NULL GROUP BY 1, 2), "
    "t AS (SELECT airport, CAST(row_number() OVER (ORDER BY sum(flights) DESC, airport) AS INTEGER) AS airport_rank "
    "FROM p GROUP BY airport ORDER BY airport_rank LIMIT 10) "
    "SELECT airport_rank, p.airport, hour, flights, late, late / flights AS ratio FROM p JOIN t USING (airport)")
