"""Operational statistics over raw and enriched flight records.

Every statistic is a grouped aggregate over one scan. Window functions only
run over the small aggregated result (per carrier-month, per airport-carrier,
per day), never over raw flights, so a hot carrier or hub airport with a
third of all rows never lands in one task: partial aggregation collapses it
before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightdeck.functions.columns import (
    as_int, as_number, flight_date, is_late, route_key, trim_spaces,
)
from flightdeck.operators.reports import delay_counts

CAUSE_COLUMNS = {
    "carrier_minutes": "CarrierDelay",
    "weather_minutes": "WeatherDelay",
    "nas_minutes": "NASDelay",
    "security_minutes": "SecurityDelay",
    "late_aircraft_minutes": "LateAircraftDelay",
}

# Tail numbers that stand for an unknown aircraft in the on-time data.
UNKNOWN_TAILS = ["NA", "0", "UNKNOW"]


def _ratio(num: str, den: str) -> Column:
    return F.col(num) / F.col(den)


def _carrier() -> Column:
    return trim_spaces("UniqueCarrier").alias("carrier")


def _is_flag(c: str) -> Column:
    return F.col(c) == "1"


# ---------------------------------------------------------------------------
# Over enriched flights


def delay_by_keys(enriched: DataFrame, keys: list[Column]) -> DataFrame:
    """late_flights, total_flights and ratio per key tuple, all groups kept."""
    return delay_counts(enriched, keys)


def delay_by_airport(enriched: DataFrame, role: str) -> DataFrame:
    """Late share per airport in one role, with its name and state."""
    code, suffix, name = ("Origin", "o", "origin") if role == "origin" else ("Dest", "d", "dest")
    return delay_counts(enriched, [trim_spaces(code).alias(name),
                                   F.col("airport" + suffix).alias("airport"),
                                   F.col("state" + suffix).alias("state")])


def aircraft_age(flight_year: Column, plane_year: Column) -> Column:
    """Years between the build year and the flight; null for unusable build years."""
    fy, py = as_int(flight_year), as_int(plane_year)
    return F.when((py >= 1900) & (py <= fy), fy - py)


def delay_cube(enriched: DataFrame) -> DataFrame:
    """Late counts per carrier and month with subtotals per carrier, per month and overall."""
    out = enriched.cube("Description", "Month").agg(
        F.count_if(is_late()).alias("late_flights"),
        F.count(F.lit(1)).alias("total_flights"),
        F.grouping("Description").alias("_gc"),
        F.grouping("Month").alias("_gm"),
    )
    return out.select(
        "Description", "Month",
        (F.col("_gc") == 1).alias("all_carriers"),
        (F.col("_gm") == 1).alias("all_months"),
        "late_flights", "total_flights", _ratio("late_flights", "total_flights").alias("ratio"),
    )


def top_late_routes(enriched: DataFrame, min_flights: int = 100, top: int = 20) -> DataFrame:
    """The `top` routes by late share among routes with at least `min_flights` flights.

    Ordering and limiting keep only `top` rows per partition before merging,
    so the ranking never gathers all routes in one task.
    """
    per_route = delay_counts(enriched, [route_key().alias("route")])
    ordered = (per_route.where(F.col("total_flights") >= min_flights)
               .orderBy(F.col("ratio").desc(), F.col("total_flights").desc(), F.col("route").asc())
               .limit(top))
    w = Window.orderBy(F.col("ratio").desc(), F.col("total_flights").desc(), F.col("route").asc())
    return ordered.select(F.row_number().over(w).alias("rank"), "route", "late_flights",
                          "total_flights", "ratio")


def year_over_year_change(enriched: DataFrame) -> DataFrame:
    """Per carrier name and year: late share and its change from the previous reported year."""
    base = enriched.where(F.col("Description").isNotNull() & as_int("Year").isNotNull())
    per_year = delay_counts(base, ["Description", as_int("Year").alias("year")])
    w = Window.partitionBy("Description").orderBy("year")
    return per_year.select(
        "Description", "year", "total_flights", "ratio",
        F.lag("year").over(w).alias("prev_year"),
        F.lag("ratio").over(w).alias("prev_ratio"),
    ).withColumn("change", F.col("ratio") - F.col("prev_ratio"))


def route_map_lines(enriched: DataFrame) -> DataFrame:
    """One line per route and coordinate pair, with flight count and late share."""
    keys = [route_key().alias("route"),
            as_number("lato").alias("origin_lat"), as_number("longo").alias("origin_long"),
            as_number("latd").alias("dest_lat"), as_number("longd").alias("dest_long")]
    out = delay_counts(enriched, keys)
    return out.select("route", "origin_lat", "origin_long", "dest_lat", "dest_long",
                      "total_flights", "late_flights", "ratio")


# ---------------------------------------------------------------------------
# Over raw flight records


def delay_by_distance_band(flights: DataFrame, band: int = 250) -> DataFrame:
    d = as_number("Distance")
    start = F.try_multiply((d / band).try_cast("int"), F.lit(band))
    out = flights.groupBy(start.alias("band_start")).agg(
        F.count(F.lit(1)).alias("flights"), F.count_if(is_late()).alias("late"))
    return out.withColumn("ratio", _ratio("late", "flights"))


def delay_by_scheduled_hour(flights: DataFrame) -> DataFrame:
    hour = (as_int("CRSDepTime") / 100).cast("int")
    out = flights.groupBy(hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("flights"),
        F.count_if(_is_flag("Cancelled")).alias("cancelled"),
        F.count_if(is_late()).alias("late"))
    return out.withColumn("ratio", _ratio("late", "flights"))


def flights_per_carrier_year(flights: DataFrame) -> DataFrame:
    return flights.groupBy("Year", _carrier()).agg(
        F.count(F.lit(1)).alias("flights"),
        F.count_if(is_late()).alias("late"),
        F.count_if(_is_flag("Cancelled")).alias("cancelled"),
        F.count_if(_is_flag("Diverted")).alias("diverted"))


def cancellation_rate_by_carrier(flights: DataFrame) -> DataFrame:
    out = flights.groupBy(_carrier()).agg(
        F.count(F.lit(1)).alias("flights"),
        F.count_if(_is_flag("Cancelled")).alias("cancelled"),
        F.count_if(_is_flag("Diverted")).alias("diverted"))
    return out.select("carrier", "flights", "cancelled", "diverted",
                      _ratio("cancelled", "flights").alias("cancel_rate"),
                      _ratio("diverted", "flights").alias("divert_rate"))


def cancellation_reasons_by_year(flights: DataFrame) -> DataFrame:
    per_code = flights.where(_is_flag("Cancelled")).groupBy("Year", "CancellationCode") \
        .agg(F.count(F.lit(1)).alias("cancelled"))
    w = Window.partitionBy("Year")
    return per_code.withColumn("share", F.col("cancelled") / F.sum("cancelled").over(w))


def diversion_rate_by_route(flights: DataFrame) -> DataFrame:
    out = flights.groupBy(route_key().alias("route")).agg(
        F.count(F.lit(1)).alias("flights"), F.count_if(_is_flag("Diverted")).alias("diverted"))
    return out.withColumn("divert_rate", _ratio("diverted", "flights"))


def delay_cause_minutes_by_carrier(flights: DataFrame) -> DataFrame:
    any_cause = F.lit(False)
    sums = []
    for name, c in CAUSE_COLUMNS.items():
        v = as_int(c)
        any_cause = any_cause | v.isNotNull()
        sums.append(F.coalesce(F.sum(v.cast("long")), F.lit(0).cast("long")).alias(name))
    out = flights.groupBy(_carrier()).agg(F.count_if(any_cause).alias("flights_with_causes"), *sums)
    total = sum((F.col(n) for n in CAUSE_COLUMNS), F.lit(0).cast("long"))
    return out.withColumn("total_minutes", total)


def arrival_delay_stats_by_carrier(flights: DataFrame) -> DataFrame:
    d = as_number("ArrDelay")
    out = flights.groupBy(_carrier()).agg(
        F.count(d).alias("reported"),
        F.avg(d).alias("mean_delay"),
        F.min(d).alias("min_delay"),
        F.max(d).alias("max_delay"),
        F.count_if(d < 0).alias("_early"))
    return out.select("carrier", "reported", "mean_delay", "min_delay", "max_delay",
                      F.when(F.col("reported") > 0, _ratio("_early", "reported")).alias("early_share"))


def taxi_times_by_airport(flights: DataFrame) -> DataFrame:
    """Average taxi-out per departure airport and taxi-in per arrival airport, one scan."""
    sides = F.array(
        F.struct(trim_spaces("Origin").alias("airport"), as_number("TaxiOut").alias("out_min"),
                 F.lit(None).cast("double").alias("in_min")),
        F.struct(trim_spaces("Dest").alias("airport"), F.lit(None).cast("double").alias("out_min"),
                 as_number("TaxiIn").alias("in_min")),
    )
    expanded = flights.select(F.inline(sides)).where(F.col("airport").isNotNull())
    return expanded.groupBy("airport").agg(
        F.count("out_min").alias("taxi_out_flights"), F.avg("out_min").alias("avg_taxi_out"),
        F.count("in_min").alias("taxi_in_flights"), F.avg("in_min").alias("avg_taxi_in"))


def schedule_padding_by_route(flights: DataFrame) -> DataFrame:
    pad = as_number("CRSElapsedTime") - as_number("ActualElapsedTime")
    rows = flights.select(route_key().alias("route"), pad.alias("pad")).where(F.col("pad").isNotNull())
    return rows.groupBy("route").agg(
        F.count(F.lit(1)).alias("flights"), F.avg("pad").alias("avg_padding"),
        (F.count_if(F.col("pad") > 0) / F.count(F.lit(1))).alias("early_share"))


def airport_movements(flights: DataFrame) -> DataFrame:
    """Departures, arrivals and movements per trimmed airport code, one scan."""
    sides = F.array(
        F.struct(trim_spaces("Origin").alias("airport"), F.lit(1).alias("dep"), F.lit(0).alias("arr")),
        F.struct(trim_spaces("Dest").alias("airport"), F.lit(0).alias("dep"), F.lit(1).alias("arr")),
    )
    expanded = flights.select(F.inline(sides)).where(F.col("airport").isNotNull())
    out = expanded.groupBy("airport").agg(F.sum("dep").cast("long").alias("departures"),
                                          F.sum("arr").cast("long").alias("arrivals"))
    return out.withColumn("movements", F.col("departures") + F.col("arrivals"))


def busiest_airports(flights: DataFrame, top: int = 25) -> DataFrame:
    ordered = airport_movements(flights).orderBy(F.col("movements").desc(), F.col("airport").asc()) \
        .limit(top)
    w = Window.orderBy(F.col("movements").desc(), F.col("airport").asc())
    return ordered.select(F.row_number().over(w).alias("rank"), "airport", "departures",
                          "arrivals", "movements")


def carrier_share_by_airport(flights: DataFrame) -> DataFrame:
    base = flights.select(trim_spaces("Origin").alias("airport"), _carrier()) \
        .where(F.col("airport").isNotNull() & F.col("carrier").isNotNull())
    per = base.groupBy("airport", "carrier").agg(F.count(F.lit(1)).alias("departures"))
    w_all = Window.partitionBy("airport")
    w_rank = Window.partitionBy("airport").orderBy(F.col("departures").desc())
    return per.select("airport", "carrier", "departures",
                      (F.col("departures") / F.sum("departures").over(w_all)).alias("share"),
                      F.rank().over(w_rank).alias("rank"))


def carrier_rank_by_year(flights: DataFrame, min_flights: int = 50) -> DataFrame:
    base = flights.select("Year", _carrier(), "ArrDelay").where(F.col("carrier").isNotNull())
    per = base.groupBy("Year", "carrier").agg(
        F.count(F.lit(1)).alias("flights"), F.count_if(is_late()).alias("late")) \
        .where(F.col("flights") >= min_flights).withColumn("ratio", _ratio("late", "flights"))
    w = Window.partitionBy("Year").orderBy(F.col("ratio").asc())
    return per.withColumn("rank", F.rank().over(w))


def route_service_span(flights: DataFrame) -> DataFrame:
    y = as_int("Year")
    base = flights.where(y.isNotNull() & ~F.coalesce(_is_flag("Cancelled"), F.lit(False))) \
        .select(route_key().alias("route"), y.alias("y")).where(F.col("route").isNotNull())
    return base.groupBy("route").agg(
        F.min("y").alias("first_year"), F.max("y").alias("last_year"),
        F.countDistinct("y").alias("years"), F.count(F.lit(1)).alias("flights"))


def carrier_running_flights(flights: DataFrame) -> DataFrame:
    y, m = as_int("Year"), as_int("Month")
    base = flights.select(_carrier(), y.alias("year"), m.alias("month")) \
        .where(F.col("carrier").isNotNull() & F.col("year").isNotNull() & F.col("month").between(1, 12))
    per = base.groupBy("carrier", "year", "month").agg(F.count(F.lit(1)).alias("flights")) \
        .withColumn("month_index", F.col("year") * 12 + F.col("month") - 1)
    w = Window.partitionBy("carrier").orderBy("month_index") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per.select("carrier", "year", "month", "month_index", "flights",
                      F.sum("flights").over(w).alias("running_flights"))


def daily_delay_series(flights: DataFrame, days: int = 7) -> DataFrame:
    """Daily flights and late arrivals with a trailing `days`-day late share.

    Each day's counts are spread to the `days` dates whose window holds it and
    summed there: a distributed aggregate, with no window over the whole
    calendar in one task.
    """
    daily = flights.select(flight_date().alias("flight_date"), is_late().alias("_late")) \
        .where(F.col("flight_date").isNotNull()) \
        .groupBy("flight_date").agg(F.count(F.lit(1)).alias("flights"),
                                    F.count_if("_late").alias("late"))
    spread = daily.select(F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("k"),
                          "flight_date", "flights", "late") \
        .select(F.date_add("flight_date", F.col("k")).alias("flight_date"),
                F.col("flights").alias("f7"), F.col("late").alias("l7")) \
        .groupBy("flight_date").agg(F.sum("f7").alias("f7"), F.sum("l7").alias("l7"))
    return daily.join(spread, "flight_date", "inner").select(
        "flight_date", "flights", "late", _ratio("late", "flights").alias("ratio"),
        _ratio("l7", "f7").alias("ratio_7d"))


def route_edges(flights: DataFrame, keep_loops: bool = False) -> DataFrame:
    """Directed airport edges of flown legs: origin, dest and legs, codes space-trimmed.

    Cancelled legs and legs with a null code are left out; so are legs from
    an airport to itself unless `keep_loops`.
    """
    e = flights.where(~F.coalesce(_is_flag("Cancelled"), F.lit(False))) \
        .select(trim_spaces("Origin").alias("src"), trim_spaces("Dest").alias("dst")) \
        .where(F.col("src").isNotNull() & F.col("dst").isNotNull())
    if not keep_loops:
        e = e.where(F.col("src") != F.col("dst"))
    return e.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("legs"))


def route_network_degree(flights: DataFrame) -> DataFrame:
    """Distinct destinations and origins, departures and arrivals per airport.

    Each distinct directed edge contributes one out-row to its origin and one
    in-row to its destination; one aggregate counts both sides, no join.
    """
    edges = route_edges(flights)
    sides = F.array(
        F.struct(F.col("src").alias("airport"), F.lit(1).alias("o"), F.lit(0).alias("i"),
                 F.col("legs").alias("dep"), F.lit(0).cast("long").alias("arr")),
        F.struct(F.col("dst").alias("airport"), F.lit(0).alias("o"), F.lit(1).alias("i"),
                 F.lit(0).cast("long").alias("dep"), F.col("legs").alias("arr")),
    )
    return edges.select(F.inline(sides)).groupBy("airport").agg(
        F.sum("o").cast("long").alias("out_degree"), F.sum("i").cast("long").alias("in_degree"),
        F.sum("dep").cast("long").alias("departures"), F.sum("arr").cast("long").alias("arrivals"))


def hub_hour_congestion(flights: DataFrame, hubs: int = 10) -> DataFrame:
    """Late share per scheduled departure hour at the `hubs` busiest departure airports.

    One scan: flights are first counted per (airport, hour); the airports
    are ranked from those counts, and only the small per-hour table is
    joined to the chosen airports.
    """
    hour = (as_int("CRSDepTime") / 100).cast("int")
    per = flights.select(trim_spaces("Origin").alias("airport"), hour.alias("hour"), is_late().alias("_l")) \
        .where(F.col("airport").isNotNull()) \
        .groupBy("airport", "hour").agg(F.count(F.lit(1)).alias("flights"), F.count_if("_l").alias("late"))
    ranked = per.groupBy("airport").agg(F.sum("flights").alias("_deps")) \
        .orderBy(F.col("_deps").desc(), F.col("airport").asc()).limit(hubs)
    w = Window.orderBy(F.col("_deps").desc(), F.col("airport").asc())
    top = ranked.select("airport", F.row_number().over(w).alias("airport_rank"))
    return per.join(F.broadcast(top), "airport").select(
        "airport_rank", "airport", "hour", "flights", "late", _ratio("late", "flights").alias("ratio"))
