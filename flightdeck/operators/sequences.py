"""Aircraft and connection sequences: daily rotations, delay propagation, connections.

All three order legs by scheduled time within a small group (one aircraft
on one day, or one carrier at one airport on one day) with window functions.
None of them forms all pairs of legs in a group: legs sharing a scheduled
time are first collapsed into one row with counts, and connections are
counted from running totals over a merged, time-ordered stream of arrivals
and departures, so the work stays linear in the number of legs even at a
hub that handles a third of all flights.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightdeck.functions.columns import (
    LATE_THRESHOLD_MINUTES, as_int, as_number, clock_minutes, flight_date, is_late, trim_spaces,
)
from flightdeck.operators.enrich import BROADCAST_ROW_LIMIT, sized_broadcast
from flightdeck.schema import FLIGHT_COLUMNS


def registered_legs(flights: DataFrame, planes: DataFrame,
                    broadcast_rows: int | None = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Flights whose trimmed tail number is registered, each flight row once.

    A semi-join: a tail number listed twice in the registry does not repeat
    the flight.
    """
    tails = planes.select(trim_spaces("tailnum").alias("_t")).where(F.col("_t").isNotNull()).distinct()
    tails = sized_broadcast(tails, broadcast_rows)
    f = flights.withColumn("tail", trim_spaces("TailNum"))
    return f.join(tails, f["tail"] == tails["_t"], "left_semi")


def dated_legs(legs: DataFrame) -> DataFrame:
    """Legs with a real flight date and an integer scheduled departure."""
    return legs.withColumn("flight_date", flight_date()) \
        .withColumn("sched", as_int("CRSDepTime")) \
        .where(F.col("flight_date").isNotNull() & F.col("sched").isNotNull())


# The legs of one aircraft and day at the same scheduled time, and those at earlier ones.
_SLOT = ["tail", "flight_date", "sched"]


def _earlier() -> Window:
    return Window.partitionBy("tail", "flight_date").orderBy("sched").rangeBetween(Window.unboundedPreceding, -1)


def daily_rotations(flights: DataFrame, planes: DataFrame) -> DataFrame:
    """Each registered aircraft's legs of a day numbered in scheduled order.

    prev_dest is the destination of the legs at the previous scheduled time
    when they all agree; continuous tells whether this leg starts there.
    """
    legs = dated_legs(registered_legs(flights, planes)).select(
        "tail", "flight_date", "sched", "FlightNum",
        trim_spaces("Origin").alias("origin"), trim_spaces("Dest").alias("dest"))
    slot = Window.partitionBy(*_SLOT)
    agree = (F.min("dest").over(slot) == F.max("dest").over(slot)) \
        & (F.count("dest").over(slot) == F.count(F.lit(1)).over(slot))
    # Dealt out by aircraft and day once, which serves both windows.
    out = legs.repartition("tail", "flight_date").withColumn("_to", F.when(agree, F.col("dest"))) \
        .withColumn("leg_no", (F.count(F.lit(1)).over(_earlier()) + 1).cast("int")) \
        .withColumn("prev_dest", F.max(F.struct("sched", "_to")).over(_earlier())["_to"])
    return out.select("tail", "flight_date", "sched", "leg_no", "FlightNum", "origin", "dest",
                      "prev_dest", (F.col("prev_dest") == F.col("origin")).alias("continuous"))


def delay_propagation(flights: DataFrame, planes: DataFrame, threshold: float = 15) -> DataFrame:
    """Per carrier: how often a leg departs late after its aircraft's previous leg arrived late.

    A leg's predecessors are the legs of the same aircraft and day at the
    greatest earlier scheduled time; each predecessor forms one pair. Pairs
    are counted from per-slot counts, never listed.
    """
    legs = dated_legs(registered_legs(flights, planes)).select(
        "tail", "flight_date", "sched", trim_spaces("UniqueCarrier").alias("carrier"),
        F.coalesce(as_number("ArrDelay") >= threshold, F.lit(False)).alias("arr_late"),
        F.coalesce(as_number("DepDelay") >= threshold, F.lit(False)).alias("dep_late"))
    slot = Window.partitionBy(*_SLOT)
    pairs = legs.repartition("tail", "flight_date") \
        .withColumns({"n": F.count(F.lit(1)).over(slot), "n_late": F.count_if("arr_late").over(slot)}) \
        .withColumn("_prev", F.max(F.struct("sched", "n", "n_late")).over(_earlier())) \
        .where(F.col("_prev").isNotNull() & F.col("carrier").isNotNull()) \
        .select("carrier", "dep_late", F.col("_prev.n").alias("p_n"), F.col("_prev.n_late").alias("p_late"))
    zero = F.lit(0).cast("long")
    out = pairs.groupBy("carrier").agg(
        F.sum("p_n").alias("pairs"),
        F.sum("p_late").alias("after_late"),
        F.sum(F.when(F.col("dep_late"), F.col("p_late")).otherwise(zero)).alias("late_after_late"),
        F.sum(F.when(F.col("dep_late"), F.col("p_n") - F.col("p_late")).otherwise(zero))
        .alias("late_after_ontime"))
    return out.select(
        "carrier", "pairs", "after_late", "late_after_late", "late_after_ontime",
        F.when(F.col("after_late") > 0, F.col("late_after_late") / F.col("after_late"))
        .alias("p_late_after_late"),
        F.when(F.col("pairs") - F.col("after_late") > 0,
               F.col("late_after_ontime") / (F.col("pairs") - F.col("after_late")))
        .alias("p_late_after_ontime"))


def delay_origins(flights: DataFrame, planes: DataFrame, threshold: float = LATE_THRESHOLD_MINUTES) -> DataFrame:
    """Each late leg with the leg of the same aircraft and day at which its delay began.

    A late leg inherits its delay if the aircraft's previous leg that day was
    late and ended where this one starts. Repeated rows count once. Different
    legs of one aircraft at the same scheduled time contradict each other, so
    none of them counts. Legs are dealt out once, by aircraft and day.
    """
    codes = {c: trim_spaces(c) for c in ("UniqueCarrier", "TailNum", "Origin", "Dest")}
    flown = flights.where(F.coalesce(F.col("Cancelled") != "1", F.lit(True)))
    legs = dated_legs(registered_legs(flown, planes)) \
        .select("tail", "flight_date", "sched", *[codes.get(c, F.col(c)).alias(c) for c in FLIGHT_COLUMNS]) \
        .repartition("tail", "flight_date").distinct() \
        .withColumn("_rivals", F.count(F.lit(1)).over(Window.partitionBy(*_SLOT))).where("_rivals = 1") \
        .select("tail", "flight_date", "sched", F.col("Origin").alias("origin"), F.col("Dest").alias("dest"),
                is_late("ArrDelay", threshold).alias("_late"))
    day = Window.partitionBy("tail", "flight_date").orderBy("sched")
    handed_on = F.lag(F.when(F.col("_late"), F.col("dest"))).over(day)
    inherits = F.col("_late") & F.coalesce(handed_on == F.col("origin"), F.lit(False))
    numbered = legs.withColumns({"_inherits": inherits, "_no": F.row_number().over(day)})
    first = F.last(F.when(~F.col("_inherits"), F.struct("sched", "origin", "dest", "_no")), ignorenulls=True).over(day)
    return numbered.withColumn("_first", first).where("_late").select(
        "tail", "flight_date", "sched", "origin", "dest", F.col("_first.sched").alias("first_sched"),
        F.col("_first.origin").alias("first_origin"), F.col("_first.dest").alias("first_dest"),
        (F.col("_no") - F.col("_first._no")).alias("legs_back"))


def aircraft_utilization(flights: DataFrame, planes: DataFrame) -> DataFrame:
    """Legs, flown legs, airborne minutes and service days per registered aircraft and year."""
    legs = registered_legs(flights, planes)
    return legs.groupBy("tail", "Year").agg(
        F.count(F.lit(1)).alias("legs"),
        F.count_if(F.coalesce(F.col("Cancelled") != "1", F.lit(True))).alias("flown_legs"),
        F.coalesce(F.sum(as_int("AirTime").cast("long")), F.lit(0).cast("long")).alias("air_minutes"),
        F.countDistinct("Month", "DayofMonth").alias("days"))


_CLASS = ["carrier", "d", "airport", "other", "a_arr", "a_dep"]


def _count_in_window(events: DataFrame, keys: list[str]) -> DataFrame:
    """Departures per arrival class within [arrival + min, arrival + max], by running totals.

    `events` holds departures (kind 1 at their time, weight = copies) and,
    per arrival class, a lower probe (kind 0 at arrival + min) and an upper
    probe (kind 2 at arrival + max). Ordered by (time, kind), the running
    weight of departures at the upper probe minus that at the lower probe is
    the number of departures inside the closed interval.
    """
    w = Window.partitionBy(*keys).orderBy("t", "kind").rowsBetween(Window.unboundedPreceding, 0)
    counted = events.withColumn("_deps", F.sum(F.when(F.col("kind") == 1, F.col("m")).otherwise(0))
                                .over(w))
    probes = counted.where(F.col("kind") != 1)
    return probes.groupBy(*_CLASS).agg(
        F.first("m").alias("m"),
        (F.max(F.when(F.col("kind") == 2, F.col("_deps")))
         - F.max(F.when(F.col("kind") == 0, F.col("_deps")))).alias("n"))


def connection_counts(flights: DataFrame, min_minutes: int = 45, max_minutes: int = 180
                      ) -> DataFrame:
    """Same-carrier, same-day connections per airport and carrier.

    A connection pairs an arrival A with a departure B of the same carrier and
    date at A's destination, B not flying back to A's origin, leaving
    `min_minutes` to `max_minutes` (inclusive) after A's scheduled arrival.
    Identical legs are first collapsed with their number of copies. Counts
    then come from running totals (see `_count_in_window`): departures in the
    window minus those in the window that return to A's origin.
    """
    legs = flights.where(F.coalesce(F.col("Cancelled") != "1", F.lit(True))).select(
        flight_date().alias("d"), trim_spaces("UniqueCarrier").alias("carrier"),
        trim_spaces("Origin").alias("origin"), trim_spaces("Dest").alias("dest"),
        clock_minutes("CRSDepTime").alias("dep"), clock_minutes("CRSArrTime").alias("arr"))
    legs = legs.where(F.col("d").isNotNull() & F.col("carrier").isNotNull() & F.col("origin").isNotNull()
                      & F.col("dest").isNotNull() & F.col("dep").isNotNull() & F.col("arr").isNotNull())
    classes = legs.groupBy("carrier", "d", "origin", "dest", "dep", "arr").agg(
        F.count(F.lit(1)).alias("m"))
    no_int = F.lit(None).cast("int")
    deps = classes.select("carrier", "d", F.col("origin").alias("airport"), F.col("dest").alias("other"),
                          no_int.alias("a_arr"), no_int.alias("a_dep"),
                          F.col("dep").alias("t"), F.lit(1).alias("kind"), "m")

    def probes(kind: int, offset: int) -> DataFrame:
        return classes.select("carrier", "d", F.col("dest").alias("airport"),
                              F.col("origin").alias("other"), F.col("arr").alias("a_arr"),
                              F.col("dep").alias("a_dep"), (F.col("arr") + offset).alias("t"),
                              F.lit(kind).alias("kind"), "m")

    events = deps.unionByName(probes(0, min_minutes)).unionByName(probes(2, max_minutes))
    all_n = _count_in_window(events, ["carrier", "d", "airport"]).withColumnRenamed("n", "n_all")
    back_n = _count_in_window(events, ["carrier", "d", "airport", "other"]) \
        .select(*_CLASS, F.col("n").alias("n_back"))
    per_class = all_n.join(back_n, _CLASS).select(
        "airport", "carrier", "m", (F.col("n_all") - F.col("n_back")).alias("n"))
    return per_class.where(F.col("n") > 0).groupBy("airport", "carrier").agg(
        F.sum(F.col("m") * F.col("n")).alias("connections"), F.sum("m").alias("inbound_legs"))
