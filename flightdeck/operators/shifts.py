"""Dates at which a carrier's punctuality changed and stayed changed."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightdeck.functions.columns import LATE_THRESHOLD_MINUTES, flight_date, is_late, trim_spaces

PERIOD_COST = 20.0


def _misfit(flights: np.ndarray, late: np.ndarray) -> np.ndarray:
    """Minus the log likelihood of the late arrivals under their own share."""
    on_time = flights - late
    return -(late * np.log(np.maximum(late, 1) / flights) + on_time * np.log(np.maximum(on_time, 1) / flights))


def period_starts(flights: np.ndarray, late: np.ndarray, period_cost: float = PERIOD_COST) -> list[int]:
    """First positions of the periods into which a series of daily counts divides at the least total cost.

    Each period costs its misfit and `period_cost`. Of equal divisions the one
    with fewest periods counts, then the one whose periods start earliest. The
    search goes from the last day to the first. An end of the current period is
    dropped for good once a shift at the present day would serve it better, so
    the work stays near the number of days times the length of a period.
    """
    days = len(flights)
    f, l = (np.concatenate([[0], np.cumsum(x)]).astype("float64") for x in (flights, late))
    cost, periods, following = np.zeros(days + 1), np.zeros(days + 1, "int64"), np.zeros(days + 1, "int64")
    ends = np.array([days])
    for day in range(days - 1, -1, -1):
        without = _misfit(f[ends] - f[day], l[ends] - l[day]) + cost[ends]
        least = without.min()
        # Sums of equal costs may differ in their last digits.
        slack = 1e-12 * (1 + abs(least))
        equal = ends[without <= least + slack]
        fewest = equal[periods[equal] == periods[equal].min()]
        following[day] = fewest.min()
        cost[day], periods[day] = least + period_cost, periods[following[day]] + 1
        ends = np.append(ends[without <= cost[day] + slack], day)
    starts, day = [], 0
    while day < days:
        starts.append(day)
        day = int(following[day])
    return starts


def delay_shifts(flights: DataFrame, threshold: float = LATE_THRESHOLD_MINUTES,
                 period_cost: float = PERIOD_COST) -> DataFrame:
    """Each carrier's days with flights, divided into periods of steady punctuality.

    Flights are counted per carrier and day first, so one task gets at most a
    row for every calendar day of a carrier, however many flights there are. A
    higher `period_cost` gives fewer shifts. Flights without a carrier or a
    real date are left out.
    """
    daily = flights.select(trim_spaces("UniqueCarrier").alias("carrier"), flight_date().alias("day"),
                           is_late("ArrDelay", threshold).alias("_late")) \
        .where("carrier <> '' AND day IS NOT NULL") \
        .groupBy("carrier", "day").agg(F.count(F.lit(1)).alias("flights"), F.count_if("_late").alias("late"))

    def divide(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("day", ignore_index=True)
        starts = period_starts(days["flights"].to_numpy(), days["late"].to_numpy(), period_cost)
        out = pd.DataFrame({
            "carrier": days["carrier"].iloc[0],
            "from_date": days["day"].iloc[starts].to_numpy(),
            "to_date": days["day"].iloc[[s - 1 for s in starts[1:]] + [len(days) - 1]].to_numpy(),
            "flights": np.add.reduceat(days["flights"].to_numpy(), starts),
            "late": np.add.reduceat(days["late"].to_numpy(), starts)})
        out["ratio"] = out["late"] / out["flights"]
        # A nullable type, since the first period has no change at all rather than an undefined one.
        out["change"] = out["ratio"].diff().astype("Float64")
        return out

    return daily.groupBy("carrier").applyInPandas(
        divide, "carrier string, from_date date, to_date date, flights bigint, late bigint, ratio double, change double")
