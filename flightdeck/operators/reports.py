"""Late-arrival share per key: the seven delay reports and their variants.

Every report counts enriched flights per key and those arriving 15 or more
minutes late, in one aggregate: `count_if(late)` and `count(*)` side by side,
so a report needs one scan and one shuffle whose size is the number of
distinct keys per partition (partial aggregation runs before the exchange).

`all_reports` computes all seven at once: each row is expanded to its seven
(report, key) pairs, aggregated together, and so the whole set costs one scan
of the flights and one shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightdeck.functions.columns import (
    LATE_THRESHOLD_MINUTES, departure_hour, is_late, month_name, route_key,
    weekday_name,
)


@dataclass(frozen=True)
class ReportSpec:
    """One delay report: its key, its labels and its published field names."""

    name: str
    key: Callable[[], Column]
    key_field: str
    late_field: str
    total_field: str
    ratio_field: str
    label: Callable[[Column, bool], Column] | None = None

    @property
    def index_name(self) -> str:
        return "delay-" + self.name.lower()

    @property
    def fields(self) -> list[str]:
        return [self.key_field, self.late_field, self.total_field, self.ratio_field]


def _month_label(c: Column, legacy: bool) -> Column:
    return month_name(c)


def _weekday_label(c: Column, legacy: bool) -> Column:
    return weekday_name(c, legacy_labels=legacy)


# The seven reports, in publishing order, with the field names their
# documents carry.
REPORTS: list[ReportSpec] = [
    ReportSpec("year", lambda: F.col("Year"),
               "FlightsYear", "DelayTotYear", "FlightTotYear", "YearRatio"),
    ReportSpec("month", lambda: F.col("Month"),
               "FlightsMonth", "DelayTotMonth", "FlightTotMonth", "MonthRatio", _month_label),
    ReportSpec("carrier", lambda: F.col("Description"),
               "FlightsCarrier", "DelayTotCarrier", "FlightTotCarrier", "RatioCarrier"),
    ReportSpec("dayOfWeek", lambda: F.col("DayOfWeek"),
               "FlightsDayOfWeek", "DelayTotDayOfWeek", "FlightTotDayOfWeek", "RatioDayOfWeek",
               _weekday_label),
    ReportSpec("time", lambda: departure_hour("DepTime"),
               "Time", "DelayTotDepTime", "FlightTotDepTime", "RatioDepTime"),
    ReportSpec("OriDes", lambda: route_key("Origin", "Dest"),
               "Flights_OriDes", "DelayTotOriDes", "FlightTotOriDes", "RatioTotOriDes"),
    ReportSpec("Modelo", lambda: F.col("model"),
               "FlightsModel", "DelayTotModel", "FlightTotModel", "RatioModel"),
]

REPORTS_BY_NAME = {r.name: r for r in REPORTS}


def delay_counts(df: DataFrame, keys: list[Column | str],
                 threshold: float = LATE_THRESHOLD_MINUTES,
                 late_col: str = "late_flights", total_col: str = "total_flights",
                 ratio_col: str | None = "ratio") -> DataFrame:
    """Late and total row counts per key, with their unrounded ratio."""
    out = df.groupBy(*keys).agg(
        F.count_if(is_late("ArrDelay", threshold)).alias(late_col),
        F.count(F.lit(1)).alias(total_col),
    )
    if ratio_col:
        out = out.withColumn(ratio_col, F.col(late_col) / F.col(total_col))
    return out


def delay_ratio(df: DataFrame, key: Column, threshold: float = LATE_THRESHOLD_MINUTES,
                keep_all_groups: bool = False) -> DataFrame:
    """(key, late, total, ratio) per key of `df`.

    By default, as published, a null key forms no row and groups without a
    late flight are absent, so no ratio is ever zero. `keep_all_groups`
    keeps both.
    """
    out = delay_counts(df.select(key.alias("key"), "ArrDelay"), ["key"], threshold,
                       "late", "total", "ratio")
    if not keep_all_groups:
        out = out.where(F.col("key").isNotNull() & (F.col("late") > 0))
    return out


def delay_report(enriched: DataFrame, report: str | ReportSpec,
                 threshold: float = LATE_THRESHOLD_MINUTES,
                 legacy_labels: bool = False,
                 keep_all_groups: bool = False) -> DataFrame:
    """One published report with its own field names and key labels."""
    spec = REPORTS_BY_NAME[report] if isinstance(report, str) else report
    out = delay_ratio(enriched, spec.key(), threshold, keep_all_groups)
    key = spec.label(F.col("key"), legacy_labels) if spec.label else F.col("key")
    return out.select(
        key.alias(spec.key_field),
        F.col("late").alias(spec.late_field),
        F.col("total").alias(spec.total_field),
        F.col("ratio").alias(spec.ratio_field),
    )


def report_label(report: Column, key: Column, legacy_labels: bool = False) -> Column:
    """The published label of a raw report key, for long-form report tables."""
    out = F.when(report == "month", month_name(key))
    out = out.when(report == "dayOfWeek", weekday_name(key, legacy_labels=legacy_labels))
    return out.otherwise(key)


def report_counts(enriched: DataFrame, threshold: float = LATE_THRESHOLD_MINUTES,
                  reports: list[ReportSpec] | None = None, per: tuple[str, ...] = ()) -> DataFrame:
    """Late and total flights of every raw report key, also apart for each value of the columns `per`.

    One scan, one expansion to (report, key) pairs and one aggregate.
    """
    pairs = F.array(*[
        F.struct(F.lit(s.name).alias("report"), s.key().cast("string").alias("report_key"))
        for s in reports or REPORTS
    ])
    expanded = enriched.select(*per, is_late("ArrDelay", threshold).alias("_late"), pairs.alias("_p")) \
        .select(*per, "_late", F.inline("_p"))
    return expanded.groupBy(*per, "report", "report_key").agg(
        F.count_if("_late").alias("late_flights"),
        F.count(F.lit(1)).alias("total_flights"),
    )


def all_reports(enriched: DataFrame, threshold: float = LATE_THRESHOLD_MINUTES,
                keep_all_groups: bool = False, labelled: bool = True,
                legacy_labels: bool = False,
                reports: list[ReportSpec] | None = None) -> DataFrame:
    """All reports in long form: report, report_key, late_flights, total_flights, ratio.

    Rows equal those of the single reports; `keep_all_groups` keeps null keys
    and groups without a late flight.
    """
    out = report_counts(enriched, threshold, reports)
    if not keep_all_groups:
        out = out.where(F.col("report_key").isNotNull() & (F.col("late_flights") > 0))
    key = F.col("report_key")
    if labelled:
        key = report_label(F.col("report"), key, legacy_labels)
    return out.select(
        "report", key.alias("report_key"), "late_flights", "total_flights",
        (F.col("late_flights") / F.col("total_flights")).alias("ratio"),
    )
