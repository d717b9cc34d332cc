"""Column expressions shared by the reports, the export and the checks.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

LATE_THRESHOLD_MINUTES = 15

# English month names for the texts "1" to "12".
MONTH_NAMES = {
    "1": "January", "2": "February", "3": "March", "4": "April",
    "5": "May", "6": "June", "7": "July", "8": "August",
    "9": "September", "10": "October", "11": "November", "12": "December",
}

# English day names for the texts "1" (Monday) to "7" (Sunday).
WEEKDAY_NAMES = {
    "1": "Monday", "2": "Tuesday", "3": "Wednesday", "4": "Thursday",
    "5": "Friday", "6": "Saturday", "7": "Sunday",
}

# Legacy day labels, in which day 2 is called Thursday and day 4 Tuesday.
# Kept so that dashboards built on the published documents still match.
LEGACY_WEEKDAY_NAMES = {
    "1": "Monday", "2": "Thursday", "3": "Wednesday", "4": "Tuesday",
    "5": "Friday", "6": "Saturday", "7": "Sunday",
}

_UNPADDED_INT = r"^(0|[1-9][0-9]*)\z"
_SIGNED_INT = r"^[+-]?[0-9]+\z"
# Plain or scientific notation, with spaces around it at most.
DECIMAL_TEXT = r"^ *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *\z"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: str | Column) -> Column:
    """Remove U+0020 spaces at both ends; tabs and case are kept."""
    return F.trim(col(c))


def as_number(c: str | Column) -> Column:
    """Text read as a finite decimal number; anything else, such as NaN, Infinity or 15f, becomes null."""
    number = F.when(col(c).cast("string").rlike(DECIMAL_TEXT), col(c).try_cast("double"))
    return F.when(F.abs(number) < float("inf"), number)


def as_int(c: str | Column) -> Column:
    """Text read as a whole number ('03' is 3); anything else becomes null."""
    c = col(c)
    return F.when(c.rlike(_SIGNED_INT), c.try_cast("int"))


def as_unpadded_int(c: str | Column) -> Column:
    """Text that is an integer written without sign or leading zeros."""
    c = col(c)
    return F.when(c.rlike(_UNPADDED_INT), c.try_cast("int"))


def is_late(arr_delay: str | Column = "ArrDelay",
            threshold: float = LATE_THRESHOLD_MINUTES) -> Column:
    """True when the arrival delay reads as a number of at least `threshold`.

    Text that is not a number (NA, empty, null) is never late, so such a
    flight still counts in totals but not among late arrivals.
    """
    return F.coalesce(as_number(arr_delay) >= F.lit(threshold), F.lit(False))


def departure_hour(dep_time: str | Column = "DepTime") -> Column:
    """Two-character hour bucket of an unpadded hhmm text.

    The text is left-padded with '0' to four characters and its first two
    characters kept: '5' gives '00', '930' gives '09', '2400' gives '24' and
    'NA' gives '00'. An empty text stays empty; null stays null.
    """
    t = col(dep_time)
    return F.when(F.length(t) == 0, t).otherwise(F.substring(F.lpad(t, 4, "0"), 1, 2))


def route_key(origin: str | Column = "Origin", dest: str | Column = "Dest") -> Column:
    """Directed route such as 'JFK-LAX' from space-trimmed codes; null if either is null."""
    return F.concat(trim_spaces(origin), F.lit("-"), trim_spaces(dest))


def route_label(origin: str | Column = "Origin", dest: str | Column = "Dest") -> Column:
    """Route label for maps: the untrimmed codes around an airplane sign (U+2708)."""
    return F.concat(col(origin), F.lit("✈"), col(dest))


def _relabel(c: Column, names: dict[str, str]) -> Column:
    mapping = F.create_map(*[F.lit(x) for x in chain.from_iterable(names.items())])
    return F.coalesce(F.try_element_at(mapping, c), c)


def month_name(month: str | Column = "Month") -> Column:
    """'1'..'12' become January..December; any other text, even '03', passes through."""
    return _relabel(col(month), MONTH_NAMES)


def weekday_name(day: str | Column = "DayOfWeek", legacy_labels: bool = False) -> Column:
    """'1'..'7' become Monday..Sunday; other text passes through.

    With `legacy_labels`, days 2 and 4 carry the swapped legacy labels.
    """
    return _relabel(col(day), LEGACY_WEEKDAY_NAMES if legacy_labels else WEEKDAY_NAMES)


def flight_date(year: str | Column = "Year", month: str | Column = "Month",
                day: str | Column = "DayofMonth") -> Column:
    """Calendar date from integer texts ('03' reads as 3); null unless a real date."""
    return date_of(as_int(year), as_int(month), as_int(day))


def date_of(year: Column, month: Column, day: Column) -> Column:
    """Date of integer year, month and day columns; null unless a real date."""
    ts = F.try_make_timestamp_ntz(year, month, day, F.lit(0), F.lit(0), F.lit(0))
    return ts.cast("date")


def clock_minutes(hhmm: str | Column) -> Column:
    """Minutes after midnight of an hhmm text from 0 to 2400 whose last two digits are below 60."""
    v = as_int(hhmm)
    ok = v.between(0, 2400) & ((v % 100) < 60)
    return F.when(ok, (v / 100).cast("int") * 60 + v % 100)
