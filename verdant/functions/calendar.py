"""Calendar tags derived from an event time (UTC session time zone)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def season(ts: Column) -> Column:
    """December-February winter, March-May spring, June-August summer, else autumn."""
    m = F.month(ts)
    return (
        F.when(m.isin(12, 1, 2), "winter")
        .when(m.isin(3, 4, 5), "spring")
        .when(m.isin(6, 7, 8), "summer")
        .when(m.isNotNull(), "autumn")
    )


def day_period(ts: Column) -> Column:
    """Hours 5-11 morning, 12-17 afternoon, 18-21 evening, else night."""
    h = F.hour(ts)
    return (
        F.when(h.between(5, 11), "morning")
        .when(h.between(12, 17), "afternoon")
        .when(h.between(18, 21), "evening")
        .when(h.isNotNull(), "night")
    )


def daytime(ts: Column) -> Column:
    """True for hours 6 to 18 inclusive."""
    return F.hour(ts).between(6, 18)


def date_text(ts: Column) -> Column:
    return F.date_format(ts, "yyyy-MM-dd")


def time_text(ts: Column) -> Column:
    return F.date_format(ts, "HH:mm:ss")


def utc_day(ts: Column) -> Column:
    """UTC calendar date of a timestamp."""
    return F.to_date(ts)
