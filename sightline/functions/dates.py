"""Date and period expressions. All periods are UTC calendar periods."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sightline import config


def parse_offset_timestamp(col: Column) -> Column:
    """ISO 8601 local time with offset, such as ``2021-07-28T23:54:00+01:00``, as an instant.

    Blank or unparseable text gives null instead of failing the job.
    """
    text = F.trim(col)
    return F.coalesce(
        F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ssXXX")),
        F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSXXX")),
        F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mmXXX")),
    )


def month_start(col: Column) -> Column:
    """First day of the UTC month of a timestamp or date."""
    return F.trunc(F.to_date(col), "month")


def quarter_start(col: Column) -> Column:
    return F.trunc(F.to_date(col), "quarter")


def week_start(col: Column, first_day: str = "monday") -> Column:
    """First day of the week holding ``col``; weeks start on Monday or Sunday."""
    d = F.to_date(col)
    if first_day == "monday":
        return F.date_trunc("week", d).cast("date")
    if first_day == "sunday":
        return F.date_sub(d, F.dayofweek(d) - 1)
    raise ValueError(f"unknown week start {first_day!r}")


def month_name(col: Column) -> Column:
    """Full English month name of a date."""
    names = F.array(*[F.lit(m) for m in config.MONTH_NAMES])
    return F.element_at(names, F.month(col))


def span_label(start: Column, end: Column) -> Column:
    """'April 2021 to March 2022', leaving the first year out when both are equal."""
    first = F.when(
        F.year(start) == F.year(end), month_name(start)
    ).otherwise(F.concat_ws(" ", month_name(start), F.year(start).cast("string")))
    return F.concat(first, F.lit(" to "), month_name(end), F.lit(" "), F.year(end).cast("string"))


def months_between_starts(later: Column, earlier: Column) -> Column:
    """Whole months from one month start to another."""
    return (F.year(later) - F.year(earlier)) * 12 + F.month(later) - F.month(earlier)
