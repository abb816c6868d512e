"""The reporting window: twelve months ending with the latest month in the data.

The bounds are a scalar result of one small aggregate. They become literal
predicates on ``year_month``, the partition column of the analysis table, so
every windowed analysis reads only the partitions it needs.
"""

from __future__ import annotations

import calendar
import datetime as dt
from dataclasses import dataclass
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline import config as C
from sightline.operators.joins import one_row
from sightline.plans.prepare import analysis_stops


def _add_months(d: dt.date, k: int) -> dt.date:
    m = d.year * 12 + (d.month - 1) + k
    return dt.date(m // 12, m % 12 + 1, 1)


def _month_end(d: dt.date) -> dt.date:
    return dt.date(d.year, d.month, calendar.monthrange(d.year, d.month)[1])


@dataclass(frozen=True)
class Window:
    """Half-open UTC windows: a stop is in one when start <= date < end + 1 day."""

    start: dt.date
    end: dt.date
    previous_start: dt.date
    previous_end: dt.date
    months: int

    def current(self, month_col: str = "year_month") -> Column:
        return F.col(month_col).between(F.lit(self.start), F.lit(self.end.replace(day=1)))

    def previous(self, month_col: str = "year_month") -> Column:
        return F.col(month_col).between(F.lit(self.previous_start), F.lit(self.previous_end.replace(day=1)))

    def either(self, month_col: str = "year_month") -> Column:
        return self.current(month_col) | self.previous(month_col)

    @property
    def days(self) -> int:
        return (self.end - self.start).days + 1

    def month_starts(self) -> list[dt.date]:
        return [_add_months(self.start, k) for k in range(self.months)]


def window_from_latest(latest_month: dt.date, months: int = 12) -> Window:
    end = _month_end(latest_month)
    start = _add_months(latest_month, -(months - 1))
    prev_start = _add_months(start, -12)
    prev_end = _month_end(_add_months(latest_month, -12))
    return Window(start, end, prev_start, prev_end, months)


# By stops table and month column. Most analyses ask the same prepared table.
_LATEST: WeakKeyDictionary[DataFrame, dict[str, dt.date | None]] = WeakKeyDictionary()


def latest_month(stops: DataFrame, month_col: str = "year_month") -> dt.date | None:
    known = _LATEST.setdefault(stops, {})
    if month_col not in known:
        known[month_col] = one_row(stops.agg(F.max(month_col).alias("m")))["m"]
    return known[month_col]


def report_window_of(stops: DataFrame, months: int = 12) -> Window:
    latest = latest_month(stops)
    if latest is None:
        raise ValueError("no dated stops to fix a reporting window")
    return window_from_latest(latest, months)


def window_for(spark: SparkSession, root: str, months: int = 12) -> tuple[DataFrame, Window]:
    stops = analysis_stops(spark, root)
    return stops, report_window_of(stops, months)


def report_window(spark: SparkSession, root: str, months: int = 12) -> DataFrame:
    """Bounds of the current and previous windows with their stop counts, one row."""
    stops, w = window_for(spark, root, months)
    counts = stops.where(w.either()).agg(
        F.count_if(w.current()).cast("long").alias("n_current"),
        F.count_if(w.previous()).cast("long").alias("n_previous"),
    )
    return counts.select(
        F.lit(w.start).alias("window_start"), F.lit(w.end).alias("window_end"),
        F.lit(w.previous_start).alias("previous_start"), F.lit(w.previous_end).alias("previous_end"),
        F.coalesce("n_current", F.lit(0)).cast("long").alias("n_current"),
        F.coalesce("n_previous", F.lit(0)).cast("long").alias("n_previous"),
    )


def span_text(start: dt.date, end: dt.date) -> str:
    first = C.MONTH_NAMES[start.month - 1]
    if start.year != end.year:
        first = f"{first} {start.year}"
    return f"{first} to {C.MONTH_NAMES[end.month - 1]} {end.year}"


def report_period_labels(spark: SparkSession, root: str, months: int = 12) -> DataFrame:
    """The printed period labels: window span, edition code and quarter in words."""
    win = report_window(spark, root, months)
    month_names = F.array(*[F.lit(m) for m in C.MONTH_NAMES])
    words = F.array(*[F.lit(q) for q in C.QUARTER_WORDS])

    def span(start: Column, end: Column) -> Column:
        first = F.when(F.year(start) == F.year(end), F.element_at(month_names, F.month(start))).otherwise(
            F.concat_ws(" ", F.element_at(month_names, F.month(start)), F.year(start).cast("string")))
        return F.concat(first, F.lit(" to "), F.element_at(month_names, F.month(end)), F.lit(" "),
                        F.year(end).cast("string"))

    end = F.col("window_end")
    return win.select(
        span(F.col("window_start"), end).alias("between"),
        F.concat(F.year(end).cast("string"), F.lit("_q"), F.quarter(end).cast("string")).alias("edition"),
        F.concat(F.element_at(words, F.quarter(end)), F.lit(" quarter of "), F.year(end).cast("string"))
        .alias("quarter_text"),
        span(F.col("previous_start"), F.col("previous_end")).alias("previous_between"),
    )
