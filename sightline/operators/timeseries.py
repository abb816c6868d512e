"""Period series operators: densify, change, rolling frames, trailing rows.

A series table is long: ``(keys..., period, value)``. Every window below is
partitioned by the series keys, so a series is one small ordered partition and
different series run in parallel; event rows never reach these windows, only
their per-period counts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

STEP = {"month": "interval 1 month", "quarter": "interval 3 months", "week": "interval 1 week",
        "day": "interval 1 day"}


def _window(keys: list[str], period: str):
    return W.partitionBy(*keys).orderBy(period) if keys else W.orderBy(period)


def dense_periods(counts: DataFrame, keys: list[str], period: str, grain: str,
                  last: dt.date | Column, first: dt.date | Column | None = None,
                  value: str = "n", series: DataFrame | None = None) -> DataFrame:
    """Fill every period from each series' first period (or ``first``) to ``last`` with 0.

    ``series`` optionally lists the series keys to emit (for series with no
    counts at all, when ``first`` is given).
    """
    last_c = F.lit(last) if isinstance(last, dt.date) else last
    if series is None:
        bounds = counts.groupBy(*keys).agg(F.min(period).alias("__first")) if keys else counts.agg(
            F.min(period).alias("__first"))
    else:
        bounds = series.withColumn("__first", F.lit(None).cast("date"))
    if first is not None:
        bounds = bounds.withColumn("__first", F.lit(first) if isinstance(first, dt.date) else first)
    grid = bounds.where(F.col("__first").isNotNull()).select(
        *keys, F.explode(F.sequence(F.col("__first"), last_c, F.expr(STEP[grain]))).alias(period))
    out = grid.join(counts, [*keys, period], "left").withColumn(value, F.coalesce(F.col(value), F.lit(0)).cast("long"))
    return out


def with_change(df: DataFrame, keys: list[str], period: str, value: str = "n") -> DataFrame:
    """``change`` from the previous row of the series, and ``change_pct`` over the previous value."""
    prev = F.lag(value).over(_window(keys, period))
    return df.withColumns({
        "change": (F.col(value) - prev).cast("long"),
        "change_pct": F.try_divide((F.col(value) - prev).cast("double"), prev),
    })


def rolling_sum(value: str, keys: list[str], period: str, n: int) -> Column:
    """Trailing sum over this row and the ``n - 1`` before it; null until the frame is full."""
    frame = _window(keys, period).rowsBetween(1 - n, 0)
    return F.when(F.count(value).over(frame) == n, F.sum(value).over(frame))


def rolling_mean(value: str, keys: list[str], period: str, n: int) -> Column:
    frame = _window(keys, period).rowsBetween(1 - n, 0)
    return F.when(F.count(F.lit(1)).over(frame) == n, F.avg(value).over(frame))


def trailing_rows(df: DataFrame, keys: list[str], period: str, n: int) -> DataFrame:
    """The last ``n`` rows of each series."""
    rn = F.row_number().over((W.partitionBy(*keys) if keys else W.partitionBy()).orderBy(F.desc(period)))
    return df.withColumn("__rn", rn).where(F.col("__rn") <= n).drop("__rn")
