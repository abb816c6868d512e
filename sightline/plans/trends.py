"""Trends of monthly series: straight-line fits, local smoothing and seasonal decomposition."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from sightline import config as C
from sightline.functions.dates import week_start
from sightline.operators.joins import one_row
from sightline.operators.models import iqr_fences, linear_trend, loess_by_group, months_since, stl_decompose
from sightline.plans.outcomes import monthly_hit_rates
from sightline.plans.prepare import analysis_stops
from sightline.plans.series import city_units, period_series, weapons_power_series
from sightline.plans.window import report_window_of, window_for
from sightline.sources.tables import read_table


def fit_series(series: DataFrame, key: str = "series", period: str = "period", value: str = "value",
               unit: str = "month", origin: Column | None = None) -> DataFrame:
    """Straight-line trend of each series; x counts periods (or days) since its first period."""
    first = origin if origin is not None else F.min(period).over(W.partitionBy(key))
    x = months_since(F.col(period), first) if unit == "month" else F.datediff(F.col(period), first).cast("double")
    pts = series.withColumn("__x", x).where(F.col(value).isNotNull())
    return linear_trend(pts, key, "__x", value)


def object_month_series(spark: SparkSession, root: str) -> DataFrame:
    """Monthly counts per object over the current window, as (series, period, value)."""
    stops, w = window_for(spark, root)
    s = period_series(stops, "month", "object")
    return s.where(w.current()).select(F.col("object").alias("series"), F.col("year_month").alias("period"),
                                       F.col("n").cast("double").alias("value"))


def linear_trends(spark: SparkSession, root: str, unit: str = "month") -> DataFrame:
    """Slope, standard error, t statistic and p-value of each object's monthly count in the window."""
    fit = fit_series(object_month_series(spark, root), unit=unit)
    return fit.select("series", "n", "slope", "intercept", "std_error", "statistic", "df", "p_value")


def direction(slope: Column, p: Column, alpha: float, min_effect: float, up: str, down: str, flat: str) -> Column:
    sig = F.coalesce(p < alpha, F.lit(False)) & (F.abs(12 * slope) > min_effect)
    return F.when(sig & (slope > 0), F.lit(up)).when(sig & (slope < 0), F.lit(down)).otherwise(F.lit(flat))


def verdict_over(dir_col: Column, up: str, down: str, flat: str, prefix: tuple[str, str, str, str, str],
                 scope: Column | None = None, expected: int | None = None) -> Column:
    """One verdict across series: all up, all down, mixed, some up, some down or none.

    All are the series in ``scope``, or ``expected`` many, so that an absent series rules "all" out.
    """
    all_up, all_down, mixed, some_up, some_down = prefix
    w = W.partitionBy()
    considered = scope if scope is not None else F.lit(True)
    n = F.lit(expected) if expected else F.sum(considered.cast("int")).over(w)
    n_up = F.sum((considered & (dir_col == up)).cast("int")).over(w)
    n_down = F.sum((considered & (dir_col == down)).cast("int")).over(w)
    return (F.when((n > 0) & (n_up == n), F.lit(all_up)).when((n > 0) & (n_down == n), F.lit(all_down))
            .when((n_up > 0) & (n_down > 0), F.lit(mixed)).when(n_up > 0, F.lit(some_up))
            .when(n_down > 0, F.lit(some_down)).otherwise(F.lit("none")))


TREND_VERDICTS = ("all increasing", "all decreasing", "mixed", "some increasing", "some decreasing")


def classify(fit: DataFrame, alpha: float = 0.05, min_effect: float = 0.0, scope: Column | None = None) -> DataFrame:
    d = direction(F.col("slope"), F.col("p_value"), alpha, min_effect, "increasing", "decreasing", "flat")
    out = fit.withColumn("direction", d)
    return out.withColumn("verdict", verdict_over(F.col("direction"), "increasing", "decreasing", "flat",
                                                  TREND_VERDICTS, scope))


def classify_trends(spark: SparkSession, root: str, alpha: float = 0.05, min_effect: float = 0.0) -> DataFrame:
    """Each fitted trend classed increasing, decreasing or flat, with one overall verdict."""
    fit = linear_trends(spark, root)
    return classify(fit, alpha, min_effect).select("series", "slope", "p_value", "direction", "verdict")


def hit_rate_trends(spark: SparkSession, root: str) -> DataFrame:
    """Trend of each main object's monthly hit rate over the window, and of all stops."""
    stops, w = window_for(spark, root)
    rates = monthly_hit_rates(stops, "object").unionByName(monthly_hit_rates(stops, "none"))
    rates = rates.where(w.current() & (F.col("searches") > 0)).select(
        F.col("object").alias("series"), F.col("year_month").alias("period"), F.col("hit_rate").alias("value"))
    fit = fit_series(rates, origin=F.lit(w.start))
    out = classify(fit, scope=F.col("series") != "all")
    return out.select("series", "n", "slope", "p_value", "direction", "verdict")


def weapons_share_trend(spark: SparkSession, root: str) -> DataFrame:
    """Trend of the monthly share of window stops that were for weapons."""
    stops, w = window_for(spark, root)
    shares = stops.where(w.current()).groupBy("year_month").agg(
        (F.count_if(F.col("object") == "weapons") / F.count("*")).alias("value")).select(
        F.lit("weapons").alias("series"), F.col("year_month").alias("period"), "value")
    fit = fit_series(shares, origin=F.lit(w.start))
    annual = 12 * F.col("slope")
    sig = F.coalesce(F.col("p_value") < 0.05, F.lit(False))
    d = F.when(sig & (annual > 0.05), F.lit("increased")).when(sig & (annual < -0.05), F.lit("decreased")).otherwise(
        F.lit("no clear change"))
    return fit.select("n", "slope", annual.alias("annual_change"), "p_value", d.alias("direction"))


def object_type_trends(spark: SparkSession, root: str) -> DataFrame:
    """Which objects rose or fell: trends of monthly counts indexed to each object's first month."""
    stops, w = window_for(spark, root)
    counts = stops.where(w.current() & ~F.col("object").isin("other", "unknown")).groupBy("object", "year_month").agg(
        F.count("*").alias("n"))
    first = F.first("n").over(W.partitionBy("object").orderBy("year_month").rowsBetween(
        W.unboundedPreceding, W.unboundedFollowing))
    series = counts.select(F.col("object").alias("series"), F.col("year_month").alias("period"),
                           (F.col("n") / first).alias("value"))
    fit = fit_series(series)
    sig = F.coalesce(F.col("p_value") < 0.05, F.lit(False))
    d = F.when(sig & (F.col("slope") > 0), F.lit("increased")).when(sig & (F.col("slope") < 0), F.lit("decreased")) \
        .otherwise(F.lit("no change"))
    out = fit.withColumn("direction", d)
    verdict = verdict_over(F.col("direction"), "increased", "decreased", "no change",
                           ("all increased", "all decreased", "mixed", "some increased", "some decreased"),
                           F.col("series").isin(C.MAIN_OBJECTS), len(C.MAIN_OBJECTS))
    return out.select(F.col("series").alias("object"), F.col("n").alias("months"), "slope", "p_value", "direction",
                      verdict.alias("verdict"),
                      F.row_number().over(W.orderBy(F.desc_nulls_last(F.abs("slope")), "series")).alias("rank"))


def relative_trends(values: DataFrame) -> DataFrame:
    """Trend per (measure, series) of monthly values, each divided by the series' earliest value.

    Null values are left out and ``months`` counts the rest. The fit is null
    where the earliest value is 0 or missing.
    """
    line = F.struct("measure", "series")
    earliest = F.first("value", ignorenulls=True).over(
        W.partitionBy("measure", "series").orderBy("period").rowsBetween(W.unboundedPreceding, W.unboundedFollowing))
    points = values.select(line.alias("line"), F.try_divide("value", earliest).alias("y"), "value",
                           months_since(F.col("period"), F.lit(dt.date(2000, 1, 1))).alias("x"))
    months = points.groupBy("line").agg(F.count("value").alias("months"))
    fit = months.join(linear_trend(points, "line", "x", "y"), "line")
    d = direction(F.col("slope"), F.col("p_value"), 0.05, 0.0, "increased", "decreased", "no change")
    return fit.select("line.*", "months", "slope", "std_error", "p_value", d.alias("direction"))


def monthly_edition_trends(spark: SparkSession, root: str, months: int = 24) -> DataFrame:
    """Trends over the latest month and the ``months`` before it.

    Covers weapons searches by legal power, and hit rates overall and per search object.
    """
    stops = analysis_stops(spark, root)
    recent = report_window_of(stops, months + 1).current()
    weapons = weapons_power_series(spark, root).select(
        F.lit("weapons searches").alias("measure"), F.col("legislation").alias("series"),
        F.col("year_month").alias("period"), F.col("n").cast("double").alias("value"), "year_month")
    rates = monthly_hit_rates(stops, "object").unionByName(monthly_hit_rates(stops, "none")).select(
        F.lit("hit rate").alias("measure"), F.col("object").alias("series"), F.col("year_month").alias("period"),
        F.col("hit_rate").alias("value"), "year_month")
    return relative_trends(weapons.unionByName(rates).where(recent))


def loess_smooth_series(spark: SparkSession, root: str, span: float = 0.75) -> DataFrame:
    """Local quadratic smooth of each object's monthly counts over the full history."""
    s = period_series(analysis_stops(spark, root), "month", "object").select(
        F.col("object").alias("series"), F.col("year_month").alias("period"), F.col("n").cast("double").alias("value"))
    s = s.withColumn("x", months_since(F.col("period"), F.min("period").over(W.partitionBy("series"))))
    fitted = loess_by_group(s, ["series"], "x", "value", "fitted", span=span, degree=2)
    return fitted.select("series", "period", "value", "fitted")


# ---------------------------------------------------------------- decomposition


DECOMPOSED = ("series string, period date, value double, season double, trend double, remainder double, "
              "anomaly boolean, lower_fence double, upper_fence double, method string")


def decompose_series(series: DataFrame, period_length: int = 12, factor: float = 3.0) -> DataFrame:
    """Seasonal-trend decomposition per series in parallel, with IQR fences on the remainder.

    ``method`` tells series that are too short for a season: they get a smooth trend alone.
    """

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("period").reset_index(drop=True)
        y = pdf["value"].astype(float).fillna(0.0).to_numpy()
        season, trend, rem = stl_decompose(y, period_length)
        low, high = iqr_fences(rem, factor, np.abs(y).max(initial=0.0))
        return pd.DataFrame({
            "series": pdf["series"], "period": pdf["period"], "value": y, "season": season, "trend": trend,
            "remainder": rem, "anomaly": (rem < low) | (rem > high), "lower_fence": low, "upper_fence": high,
            "method": "stl" if len(y) >= 2 * period_length else "loess"})

    return series.groupBy("series").applyInPandas(run, DECOMPOSED)


def monthly_object_counts(spark: SparkSession, root: str, by: str = "object") -> DataFrame:
    s = period_series(analysis_stops(spark, root), "month", by)
    return s.select(F.col(by).cast("string").alias("series"), F.col("year_month").alias("period"),
                    F.col("n").cast("double").alias("value"))


def detect_anomalies(spark: SparkSession, root: str, by: str = "object", period_length: int = 12) -> DataFrame:
    """Months whose decomposition remainder lies outside 3 IQR fences, per series."""
    return decompose_series(monthly_object_counts(spark, root, by), period_length)


def trend_features(spark: SparkSession, root: str, by: str = "object", period_length: int = 12) -> DataFrame:
    """Trend strength and linearity of each series' decomposition.

    strength = max(0, 1 - var(remainder) / var(trend + remainder)); linearity is
    the trend's slope on standardised time. Series shorter than two seasons use
    a non-seasonal loess trend, flagged in ``method``.
    """
    dec = decompose_series(monthly_object_counts(spark, root, by), period_length)
    t = F.col("trend")
    r = F.col("remainder")
    idx = F.row_number().over(W.partitionBy("series").orderBy("period")).cast("double")
    feats = dec.withColumn("__t", idx).groupBy("series").agg(
        F.count("*").cast("long").alias("n"),
        F.var_samp(r).alias("var_r"), F.var_samp(t + r).alias("var_tr"),
        F.var_samp(F.col("season") + r).alias("var_sr"),
        F.regr_slope(t, F.col("__t")).alias("slope_t"), F.stddev_samp("__t").alias("sd_t"),
    )
    strength = F.greatest(F.lit(0.0), 1 - F.try_divide(F.col("var_r"), F.col("var_tr")))
    seasonal = F.greatest(F.lit(0.0), 1 - F.try_divide(F.col("var_r"), F.col("var_sr")))
    return feats.select(
        "series", "n", strength.alias("trend_strength"), seasonal.alias("seasonal_strength"),
        (F.col("slope_t") * F.col("sd_t")).alias("linearity"),
        F.when(F.col("n") >= 2 * period_length, F.lit("stl")).otherwise(F.lit("loess")).alias("method"),
        (strength > 0.5).alias("strong_trend"),
    )


def rank_anomalies(spark: SparkSession, root: str, by: str = "object") -> DataFrame:
    """All anomalies labelled high or low, a series' high ones ranked by size relative to the observed value.

    The latest period is ranked apart from the earlier ones.
    """
    dec = detect_anomalies(spark, root, by)
    latest = F.max("period").over(W.partitionBy())
    flagged = dec.withColumn("is_current", F.col("period") == latest).where(F.col("anomaly"))
    flagged = flagged.withColumns({
        "direction": F.when(F.col("remainder") > 0, F.lit("high")).otherwise(F.lit("low")),
        "relative_size": F.try_divide(F.abs("remainder"), F.col("value")),
    })
    high = F.col("direction") == "high"
    rank = F.when(high, F.row_number().over(
        W.partitionBy("series", high, F.col("is_current")).orderBy(F.desc_nulls_last("relative_size"), "period")))
    return flagged.withColumn("rank", rank).select(
        "series", "period", "value", "remainder", "direction", "relative_size", "rank", "is_current")


# ---------------------------------------------------------------- anomalies in context

# Remainders up to this share of a series' largest value are too small to matter.
NEGLIGIBLE = 0.001


def notable_remainders(series: DataFrame, period_length: int) -> DataFrame:
    """Expected value, remainder and anomaly of every period of (series, period, value).

    An anomaly lies outside the fences and is more than ``NEGLIGIBLE``. All three
    are null for series of less than two seasons.
    """
    seasonal = F.col("method") == "stl"
    largest = F.max("value").over(W.partitionBy("series"))
    return decompose_series(series, period_length).select(
        "series", "period", F.when(seasonal, F.col("trend") + F.col("season")).alias("expected"),
        F.when(seasonal, F.col("remainder")).alias("remainder"),
        F.when(seasonal, F.col("anomaly") & (F.abs("remainder") > NEGLIGIBLE * largest)).alias("anomaly"))


def weekly_events(public: DataFrame, calendar: DataFrame) -> DataFrame:
    """Names of events per (unit, week_start); those of the whole city have a null unit."""
    last = F.greatest(F.coalesce("last_day", "first_day"), "first_day")
    weeks = F.sequence(week_start(F.col("first_day"), "sunday"), week_start(last, "sunday"), F.expr("interval 1 week"))
    city = public.select(F.lit(None).cast("string").alias("unit"), F.explode(weeks).alias("week_start"), "name")
    dated = calendar.select("unit", week_start(F.col("day"), "sunday").alias("week_start"), "name")
    return city.unionByName(dated).groupBy("unit", "week_start").agg(F.collect_set("name").alias("names"))


def unit_weekly_anomalies(spark: SparkSession, root: str, since: dt.date = dt.date(2018, 4, 1)) -> DataFrame:
    """Weeks in which a command unit's stops depart from its own trend and 13-week season, with that week's events.

    A last week that runs past the reporting window is incomplete: it keeps its
    count, but has no expected value and takes no part in the others'.
    """
    stops = analysis_stops(spark, root)
    window_end = report_window_of(stops).end
    counts = stops.where(F.col("unit").isNotNull() & (F.col("date") >= F.lit(since))).groupBy(
        "unit", week_start(F.col("date"), "sunday").alias("week_start")).agg(F.count("*").alias("n"))
    last = F.lit(one_row(counts.agg(F.max("week_start").alias("last")))["last"]).cast("date")
    weeks = F.sequence(week_start(F.lit(since), "sunday"), last, F.expr("interval 1 week"))
    grid = city_units(spark, root).select("unit", F.explode(weeks).alias("week_start"))
    dense = grid.join(counts, ["unit", "week_start"], "left").select(
        "unit", "week_start", F.coalesce("n", F.lit(0)).cast("long").alias("n"))
    split = notable_remainders(dense.where(F.date_add("week_start", 6) <= F.lit(window_end)).select(
        F.col("unit").alias("series"), F.col("week_start").alias("period"), F.col("n").cast("double").alias("value")),
        13).withColumnsRenamed({"series": "unit", "period": "week_start"})
    events = weekly_events(read_table(spark, root, "public_events"), read_table(spark, root, "calendar_events"))
    own = events.where(F.col("unit").isNotNull()).withColumnRenamed("names", "own")
    city = events.where(F.col("unit").isNull()).select("week_start", F.col("names").alias("city"))
    none = F.array().cast("array<string>")
    return (dense.join(split, ["unit", "week_start"], "left").join(own, ["unit", "week_start"], "left")
            .join(city, "week_start", "left")
            .select("unit", "week_start", "n", "expected", "remainder", "anomaly",
                    F.array_sort(F.array_union(F.coalesce("own", none), F.coalesce("city", none))).alias("events")))


def weapons_power_trends(spark: SparkSession, root: str) -> DataFrame:
    """Weapons searches by legal power: their trend over the window, and months with unusually many."""
    series = weapons_power_series(spark, root).select("legislation", "year_month", "n")
    w = report_window_of(analysis_stops(spark, root))
    first = F.max(F.when(F.col("year_month") == F.lit(w.start), F.col("n"))).over(W.partitionBy("legislation"))
    indexed = series.withColumn("index", F.when(w.current(), F.try_divide(F.col("n").cast("double"), first)))
    fit = linear_trend(indexed.withColumn("x", months_since(F.col("year_month"), F.lit(w.start))),
                       "legislation", "x", "index")
    d = direction(F.col("slope"), F.col("p_value"), 0.05, 0.0, "increased", "decreased", "no change")
    split = notable_remainders(series.select(
        F.col("legislation").alias("series"), F.col("year_month").alias("period"),
        F.col("n").cast("double").alias("value")), 12).withColumnsRenamed(
        {"series": "legislation", "period": "year_month"})
    high = F.col("anomaly") & (F.col("remainder") > 0)
    size = F.try_divide("remainder", "n")
    rank = F.rank().over(W.partitionBy("legislation", "high").orderBy(F.desc_nulls_last(size)))
    return (indexed.join(fit.select("legislation", "slope", "p_value", d.alias("direction")), "legislation")
            .join(split, ["legislation", "year_month"]).withColumn("high", high)
            .select("legislation", "year_month", "n", "index", "slope", "p_value", "direction", "remainder", "high",
                    F.when(F.col("high"), rank).alias("high_rank")))
