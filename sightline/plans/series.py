"""Full-history period series of stop counts and their headline summaries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from sightline import config as C
from sightline.functions.dates import week_start
from sightline.operators.joins import one_row
from sightline.operators.timeseries import dense_periods, rolling_sum, trailing_rows, with_change
from sightline.plans.dimensions import borough_units, load_historical_totals
from sightline.plans.prepare import analysis_stops
from sightline.plans.window import latest_month, report_window_of
from sightline.sources.tables import read_table


def counts_by_period(stops: DataFrame, keys: list[str], period_expr, period: str) -> DataFrame:
    return stops.groupBy(*keys, period_expr.alias(period)).agg(F.count("*").cast("long").alias("n"))


def period_series(stops: DataFrame, grain: str = "month", by: str | None = None,
                  fill_gaps: bool = True) -> DataFrame:
    """Counts per period (optionally per ``by`` value), with change from the previous period.

    Each series runs from its first period to the latest period in the data;
    empty periods are 0 unless ``fill_gaps`` is false.
    """
    keys = [by] if by else []
    period = "year_month" if grain == "month" else "year_quarter"
    expr = F.col("year_month") if grain == "month" else F.trunc("year_month", "quarter")
    counts = counts_by_period(stops, keys, expr, period)
    last = latest_month(stops)
    if grain == "quarter" and last is not None:
        last = dt.date(last.year, 3 * ((last.month - 1) // 3) + 1, 1)
    if fill_gaps and last is not None:
        counts = dense_periods(counts, keys, period, grain, last)
    out = with_change(counts, keys, period)
    return out.select(*keys, period, "n", "change", "change_pct")


def monthly_series(spark: SparkSession, root: str, by: str | None = None, fill_gaps: bool = True) -> DataFrame:
    """Monthly stop counts over the full history with month-on-month change."""
    return period_series(analysis_stops(spark, root), "month", by, fill_gaps)


def quarterly_series(spark: SparkSession, root: str, by: str | None = None, fill_gaps: bool = True) -> DataFrame:
    """Quarterly stop counts over the full history with quarter-on-quarter change."""
    return period_series(analysis_stops(spark, root), "quarter", by, fill_gaps)


def recent_change_summary(spark: SparkSession, root: str, months: int = 24) -> DataFrame:
    """Median and mean month-on-month change over the latest months, annualised by 12."""
    series = monthly_series(spark, root)
    recent = trailing_rows(series, [], "year_month", months)
    pct = F.col("change_pct")
    agg = recent.agg(
        F.count(pct).cast("long").alias("months_used"),
        F.percentile(pct, 0.5).alias("median_change"),
        F.avg(pct).alias("mean_change"),
    )
    used = F.col("months_used") > 0
    return agg.select(
        "months_used",
        F.when(used, F.col("median_change")).alias("median_change"),
        F.when(used, F.col("mean_change")).alias("mean_change"),
        F.when(used, F.col("median_change") * 12).alias("median_annual"),
        F.when(used, F.col("mean_change") * 12).alias("mean_annual"),
    )


def city_units(spark: SparkSession, root: str) -> DataFrame:
    """The distinct non-null command units of the city boroughs."""
    return borough_units(spark, root).where(F.col("unit").isNotNull()).select("unit").distinct()


def rolling_year_on_year(spark: SparkSession, root: str) -> DataFrame:
    """Rolling 12-month totals against a year earlier, for the city and every command unit."""
    stops = analysis_stops(spark, root)
    bounds = one_row(stops.agg(F.min("year_month").alias("first"), F.max("year_month").alias("last")))
    city = stops.groupBy(F.lit("city").alias("scope"), "year_month").agg(F.count("*").cast("long").alias("n"))
    units = stops.where(F.col("unit").isNotNull()).groupBy(F.col("unit").alias("scope"), "year_month").agg(
        F.count("*").cast("long").alias("n"))
    scopes = city_units(spark, root).select(F.col("unit").alias("scope")).unionByName(
        stops.sparkSession.createDataFrame([("city",)], "scope string"))
    counts = city.unionByName(units)
    dense = dense_periods(counts, ["scope"], "year_month", "month", bounds["last"], bounds["first"],
                          series=scopes)
    keys = ["scope"]
    w = W.partitionBy(*keys).orderBy("year_month")
    annual = dense.withColumn("annual", rolling_sum("n", keys, "year_month", 12).cast("long"))
    annual = annual.withColumn("annual_prev", F.lag("annual", 12).over(w))
    city_annual = annual.where(F.col("scope") == "city").select("year_month", F.col("annual").alias("city_annual"))
    out = annual.join(city_annual, "year_month", "left")
    return out.select(
        "scope", "year_month", "n", "annual", "annual_prev",
        F.try_divide((F.col("annual") - F.col("annual_prev")).cast("double"), F.col("annual_prev")).alias("change"),
        F.try_divide(F.col("annual").cast("double"), F.col("city_annual")).alias("share_of_city"),
    )


def largest_change_since(spark: SparkSession, root: str, grain: str = "quarter", lookback: int = 5) -> DataFrame:
    """Whether the latest change beats the previous ``lookback`` and, if so, since when."""
    series = period_series(analysis_stops(spark, root), grain)
    period = "year_month" if grain == "month" else "year_quarter"
    w = W.orderBy(period)
    prior = w.rowsBetween(-lookback, -1)
    s = series.select(
        F.col(period).alias("period"), F.col("change"),
        F.max(F.abs("change")).over(prior).alias("prior_max"),
        F.row_number().over(W.orderBy(F.desc(period))).alias("from_end"),
        F.min(period).over(W.partitionBy()).alias("first_period"),
    )
    whole = W.partitionBy()
    latest_abs = F.max(F.when(F.col("from_end") == 1, F.abs("change"))).over(whole)
    s = s.withColumn("larger", F.when((F.col("from_end") > 1) & (F.abs("change") > latest_abs), F.col("period")))
    summary = s.agg(
        F.max(F.when(F.col("from_end") == 1, F.col("period"))).alias("latest_period"),
        F.max(F.when(F.col("from_end") == 1, F.col("change"))).alias("latest_change"),
        F.max(F.when(F.col("from_end") == 1, F.abs("change") > F.col("prior_max"))).alias("beats"),
        F.max(F.when(F.col("from_end") == 1, F.col("prior_max").isNull() & F.col("change").isNotNull()))
        .alias("nothing_before"),
        F.max("larger").alias("last_larger"),
        F.min("first_period").alias("first_period"),
    )
    is_largest = F.coalesce(F.col("beats"), F.col("nothing_before"), F.lit(False))
    return summary.select(
        "latest_period", "latest_change", is_largest.alias("is_largest"),
        F.when(is_largest, F.coalesce("last_larger", "first_period")).alias("since_period"),
        F.when(is_largest, F.col("last_larger").isNull()).alias("since_start"),
    )


def long_run_series(spark: SparkSession, root: str) -> DataFrame:
    """Annual historical totals as monthly averages spliced onto the monthly counts."""
    hist = load_historical_totals(spark, root)
    annual = hist.where(F.col("financial_year") < F.lit(dt.date(C.FIRST_ANALYSIS_YEAR, 4, 1))).groupBy(
        F.col("financial_year").alias("period_start")).agg(F.sum("n").cast("long").alias("n"))
    first = F.first("n").over(W.orderBy("period_start").rowsBetween(W.unboundedPreceding, W.unboundedFollowing))
    annual = annual.select(
        F.lit("annual").alias("source"), "period_start", "n", (F.col("n") / 12.0).alias("per_month"),
        F.try_divide((F.col("n") - first).cast("double"), first).alias("change_since_first"))
    monthly = monthly_series(spark, root).select(
        F.lit("monthly").alias("source"), F.col("year_month").alias("period_start"), "n",
        F.col("n").cast("double").alias("per_month"), F.lit(None).cast("double").alias("change_since_first"))
    return annual.unionByName(monthly)


def weapons_power_series(spark: SparkSession, root: str, since: dt.date = dt.date(2018, 6, 1)) -> DataFrame:
    """Monthly weapons searches by power (section 1 against section 60) from June 2018."""
    stops = analysis_stops(spark, root)
    w = report_window_of(stops)
    last = latest_month(stops)
    powers = [C.SECTION_1, C.SECTION_60]
    picked = stops.where(
        F.col("legislation").isin(powers)
        & F.col("object_of_search").isin("offensive weapons", "anything to threaten or harm anyone")
        & (F.col("year_month") >= F.lit(since)))
    counts = counts_by_period(picked, ["legislation"], F.col("year_month"), "year_month")
    first = one_row(picked.agg(F.min("year_month").alias("m")))["m"]
    legs = stops.sparkSession.createDataFrame([(p,) for p in powers], "legislation string")
    if first is None:
        dense = counts
    else:
        dense = dense_periods(counts, ["legislation"], "year_month", "month", last, first, series=legs)
    out = with_change(dense, ["legislation"], "year_month")
    per_leg = out.groupBy("legislation").agg(
        F.coalesce(F.sum(F.when(w.current(), F.col("n"))), F.lit(0)).cast("long").alias("window_n"))
    per_leg = per_leg.withColumn(
        "window_share", F.try_divide(F.col("window_n").cast("double"), F.sum("window_n").over(W.partitionBy())))
    return out.join(per_leg, "legislation").select(
        "legislation", "year_month", "n", "change", "change_pct", "window_n", "window_share")


def indexed_object_series(spark: SparkSession, root: str, since: dt.date = dt.date(2018, 8, 1)) -> DataFrame:
    """Monthly counts of the four main search objects, each indexed to its own first month."""
    stops = analysis_stops(spark, root)
    picked = stops.where(F.col("object").isin(C.MAIN_OBJECTS) & (F.col("year_month") >= F.lit(since)))
    counts = counts_by_period(picked, ["object"], F.col("year_month"), "year_month")
    w_obj = W.partitionBy("object")
    first_n = F.first("n").over(w_obj.orderBy("year_month").rowsBetween(W.unboundedPreceding, W.unboundedFollowing))
    out = counts.withColumns({
        "index": F.col("n") / first_n,
        "mean_n": F.avg("n").over(w_obj),
    })
    order = out.select("object", "mean_n").distinct().withColumn(
        "order", F.row_number().over(W.orderBy(F.desc("mean_n"), "object")))
    return out.join(order.drop("mean_n"), "object").select("object", "year_month", "n", "index", "mean_n", "order")


def weekly_unit_series(spark: SparkSession, root: str, skip_years: tuple[int, ...] = (2020,)) -> DataFrame:
    """Sunday-start weekly counts per command unit against the median of all units."""
    stops = analysis_stops(spark, root)
    w = report_window_of(stops)
    first = w.start - dt.timedelta(days=(w.start.weekday() + 1) % 7)
    last = w.end - dt.timedelta(days=(w.end.weekday() + 1) % 7)
    picked = stops.where(w.current() & F.col("unit").isNotNull())
    counts = picked.groupBy("unit", week_start(F.col("date"), "sunday").alias("week_start")).agg(
        F.count("*").cast("long").alias("n"))
    units = city_units(spark, root)
    weeks = units.select("unit", F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("interval 1 week")))
                         .alias("week_start"))
    dense = weeks.join(counts, ["unit", "week_start"], "left").withColumn("n", F.coalesce("n", F.lit(0)).cast("long"))
    med = dense.groupBy("week_start").agg(F.percentile("n", 0.5).alias("median_units"))
    cal = read_table(spark, root, "calendar_events").where(F.col("unit").isNotNull()).select(
        "unit", week_start(F.col("day"), "sunday").alias("week_start")).distinct().withColumn("festival", F.lit(True))
    out = dense.join(med, "week_start", "left").join(cal, ["unit", "week_start"], "left")
    skip = F.year("week_start").isin(list(skip_years)) if skip_years else F.lit(False)
    return out.select(
        "unit", "week_start", "n", "median_units", (F.col("n") > F.col("median_units")).alias("above_median"),
        (F.coalesce("festival", F.lit(False)) & ~skip).alias("festival"))
