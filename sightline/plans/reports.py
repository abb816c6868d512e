"""Report figures as long tables of named metrics: city, per unit and monthly editions.

Each edition's headline numbers come from the analysis jobs above, reshaped to
``(metric, value, label)`` rows so that one job produces every figure a
report prints, for every unit at once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from sightline import config as C
from sightline.functions.text import and_list, percentage, whole_number
from sightline.operators.models import linear_trend, months_since
from sightline.plans import areas, composition, hotspots, outcomes, rates, series, summary, trends, units
from sightline.plans.prepare import analysis_stops
from sightline.plans.window import window_for
from sightline.session import materialized, source_state

METRIC_SCHEMA = "metric string, value double, label string"


def metric_rows(df: DataFrame, pairs: list[tuple[str, Column | None, Column | None]], keys: list[str] | None = None
                ) -> DataFrame:
    """Reshape named value and label expressions of ``df`` into (keys..., metric, value, label) rows."""
    keys = keys or []
    structs = [F.struct(F.lit(name).alias("metric"),
                        (value if value is not None else F.lit(None)).cast("double").alias("value"),
                        (label if label is not None else F.lit(None)).cast("string").alias("label"))
               for name, value, label in pairs]
    return df.select(*keys, F.explode(F.array(*structs)).alias("m")).select(*keys, "m.*")


def direction_figures(spark: SparkSession, root: str) -> DataFrame:
    """Figures on the direction of searches, legal powers, outcomes and gaps, as (metric, value, label).

    The label is the figure as a report prints it.
    """
    stops, w = window_for(spark, root)
    monthly = series.period_series(stops, "month").where(w.current()).select(
        F.lit("all").alias("series"), months_since(F.col("year_month"), F.lit(w.start)).alias("x"), "n")
    slope = F.col("slope")
    rising = F.when(slope > 0, F.lit("increased")).when(slope.isNotNull(), F.lit("decreased"))
    parts = [metric_rows(linear_trend(monthly, "series", "x", "n"), [("trend", None, rising)])]
    powers = series.weapons_power_series(spark, root).groupBy("legislation").agg(F.max("window_n").alias("n"))
    name = F.when(F.col("legislation") == C.SECTION_1, F.lit("section_1")).otherwise(F.lit("section_60"))
    parts.append(powers.select(name.alias("metric"), F.col("n").cast("double").alias("value"),
                               whole_number(F.col("n")).alias("label")))
    idle = stops.where(w.current() & (F.col("outcome") != "unknown")).agg(
        F.avg((F.col("outcome") == "no further action").cast("double")).alias("share"))
    parts.append(metric_rows(idle, [("no_action", F.col("share"), percentage(F.col("share")))]))
    hits = trends.hit_rate_trends(spark, root).where(F.col("series") == "all")
    parts.append(metric_rows(hits, [("hit_rate", None, F.col("direction"))]))
    gap = outcomes.outcome_gap_model(spark, root).agg(F.max("verdict").alias("verdict"))
    parts.append(metric_rows(gap, [("ethnicity", None, F.col("verdict"))]))
    quieter = F.col("n_boroughs_below")
    parts.append(metric_rows(areas.top_ward_equivalents(spark, root),
                             [("quieter_boroughs", quieter, whole_number(quieter))]))
    return reduce(DataFrame.unionByName, parts)


HEADLINES = ("searches", "change", "per_day", "trend", "objects", "section_1", "section_60", "disparity",
             "most_searched", "no_action", "hit_rate", "ethnicity", "half_of_searches", "quieter_boroughs")


def report_headlines(spark: SparkSession, root: str) -> DataFrame:
    """The headline figures of the city report, as a number and as the text prints it.

    A figure that the data cannot give keeps its row, with nulls.
    """
    n = F.col("n_current")
    parts = [direction_figures(spark, root), metric_rows(summary.period_totals(spark, root), [
        ("searches", n, whole_number(n)), ("change", F.col("change"), F.col("change_class")),
        ("per_day", n / 365, whole_number(n / 365, -1))])]
    common = composition.composition_shares(spark, root, ("object",)).where(F.col("rank") <= 3).agg(
        F.sort_array(F.collect_list(F.struct("rank", "share", "value"))).alias("top"))
    phrases = F.transform("top", lambda t: F.concat(percentage(t["share"]), F.lit(" for "), t["value"]))
    parts.append(metric_rows(common, [("objects", None, and_list(phrases))]))
    widest = rates.disparity_vs_overall(spark, root).where(F.col("rank") == 1)
    parts.append(metric_rows(widest, [
        ("disparity", F.col("rel_rate"), whole_number(F.col("rel_rate"))),
        ("most_searched", None, F.concat_ws(", ", "sex", "age_range", "ethnic_group"))]))
    half = F.col("share_of_areas")
    parts.append(metric_rows(areas.neighbourhood_concentration(spark, root),
                             [("half_of_searches", half, percentage(half))]))
    figures = spark.createDataFrame([(name,) for name in HEADLINES], "figure string")
    found = reduce(DataFrame.unionByName, parts).select(F.col("metric").alias("figure"), "value",
                                                        F.col("label").alias("text"))
    return figures.join(found, "figure", "left")


def city_report_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Every headline figure of the quarterly city report as (metric, value, label)."""
    totals = summary.period_totals(spark, root)
    parts = [metric_rows(totals, [
        ("stops_current", F.col("n_current"), None), ("stops_previous", F.col("n_previous"), None),
        ("stops_change", F.col("change"), F.col("change_class")), ("stops_per_week", F.col("per_week"), None),
        ("stops_per_day", F.col("per_day"), None)])]
    head = summary.headline_summary(spark, root)
    parts.append(head.select(F.concat(F.lit("share_"), F.col("object")).alias("metric"),
                             F.col("share").alias("value"), F.lit(None).cast("string").alias("label")))
    parts.append(head.select(F.concat(F.lit("hit_rate_"), F.col("object")).alias("metric"),
                             F.col("hit_rate").alias("value"), F.lit(None).cast("string").alias("label")))
    conc = areas.neighbourhood_concentration(spark, root)
    parts.append(metric_rows(conc, [("neighbourhood_concentration", F.col("share_of_areas"), None)]))
    dep = areas.deprivation_share(spark, root).where(F.col("scope") == "all")
    parts.append(metric_rows(dep, [("deprived_share", F.col("share"), F.col("top_object"))]))
    pooled = rates.disparity_vs_overall(spark, root).where(F.col("rank") == 1)
    parts.append(metric_rows(pooled, [
        ("pooled_rate", F.col("pooled_rate"), None),
        ("highest_rel_rate", F.col("rel_rate"),
         F.concat_ws(" ", F.col("sex"), F.col("age_range"), F.col("ethnic_group")))]))
    league = areas.borough_league(spark, root).where(F.col("rank") == 1)
    parts.append(metric_rows(league, [("top_borough_searches", F.col("searches"), F.col("borough"))]))
    wards = areas.ward_league(spark, root).where(F.col("rank") == 1)
    parts.append(metric_rows(wards, [("top_ward_searches", F.col("searches"), F.col("ward_name"))]))
    pareto = areas.section60_borough_pareto(spark, root).agg(
        F.count_if("in_half").alias("n_half"), F.count_if("none").alias("n_none"))
    parts.append(metric_rows(pareto, [("s60_boroughs_for_half", F.col("n_half"), None),
                                      ("s60_boroughs_without", F.col("n_none"), None)]))
    comp = composition.composition_shares(spark, root).where(
        (F.col("dimension") == "object") & (F.col("rank") == 1))
    parts.append(metric_rows(comp, [("main_objects_share", F.col("main_share"), None),
                                    ("top_object_one_in", F.col("one_in"), F.col("value"))]))
    hot = hotspots.label_hotspots_query(spark, root).where(F.col("rank") == 1)
    parts.append(metric_rows(hot, [("top_hotspot_density", F.col("density"), F.col("label"))]))
    parts.append(direction_figures(spark, root))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def unit_figures(spark: SparkSession, root: str) -> DataFrame:
    """The per-unit report's figures for every command unit, as (unit, metric, value, label)."""
    rollup = composition.unit_city_rollup(spark, root, by=())
    parts = [metric_rows(rollup.withColumnRenamed("scope", "unit"), [
        ("searches", F.col("searches"), None), ("hit_rate", F.col("hit_rate"), None),
        ("share_of_city", F.col("unit_share"), None)], ["unit"])]
    peer = units.unit_peer_rank(spark, root).where(F.col("metric").isin("searches", "rate", "s60_share"))
    parts.append(peer.select("unit", F.concat(F.lit("rank_"), F.col("metric")).alias("metric"),
                             F.col("rank").cast("double").alias("value"),
                             F.when(F.col("top"), F.lit("top")).when(F.col("bottom"), F.lit("bottom")).alias("label")))
    vs = units.unit_vs_city(spark, root)
    parts.append(vs.select("unit", F.concat(F.lit("vs_city_"), F.col("metric")).alias("metric"),
                           F.col("diff").alias("value"), F.col("gap_class").alias("label")))
    yoy = series.rolling_year_on_year(spark, root)
    latest = yoy.where(F.col("scope") != "city").withColumn(
        "__r", F.row_number().over(W.partitionBy("scope").orderBy(F.desc("year_month")))).where(F.col("__r") == 1)
    parts.append(metric_rows(latest.withColumnRenamed("scope", "unit"), [
        ("annual_change", F.col("change"), None), ("annual_share_of_city", F.col("share_of_city"), None)], ["unit"]))
    hot = hotspots.hotspots_by_unit(spark, root).where(F.col("rank") == 1)
    parts.append(metric_rows(hot, [("top_hotspot_density", F.col("density"), F.col("label"))], ["unit"]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("unit") != "London")


def unit_report_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Figures of every command unit's report, written as one partition per unit."""
    state = source_state(spark, root, "stop_records", "area_boundaries", "area_units", "population_sheets", "stations")
    return materialized(spark, state, "unit_report_metrics", lambda: unit_figures(spark, root), partition_by=("unit",))


def monthly_report_metrics(spark: SparkSession, root: str) -> DataFrame:
    """The monthly edition's figures: the latest month against earlier months and 24-month change."""
    stops = analysis_stops(spark, root)
    monthly = series.period_series(stops, "month")
    w = W.orderBy("year_month")
    tagged = monthly.withColumns({
        "__from_end": F.row_number().over(W.orderBy(F.desc("year_month"))),
        "year_ago": F.lag("n", 12).over(w),
        "prev_mean": F.avg("n").over(w.rowsBetween(-12, -1)),
    })
    latest = tagged.where(F.col("__from_end") == 1)
    parts = [metric_rows(latest, [
        ("latest_month_stops", F.col("n"), F.date_format("year_month", "MMMM yyyy")),
        ("change_from_previous_month", F.col("change"), None),
        ("change_pct_from_previous_month", F.col("change_pct"), None),
        ("same_month_last_year", F.col("year_ago"), None),
        ("change_from_last_year", F.try_divide((F.col("n") - F.col("year_ago")).cast("double"), F.col("year_ago")),
         None),
        ("previous_12_month_mean", F.col("prev_mean"), None)])]
    recent = series.recent_change_summary(spark, root)
    parts.append(metric_rows(recent, [("median_monthly_change_24m", F.col("median_change"), None),
                                      ("median_annualised_change_24m", F.col("median_annual"), None),
                                      ("mean_monthly_change_24m", F.col("mean_change"), None)]))
    big = series.largest_change_since(spark, root, grain="month")
    parts.append(metric_rows(big, [("latest_change_is_largest", F.col("is_largest").cast("double"),
                                    F.col("since_period").cast("string"))]))
    fitted = trends.monthly_edition_trends(spark, root)
    parts.append(fitted.select(F.concat_ws(": ", F.lit("trend_24m"), "measure", "series").alias("metric"),
                               F.col("slope").alias("value"), F.col("direction").alias("label")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
