"""How public events change the number of searches, against comparable days without events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline import config as C
from sightline.plans.dimensions import borough_units
from sightline.plans.prepare import analysis_stops
from sightline.plans.rates import null_if_any_null
from sightline.session import store
from sightline.sources.tables import read_table

WEEKS = 4


def event_effects(stops: DataFrame, units: DataFrame, events: DataFrame, weeks: int = WEEKS) -> DataFrame:
    """Searches of every unit during each event, and those expected from nearby days.

    A day is compared with the same weekday in the ``weeks`` weeks before and
    after it, as far as these lie within the data and no event runs on them. An
    event lasts one day if it has no valid last day. Events that reach beyond
    the data are left out, but their days are not compared with. Days on which
    several events run count in full for each.
    """
    # One row per unit and day, from the only pass over the stops.
    daily = store(stops.groupBy("unit", F.to_date("date").alias("day")).agg(
        F.count("*").alias("searches"), F.count_if(F.col("legislation") == C.SECTION_60).alias("section_60")), "daily-counts")
    bounds = daily.agg(F.min("day").alias("start"), F.max("day").alias("end"))
    last = F.when(F.col("last_day") >= F.col("first_day"), F.col("last_day")).otherwise(F.col("first_day"))
    events = events.select("event_id", "name", "first_day", last.alias("last_day")).crossJoin(bounds)  # one row
    within = F.sequence(F.greatest("first_day", "start"), F.least("last_day", "end"))
    busy = store(events.where("first_day <= end AND last_day >= start").select("start", "end", F.explode(within).alias("day"))
                 .distinct(), "event-days")
    everywhere = units.where(F.col("unit").isNotNull()).agg(F.collect_set("unit").alias("units"))

    def counted(days: DataFrame) -> DataFrame:
        """Each row of ``days`` once for every unit, with the unit's counts on ``day``."""
        rows = days.crossJoin(everywhere).withColumn("unit", F.explode("units")).drop("units")  # one row
        return rows.join(daily, ["unit", "day"], "left").fillna(0, ["searches", "section_60"])

    shifts = F.array(*(F.lit(7 * k) for k in range(-weeks, weeks + 1) if k))
    quiet = (busy.select("start", "end", F.col("day").alias("event_day"), F.explode(shifts).alias("shift"))
             .withColumn("day", F.date_add("event_day", F.col("shift"))).where("day BETWEEN start AND end")
             .join(busy.select("day"), "day", "left_anti").select("event_day", "day"))
    usual = counted(quiet).groupBy("unit", F.col("event_day").alias("day")).agg(
        F.avg("searches").alias("expected"), F.avg("section_60").alias("expected_60"))
    days = counted(busy.select("day")).join(usual, ["unit", "day"], "left")
    # Events of the same days share their figures.
    inside = events.where("first_day >= start AND last_day <= end").drop("start", "end")
    spans = inside.select("first_day", "last_day").distinct()
    figures = (spans.withColumn("day", F.explode(F.sequence("first_day", "last_day"))).join(days, "day")
               .groupBy("first_day", "last_day", "unit").agg(
                   F.sum("searches").alias("searches"), F.sum("section_60").alias("section_60"),
                   null_if_any_null("expected").alias("expected"), null_if_any_null("expected_60").alias("expected_60")))
    return inside.join(figures, ["first_day", "last_day"]).select(
        "event_id", "name", "first_day", "unit", "searches", "section_60", "expected", "expected_60",
        F.when(F.col("expected") != 0, F.col("searches") / F.col("expected")).alias("ratio"),
        F.when(F.col("expected_60") != 0, F.col("section_60") / F.col("expected_60")).alias("ratio_60"))


def event_search_effect(spark: SparkSession, root: str) -> DataFrame:
    """How many searches, in all and under section 60, every unit made during public events against comparable days."""
    return event_effects(analysis_stops(spark, root), borough_units(spark, root), read_table(spark, root, "public_events"))
