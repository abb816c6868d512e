"""Figures of all past quarterly editions from one pass over the stops.

Editions overlap: each covers twelve months, and a new one comes every quarter.
Stops are therefore counted once per month, and each month's counts go to the
windows that hold it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline import config as C
from sightline.plans.areas import city_neighbourhoods, concentration_position
from sightline.plans.prepare import analysis_stops
from sightline.session import store

MONTHS = 12


def editions(months: DataFrame) -> DataFrame:
    """Every quarterly edition whose twelve months lie within ``year_month`` of ``months``.

    ``last`` is the month that ends the edition, ``first`` the first month of the data.
    """
    bounds = months.agg(F.min("year_month").alias("first"), F.max("year_month").alias("latest"))
    return (bounds.where("first IS NOT NULL")
            .select("first", F.explode(F.expr("sequence(first, latest, interval 1 month)")).alias("last"))
            .where((F.month("last") % 3 == 0) & (F.add_months("last", 1 - MONTHS) >= F.col("first"))))


def edition_code(last: str) -> Column:
    """Year and quarter of the edition that ends with month ``last``, such as 2021_q3."""
    return F.concat(F.year(last).cast("string"), F.lit("_q"), F.quarter(last).cast("string"))


def to_windows(monthly: DataFrame, windows: int) -> DataFrame:
    """Each month's rows once for every quarter end at most ``windows`` windows of twelve months later.

    ``last`` is the window's last month; ``age`` is 0 in the window itself and 1 in the one before it.
    """
    ends = monthly.withColumn("later", F.explode(F.sequence(F.lit(0), F.lit(windows * MONTHS - 1))))
    return ends.select("*", F.add_months("year_month", F.col("later")).alias("last"),
                       F.floor(F.col("later") / MONTHS).alias("age")).where(F.month("last") % 3 == 0)


def _ratio(part: Column, whole: Column) -> Column:
    return F.when(whole != 0, part / whole)


def edition_figures(stops: DataFrame, neighbourhoods: DataFrame) -> DataFrame:
    """The main figures of every quarterly edition whose twelve months lie within the months of ``stops``.

    ``neighbourhoods`` lists the city's neighbourhood codes, empty ones
    included. The change from the year before is null where the stops do not
    reach back that far. Later stops never change an edition's row.
    """
    counted = {
        "searches": F.lit(True), "drugs": F.col("object") == "drugs", "weapons": F.col("object") == "weapons",
        "section_60": F.col("legislation") == C.SECTION_60, "no_action": F.col("outcome") == "no further action",
        "known": F.col("outcome") != "unknown"}
    # One row per month and neighbourhood, from the only pass over the stops.
    monthly = store(stops.groupBy("year_month", "neighbourhood_code").agg(
        *(F.count_if(c).alias(name) for name, c in counted.items())), "monthly-counts")
    months = monthly.groupBy("year_month").agg(*(F.sum(c).alias(c) for c in counted))
    now = F.col("age") == 0
    totals = to_windows(months, 2).groupBy("last").agg(
        *(F.sum(F.when(now, F.col(c))).alias(c) for c in counted), F.sum(F.when(~now, F.col("searches"))).alias("previous"))
    hoods = neighbourhoods.select("neighbourhood_code")
    local = to_windows(monthly.select("year_month", "neighbourhood_code", "searches").join(hoods, "neighbourhood_code"), 1)
    position = concentration_position(local.groupBy("last", "neighbourhood_code").agg(F.sum("searches").alias("n")),
                                      ["last"], "n", 0.5)
    out = (editions(months).join(totals, "last", "left").join(position, "last", "left")
           .crossJoin(hoods.agg(F.count("*").alias("n_areas"))))  # one row
    searches = F.coalesce("searches", F.lit(0)).cast("long")
    reaches_back = F.add_months("last", 1 - 2 * MONTHS) >= F.col("first")
    previous = F.coalesce("previous", F.lit(0))
    return out.select(
        edition_code("last").alias("edition"),
        F.add_months("last", 1 - MONTHS).alias("window_start"), F.last_day("last").alias("window_end"),
        searches.alias("searches"), F.when(reaches_back, _ratio(searches - previous, previous)).alias("change"),
        _ratio(F.col("drugs"), searches).alias("drugs_share"), _ratio(F.col("weapons"), searches).alias("weapons_share"),
        F.coalesce("section_60", F.lit(0)).cast("long").alias("section_60"),
        _ratio(F.col("no_action"), F.col("known")).alias("no_action_share"),
        _ratio(F.col("position"), F.col("n_areas")).alias("half_share"))


def backfill_edition_figures(spark: SparkSession, root: str) -> DataFrame:
    """The main figures of every past quarterly edition, on the same terms."""
    return edition_figures(analysis_stops(spark, root), city_neighbourhoods(spark, root))
