"""Command units compared with each other and with the whole city."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from sightline import config as C
from sightline.plans.dimensions import borough_population, borough_units
from sightline.plans.rates import null_if_any_null
from sightline.plans.series import city_units
from sightline.plans.summary import is_hit
from sightline.plans.window import window_for
from sightline.sources.tables import read_table


def unit_residents(spark: SparkSession, root: str) -> DataFrame:
    residents = borough_population(read_table(spark, root, "population_sheets")).groupBy("borough").agg(
        F.sum("people").alias("residents"))
    members = borough_units(spark, root).where(F.col("unit").isNotNull())
    return members.join(residents, "borough", "left").groupBy("unit").agg(
        null_if_any_null("residents").alias("residents"))


def unit_peer_rank(spark: SparkSession, root: str, e: int = 3) -> DataFrame:
    """Units ranked against each other by count, rate, object shares and section 60 share."""
    stops, w = window_for(spark, root)
    cur = stops.where(w.current() & F.col("unit").isNotNull())
    units = city_units(spark, root)
    objects = cur.select("object").distinct()
    totals = cur.groupBy("unit").agg(F.count("*").cast("long").alias("searches"),
                                     F.count_if(F.col("legislation") == C.SECTION_60).cast("long").alias("s60"))
    base = units.join(totals, "unit", "left").join(unit_residents(spark, root), "unit", "left").withColumns({
        "searches": F.coalesce("searches", F.lit(0)), "s60": F.coalesce("s60", F.lit(0))})
    scalar = base.select("unit", F.explode(F.array(
        F.struct(F.lit("searches").alias("metric"), F.col("searches").cast("double").alias("value")),
        F.struct(F.lit("rate").alias("metric"),
                 F.when(F.col("residents") > 0, F.col("searches") / (F.col("residents") / 1000)).alias("value")),
        F.struct(F.lit("s60_share").alias("metric"),
                 F.try_divide(F.col("s60").cast("double"), F.col("searches")).alias("value")),
    )).alias("m")).select("unit", "m.metric", "m.value")
    by_obj = cur.groupBy("unit", "object").agg(F.count("*").alias("n"))
    one = F.lit(1).alias("__k")
    grid = base.select("unit", "searches").select("*", one).join(
        objects.agg(F.collect_set("object").alias("objs")).select("*", one), "__k").select(
        "unit", "searches", F.explode("objs").alias("object"))
    shares = grid.join(by_obj, ["unit", "object"], "left").select(
        "unit", F.concat(F.lit("share_"), F.col("object")).alias("metric"),
        F.try_divide(F.coalesce("n", F.lit(0)).cast("double"), F.col("searches")).alias("value"))
    metrics = scalar.unionByName(shares)
    per_metric = W.partitionBy("metric")
    known = F.col("value").isNotNull()
    rank = F.when(known, F.rank().over(per_metric.orderBy(F.desc_nulls_last("value"))))
    n_units = F.count("value").over(per_metric)
    out = metrics.withColumns({"rank": rank, "n_units": n_units.cast("long")})
    return out.select("unit", "metric", "value", "rank", "n_units",
                      F.coalesce(F.col("rank") <= e, F.lit(False)).alias("top"),
                      F.coalesce(F.col("rank") > F.col("n_units") - e, F.lit(False)).alias("bottom"))


def unit_peer_range(spark: SparkSession, root: str) -> DataFrame:
    """Each unit's object shares against the lowest and highest share among the other units."""
    stops, w = window_for(spark, root)
    cur = stops.where(w.current() & F.col("unit").isNotNull())
    totals = cur.groupBy("unit").agg(F.count("*").alias("total"))
    objs = window_for(spark, root)[0].where(w.current()).agg(F.collect_set("object").alias("objs"))
    one = F.lit(1).alias("__k")
    grid = totals.select("*", one).join(objs.select("*", one), "__k").select(
        "unit", "total", F.explode("objs").alias("object"))
    counts = cur.groupBy("unit", "object").agg(F.count("*").alias("n"))
    shares = grid.join(counts, ["unit", "object"], "left").withColumn(
        "share", F.coalesce("n", F.lit(0)) / F.col("total"))
    ordered = W.partitionBy("object").orderBy("unit")
    before = ordered.rowsBetween(W.unboundedPreceding, -1)
    after = ordered.rowsBetween(1, W.unboundedFollowing)

    def leave_one_out(fn, pick) -> Column:
        a, b = fn("share").over(before), fn("share").over(after)
        return F.when(a.isNull(), b).when(b.isNull(), a).otherwise(pick(a, b))

    out = shares.withColumns({"others_min": leave_one_out(F.min, F.least),
                              "others_max": leave_one_out(F.max, F.greatest)})
    pos = (F.when(F.col("share") < F.col("others_min"), F.lit("below"))
           .when(F.col("share") > F.col("others_max"), F.lit("above")).otherwise(F.lit("within")))
    return out.select("unit", "object", "share", "others_min", "others_max", pos.alias("position"))


def hit_rate_gap(diff: Column) -> Column:
    a = F.abs(diff)
    up = diff > 0
    return (F.when(a > 0.05, F.when(up, F.lit("higher")).otherwise(F.lit("lower")))
            .when(a > 0.025, F.when(up, F.lit("slightly higher")).otherwise(F.lit("slightly lower")))
            .when(a > 0.01, F.when(up, F.lit("marginally higher")).otherwise(F.lit("marginally lower")))
            .otherwise(F.lit("about the same")))


def under18_gap(diff: Column) -> Column:
    return F.when(diff > 0.02, F.lit("higher")).when(diff < -0.02, F.lit("lower")).otherwise(F.lit("similar"))


def unit_vs_city(spark: SparkSession, root: str) -> DataFrame:
    """Each unit against the city on hit rate and under-18 share, with the report's wording."""
    stops, w = window_for(spark, root)
    cur = stops.where(w.current())
    person_aged = F.col("type").isin(C.PERSON_TYPES) & F.col("age_range").isNotNull()
    young = person_aged & F.col("age_range").isin("under 10", "10-17")
    aggs = [F.avg(is_hit().cast("double")).alias("hit_rate"),
            F.try_divide(F.count_if(young).cast("double"), F.count_if(person_aged)).alias("under_18")]
    units = cur.where(F.col("unit").isNotNull()).groupBy("unit").agg(*aggs)
    city = cur.agg(*aggs)
    one = F.lit(1).alias("__k")
    both = units.select("*", one).join(city.select(F.col("hit_rate").alias("c_hit"), F.col("under_18").alias("c_u18"),
                                                   one), "__k")
    long = both.select("unit", F.explode(F.array(
        F.struct(F.lit("hit_rate").alias("metric"), F.col("hit_rate").alias("unit_value"),
                 F.col("c_hit").alias("city_value")),
        F.struct(F.lit("under_18").alias("metric"), F.col("under_18").alias("unit_value"),
                 F.col("c_u18").alias("city_value")))).alias("m")).select("unit", "m.*")
    diff = F.col("unit_value") - F.col("city_value")
    long = long.withColumn("diff", diff)
    gap = F.when(F.col("metric") == "hit_rate", hit_rate_gap(F.col("diff"))).otherwise(under18_gap(F.col("diff")))
    rank = F.rank().over(W.partitionBy("metric").orderBy(F.desc_nulls_last("unit_value")))
    return long.select("unit", "metric", "unit_value", "city_value", "diff",
                       F.when(F.col("diff").isNotNull(), gap).alias("gap_class"), rank.alias("rank"))
