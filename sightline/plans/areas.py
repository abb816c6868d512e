"""Area analyses: assigning stops to areas, league tables, concentration and deprivation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from sightline import config as C
from sightline.functions.projection import with_grid
from sightline.operators.nearest import nearest_site
from sightline.operators.spatial import points_in_areas, polygon_pairs
from sightline.plans.composition import weapons_refined
from sightline.plans.dimensions import (borough_units, canonical_station_names, latest_month_columns,
                                        rank_deprivation, recent_ward_violence)
from sightline.plans.prepare import analysis_stops, city_boroughs, distinct_points
from sightline.plans.window import window_for
from sightline.session import materialized, source_state
from sightline.sources.tables import area_table, read_table


def level_features(areas: DataFrame, level: str) -> DataFrame:
    if level == "borough":
        return city_boroughs(areas)
    return areas.where(F.col("level") == level)


def assign_areas(spark: SparkSession, root: str, level: str = "ward", unique: bool = False) -> DataFrame:
    """Left join of stops to every area of one level whose closed polygon holds them."""
    stops = analysis_stops(spark, root)
    feats = level_features(area_table(spark, root), level).select("feature_code", "feature_name", "geometry")
    hits = points_in_areas(distinct_points(stops), feats)
    if unique:
        hits = hits.groupBy("latitude", "longitude").agg(
            F.min(F.struct("feature_code", "feature_name")).alias("f")).select(
            "latitude", "longitude", "f.feature_code", "f.feature_name")
    out = stops.select("date", "latitude", "longitude").join(hits, ["latitude", "longitude"], "left")
    return out.select("date", "latitude", "longitude", "feature_code", "feature_name")


def neighbourhood_borough_pairs(spark: SparkSession, root: str) -> DataFrame:
    areas = area_table(spark, root)
    hoods = areas.where(F.col("level") == "neighbourhood").select("feature_code", "geometry")
    boroughs = city_boroughs(areas).select("feature_code", "geometry")

    def build() -> DataFrame:
        return polygon_pairs(hoods, boroughs, "feature_code", "feature_code").toDF(
            "neighbourhood_code", "borough_code", "overlaps")

    return materialized(spark, source_state(spark, root, "area_boundaries"), "hood_pairs", build)


def neighbourhoods_in_boroughs(spark: SparkSession, root: str) -> DataFrame:
    """Each neighbourhood paired with every city borough it meets, overlap told from touching."""
    return neighbourhood_borough_pairs(spark, root)


def city_neighbourhoods(spark: SparkSession, root: str) -> DataFrame:
    """Neighbourhoods sharing interior with some city borough, each once."""
    return neighbourhood_borough_pairs(spark, root).where("overlaps").select("neighbourhood_code").distinct()


def window_stops(spark: SparkSession, root: str) -> DataFrame:
    stops, w = window_for(spark, root)
    return stops.where(w.current())


def concentration_position(counts: DataFrame, keys: list[str], value: str, threshold: float) -> DataFrame:
    """First position, in descending order of ``value``, whose running share exceeds ``threshold``.

    The ordered window runs over per-area counts (bounded by the number of
    areas), partitioned by ``keys``.
    """
    w = (W.partitionBy(*keys) if keys else W.partitionBy()).orderBy(F.desc(value))
    ranked = counts.withColumns({
        "__pos": F.row_number().over(w),
        "__cum": F.sum(value).over(w.rowsBetween(W.unboundedPreceding, 0)),
        "__tot": F.sum(value).over(W.partitionBy(*keys) if keys else W.partitionBy()),
    })
    return ranked.where(F.col("__cum") / F.col("__tot") > threshold).groupBy(*keys).agg(
        F.min("__pos").cast("long").alias("position"))


def neighbourhood_concentration(spark: SparkSession, root: str, threshold: float = 0.5) -> DataFrame:
    """Smallest share of city neighbourhoods, empty ones included, holding over half of window stops."""
    areas = city_neighbourhoods(spark, root)
    cur = window_stops(spark, root).where(F.col("neighbourhood_code").isNotNull())
    counts = cur.groupBy("neighbourhood_code").agg(F.count("*").cast("long").alias("n"))
    per_area = areas.join(counts, "neighbourhood_code", "left").withColumn("n", F.coalesce("n", F.lit(0)))
    pos = concentration_position(per_area.where(F.col("n") > 0), [], "n", threshold)
    totals = per_area.agg(F.count("*").cast("long").alias("n_areas")).withColumn("__k", F.lit(1)).join(
        cur.agg(F.count("*").cast("long").alias("n_stops")).withColumn("__k", F.lit(1)), "__k")
    out = totals.join(pos.withColumn("__k", F.lit(1)), "__k", "left")
    return out.select("n_areas", "n_stops", F.lit(threshold).alias("threshold"),
                      F.when(F.col("n_stops") > 0, F.col("position")).alias("position"),
                      F.when(F.col("n_stops") > 0, F.col("position") / F.col("n_areas")).alias("share_of_areas"))


def neighbourhood_counts(spark: SparkSession, root: str) -> DataFrame:
    """Window stops per city neighbourhood with its deprivation rank."""
    areas = city_neighbourhoods(spark, root)
    cur = window_stops(spark, root).where(F.col("neighbourhood_code").isNotNull())
    counts = cur.groupBy("neighbourhood_code").agg(F.count("*").cast("long").alias("searches"))
    ranks = rank_deprivation(spark, root).select(F.col("lsoa_code").alias("neighbourhood_code"), "imd_perc")
    out = areas.join(counts, "neighbourhood_code", "left").join(ranks, "neighbourhood_code", "left")
    out = out.withColumn("searches", F.coalesce("searches", F.lit(0)).cast("long"))
    return out.select("neighbourhood_code", "searches", "imd_perc",
                      F.ceil(F.col("imd_perc") * 100).cast("int").alias("imd_percentile"),
                      F.rank().over(W.orderBy(F.desc("searches"))).alias("rank"))


DEPRIVATION_SCOPES = ["drugs", "firearms", "stolen goods", C.WEAPONS_STRICT_S1, C.WEAPONS_STRICT_S60]


def deprivation_share(spark: SparkSession, root: str, cut: int = 50) -> DataFrame:
    """Share of window stops, overall and per main object, in the more deprived neighbourhoods."""
    cur = window_stops(spark, root).where(F.col("neighbourhood_code").isNotNull())
    ranks = rank_deprivation(spark, root).select(F.col("lsoa_code").alias("neighbourhood_code"), "imd_perc")
    rows = cur.join(ranks, "neighbourhood_code", "left")
    strict, _ = weapons_refined(F.col("object"), F.col("legislation"))
    deprived = F.coalesce(F.ceil(F.col("imd_perc") * 100) <= cut, F.lit(False))
    rows = rows.select(strict.alias("scope"), deprived.alias("deprived"))
    counted = rows.where(F.col("scope").isin(DEPRIVATION_SCOPES)).groupBy("scope").agg(
        F.count("*").cast("long").alias("stops"), F.count_if("deprived").cast("long").alias("deprived"))
    scopes = spark.createDataFrame([(s,) for s in DEPRIVATION_SCOPES], "scope string")
    per = scopes.join(counted, "scope", "left").fillna(0, ["stops", "deprived"])
    overall = rows.agg(F.lit("all").alias("scope"), F.count("*").cast("long").alias("stops"),
                       F.count_if("deprived").cast("long").alias("deprived"))
    both = overall.unionByName(per).withColumn("share", F.try_divide(F.col("deprived").cast("double"), F.col("stops")))
    whole = W.partitionBy()
    all_share = F.max(F.when(F.col("scope") == "all", F.col("share"))).over(whole)
    is_obj = F.col("scope") != "all"
    top = F.first(F.when(is_obj, F.col("scope")), ignorenulls=True).over(
        W.orderBy(F.desc(is_obj), F.desc_nulls_last("share"), "scope").rowsBetween(
            W.unboundedPreceding, W.unboundedFollowing))
    top_share = F.max(F.when(F.col("scope") == F.col("top_object"), F.col("share"))).over(whole)
    out = both.withColumns({"concentrated": all_share > 0.55, "top_object": top})
    return out.select("scope", "stops", "deprived", "share", "concentrated", "top_object",
                      F.coalesce(top_share - all_share > 0.03, F.lit(False)).alias("stands_out"))


def section60_borough_pareto(spark: SparkSession, root: str, threshold: float = 0.5) -> DataFrame:
    """Fewest boroughs holding over half of section 60 searches in the window, and those with none."""
    cur = window_stops(spark, root).where(F.col("legislation") == C.SECTION_60)
    counts = cur.where(F.col("borough").isNotNull()).groupBy("borough").agg(F.count("*").cast("long").alias("searches"))
    boroughs = borough_units(spark, root).select("borough")
    per = boroughs.join(counts, "borough", "left").withColumn("searches", F.coalesce("searches", F.lit(0)).cast("long"))
    some = F.col("searches") > 0
    w = W.partitionBy(some).orderBy(F.desc("searches"), "borough")
    share = F.try_divide(F.col("searches").cast("double"), F.sum("searches").over(W.partitionBy()))
    per = per.withColumn("share", F.coalesce(share, F.lit(0.0)))
    cum = F.sum("share").over(w.rowsBetween(W.unboundedPreceding, 0))
    per = per.withColumns({"cum_share": F.when(some, cum), "__prev": F.lag(cum).over(w)})
    in_half = F.when(some, F.col("__prev").isNull() | (F.col("__prev") < threshold)).otherwise(F.lit(False))
    total = cur.agg(F.count("*").cast("long").alias("total_s60"))
    out = per.withColumn("__k", F.lit(1)).join(total.withColumn("__k", F.lit(1)), "__k")
    return out.select("borough", "searches", "share", "cum_share", in_half.alias("in_half"), (~some).alias("none"),
                      "total_s60")


def borough_league(spark: SparkSession, root: str) -> DataFrame:
    """Boroughs ranked by window stops with monthly averages and top and bottom three."""
    stops, w = window_for(spark, root)
    counts = stops.where(w.current() & F.col("borough").isNotNull()).groupBy("borough").agg(
        F.count("*").cast("long").alias("searches"))
    per = borough_units(spark, root).select("borough").join(counts, "borough", "left").withColumn(
        "searches", F.coalesce("searches", F.lit(0)).cast("long"))
    rank = F.row_number().over(W.orderBy(F.desc("searches"), "borough"))
    n = F.count("*").over(W.partitionBy())
    out = per.withColumns({"rank": rank, "__n": n})
    return out.select("borough", "searches", (F.col("searches") / float(w.months)).alias("per_month"), "rank",
                      (F.col("rank") <= 3).alias("top3"), (F.col("rank") > F.col("__n") - 3).alias("bottom3"))


def city_wards(spark: SparkSession, root: str) -> DataFrame:
    areas = area_table(spark, root)
    return areas.where((F.col("level") == "ward") & F.startswith("parent_code", F.lit(C.CITY_BOROUGH_PREFIX))).select(
        F.col("feature_code").alias("ward_code"), F.col("feature_name").alias("ward_name"),
        F.col("parent_name").alias("borough"))


def ward_league(spark: SparkSession, root: str) -> DataFrame:
    """City wards ranked by window stops, flagging the top ten and top twenty."""
    stops, w = window_for(spark, root)
    counts = stops.where(w.current() & F.col("ward_code").isNotNull()).groupBy("ward_code").agg(
        F.count("*").cast("long").alias("searches"))
    per = city_wards(spark, root).join(counts, "ward_code", "left").withColumn(
        "searches", F.coalesce("searches", F.lit(0)).cast("long"))
    rank = F.row_number().over(W.orderBy(F.desc("searches"), "borough", "ward_name", "ward_code"))
    out = per.withColumn("rank", rank)
    return out.select("ward_code", "ward_name", "borough", "searches",
                      (F.col("searches") / float(w.months)).alias("per_month"), "rank",
                      (F.col("rank") <= 10).alias("top10"), (F.col("rank") <= 20).alias("top20"))


def ward_weapons_searches_vs_violence(spark: SparkSession, root: str) -> DataFrame:
    """Each ward's part of weapons searches against its part of recorded violence, over the latest three months of crime.

    A ratio above 1 means more searches than violence there suggests. Wards are
    matched by code alone, because their names repeat between boroughs.
    """
    months = latest_month_columns(read_table(spark, root, "ward_crime"))
    searches = analysis_stops(spark, root).where((F.col("object") == "weapons") & F.col("year_month").isin(list(months.values())))
    counts = searches.groupBy("ward_code").agg(F.count("*").alias("searches"))
    crimes = recent_ward_violence(spark, root).groupBy("ward_code").agg(F.sum("crimes").alias("crimes"))
    wards = city_wards(spark, root).join(counts, "ward_code", "left").join(crimes, "ward_code", "left").fillna(0, ["searches", "crimes"])
    everywhere = W.partitionBy()  # one row per ward

    def share(n: str) -> Column:
        return F.try_divide(F.col(n).cast("double"), F.sum(n).over(everywhere))

    out = wards.withColumns({"search_share": share("searches"), "crime_share": share("crimes")}).withColumn(
        "ratio", F.try_divide("search_share", "crime_share"))
    rank = F.when(F.col("ratio").isNotNull(), F.row_number().over(W.orderBy(F.desc_nulls_last("ratio"), "ward_code")))
    return out.select("ward_code", "ward_name", "borough", "searches", "crimes", "search_share", "crime_share", "ratio",
                      rank.alias("rank"))


def top_ward_equivalents(spark: SparkSession, root: str) -> DataFrame:
    """The busiest ward against boroughs with fewer stops, or the quietest wards that add up below it."""
    wards = ward_league(spark, root)
    boroughs = borough_league(spark, root)
    top = wards.where(F.col("rank") == 1).select(F.col("ward_code").alias("top_ward_code"),
                                                 F.col("searches").alias("top_ward_searches"))
    one = F.lit(1).alias("__k")
    below = boroughs.select("*", one).join(top.select("*", one), "__k").where(
        F.col("searches") < F.col("top_ward_searches")).agg(
        F.sort_array(F.collect_list("borough")).alias("boroughs_below"))
    asc = W.orderBy("searches", "ward_code").rowsBetween(W.unboundedPreceding, 0)
    quiet = wards.withColumn("__cum", F.sum("searches").over(asc)).select("*", one).join(top.select("*", one), "__k") \
        .agg(F.count_if(F.col("__cum") < F.col("top_ward_searches")).cast("long").alias("quiet"))
    out = top.select("*", one).join(below.select("*", one), "__k").join(quiet.select("*", one), "__k")
    n_below = F.size(F.coalesce("boroughs_below", F.array().cast("array<string>"))).cast("long")
    return out.select("top_ward_code", "top_ward_searches", n_below.alias("n_boroughs_below"),
                      F.coalesce("boroughs_below", F.array().cast("array<string>")).alias("boroughs_below"),
                      F.when(n_below == 0, F.col("quiet")).alias("quiet_wards"))


def areas_without_events(spark: SparkSession, root: str, level: str = "borough",
                         predicate: Column | None = None) -> DataFrame:
    """City areas of a level with no window stop matching the predicate (section 60 by default)."""
    pred = predicate if predicate is not None else (F.col("legislation") == C.SECTION_60)
    cur = window_stops(spark, root).where(F.coalesce(pred, F.lit(False)))
    if level == "borough":
        areas = city_boroughs(area_table(spark, root)).select(F.col("feature_code").alias("area_code"),
                                                              F.col("feature_name").alias("area_name"))
        hit = cur.select(F.col("borough_code").alias("area_code")).where(F.col("area_code").isNotNull()).distinct()
    else:
        areas = city_wards(spark, root).select(F.col("ward_code").alias("area_code"),
                                               F.col("ward_name").alias("area_name"))
        hit = cur.select(F.col("ward_code").alias("area_code")).where(F.col("area_code").isNotNull()).distinct()
    return areas.join(hit, "area_code", "left_anti").distinct()


def projected_stations(spark: SparkSession, root: str) -> DataFrame:
    st = canonical_station_names(spark, root)
    return with_grid(st, "longitude", "latitude", "sx", "sy").select("osm_id", "name", "sx", "sy")


def nearest_station(spark: SparkSession, root: str) -> DataFrame:
    """Nearest railway station to each located stop, by straight-line grid distance."""
    stops = analysis_stops(spark, root)
    pts = with_grid(distinct_points(stops), "longitude", "latitude", "x", "y")
    near = nearest_site(pts, projected_stations(spark, root), ["latitude", "longitude"], site_id="osm_id",
                        site_attrs=["name"])
    located = stops.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        "date", "latitude", "longitude")
    out = located.join(near, ["latitude", "longitude"])
    return out.select("date", "latitude", "longitude", "osm_id", "name", F.col("distance").alias("distance_m"))


def project_to_grid(spark: SparkSession, root: str) -> DataFrame:
    """National Grid easting and northing for every stop with coordinates."""
    stops = analysis_stops(spark, root).select("latitude", "longitude")
    return with_grid(stops).select("latitude", "longitude", "easting", "northing")


def approx_distinct_locations(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct map points of stops per borough and month (HyperLogLog++)."""
    stops = analysis_stops(spark, root).where(
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull() & F.col("borough").isNotNull())
    agg = stops.groupBy("borough", "year_month").agg(
        F.count("*").cast("long").alias("n_stops"),
        F.approx_count_distinct(F.struct("latitude", "longitude"), rsd).cast("long").alias("est"))
    return agg.select("borough", "year_month", "n_stops", F.least("est", "n_stops").alias("distinct_locations"))


def approx_ward_count_quantiles(spark: SparkSession, root: str, probs: tuple[float, ...] = (0.5, 0.9, 0.99),
                                accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of weekly stops per city ward, zero weeks included."""
    from sightline.functions.dates import week_start

    stops = analysis_stops(spark, root)
    wk = week_start(F.col("date"), "monday")
    counts = stops.where(F.col("ward_code").isNotNull()).groupBy("ward_code", wk.alias("week")).agg(
        F.count("*").cast("long").alias("n"))
    span = stops.agg(F.min(wk).alias("first"), F.max(wk).alias("last"))
    wards = city_wards(spark, root).select("ward_code")
    one = F.lit(1).alias("__k")
    grid = wards.select("*", one).join(span.select("*", one), "__k").select(
        "ward_code", F.explode(F.sequence("first", "last", F.expr("interval 1 week"))).alias("week"))
    values = grid.join(counts, ["ward_code", "week"], "left").withColumn("n", F.coalesce("n", F.lit(0)))
    q = values.agg(F.percentile_approx("n", list(probs), accuracy).alias("qs"), F.count("*").cast("long").alias("N"))
    out = q.select(F.posexplode("qs").alias("i", "value"), "N")
    probs_arr = F.array(*[F.lit(float(p)) for p in probs])
    return out.select(F.element_at(probs_arr, F.col("i") + 1).alias("p"), F.col("value").cast("long").alias("value"),
                      F.col("N").alias("n_values"))


def approx_neighbourhood_concentration(spark: SparkSession, root: str, threshold: float = 0.5) -> DataFrame:
    """Spatial concentration per command unit and month over the full history.

    Computed exactly: per-area counts are ranked within each (unit, month)
    partition, which is bounded by the unit's number of neighbourhoods.
    """
    pairs = neighbourhood_borough_pairs(spark, root).where("overlaps")
    members = borough_units(spark, root).where(F.col("unit").isNotNull())
    unit_areas = pairs.join(members, "borough_code").select("unit", "neighbourhood_code").distinct()
    n_areas = unit_areas.groupBy("unit").agg(F.count("*").cast("long").alias("n_areas"))
    stops = analysis_stops(spark, root).where(F.col("unit").isNotNull() & F.col("neighbourhood_code").isNotNull())
    counts = stops.groupBy("unit", "year_month", "neighbourhood_code").agg(F.count("*").cast("long").alias("n"))
    totals = counts.groupBy("unit", "year_month").agg(F.sum("n").cast("long").alias("n_stops"))
    pos = concentration_position(counts, ["unit", "year_month"], "n", threshold)
    out = totals.join(pos, ["unit", "year_month"], "left").join(n_areas, "unit", "left")
    return out.select("unit", "year_month", "n_areas", "n_stops",
                      F.try_divide(F.col("position").cast("double"), F.col("n_areas")).alias("share_of_areas"))
