"""Hotspot analysis on a hexagonal grid over the city: counts, Gi*, density and labels."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from sightline import config as C
from sightline.functions.projection import degrees, with_grid
from sightline.operators import hexgrid as H
from sightline.operators.nearest import nearest_site
from sightline.operators.spatial import points_in_areas
from sightline.plans import backfill
from sightline.plans.areas import projected_stations, window_stops
from sightline.plans.dimensions import borough_units
from sightline.plans.prepare import analysis_stops, city_boroughs
from sightline.session import cut_lineage, materialized, source_state, store
from sightline.sources.tables import area_table

CITY_SIZE = 750.0
UNIT_SIZE = 250.0


def project_geometry(areas: DataFrame, key: str = "feature_code") -> DataFrame:
    """Project every vertex of each multipolygon to the National Grid, keeping order."""
    v = areas.select(key, F.posexplode("geometry").alias("pi", "part"))
    v = v.select(key, "pi", F.posexplode("part").alias("ri", "ring"))
    v = v.select(key, "pi", "ri", F.posexplode("ring").alias("vi", "p"))
    v = with_grid(v.select(key, "pi", "ri", "vi", F.col("p.x").alias("lon"), F.col("p.y").alias("lat")),
                  "lon", "lat", "gx", "gy")
    rings = v.groupBy(key, "pi", "ri").agg(F.sort_array(F.collect_list(F.struct("vi", "gx", "gy"))).alias("pts"))
    rings = rings.select(key, "pi", "ri", F.transform("pts", lambda p: F.struct(p["gx"].alias("x"), p["gy"].alias("y")))
                         .alias("ring"))
    parts = rings.groupBy(key, "pi").agg(F.sort_array(F.collect_list(F.struct("ri", "ring"))).alias("rs"))
    parts = parts.select(key, "pi", F.transform("rs", lambda r: r["ring"]).alias("part"))
    geoms = parts.groupBy(key).agg(F.sort_array(F.collect_list(F.struct("pi", "part"))).alias("ps"))
    return geoms.select(key, F.transform("ps", lambda p: p["part"]).alias("geometry"))


def projected_boroughs(spark: SparkSession, root: str) -> DataFrame:
    """City borough polygons on the metre grid, built once per session."""
    b = city_boroughs(area_table(spark, root)).select("feature_code", "feature_name", "geometry")

    def build() -> DataFrame:
        return project_geometry(b).join(b.select("feature_code", "feature_name"), "feature_code")

    return materialized(spark, source_state(spark, root, "area_boundaries"), "grid_boroughs", build)


def city_cells(spark: SparkSession, root: str, size: float = CITY_SIZE, origin: tuple[float, float] = (0.0, 0.0)
               ) -> DataFrame:
    regions = projected_boroughs(spark, root)
    return materialized(spark, (*source_state(spark, root, "area_boundaries"), size, origin), "hex_cells",
                        lambda: H.grid_cover(regions, size, origin[0], origin[1]))


def hex_grid_cover(spark: SparkSession, root: str, size: float = CITY_SIZE,
                   origin: tuple[float, float] = (0.0, 0.0)) -> DataFrame:
    """Hexagonal cells of the metre grid that meet the city."""
    return city_cells(spark, root, size, origin)


def city_points(spark: SparkSession, root: str) -> DataFrame:
    """The number ``n`` of window stops inside the city by object and grid point, written once per session.

    Stops are counted by map point before anything else, so that only counts are
    projected, and every count, Gi* and density job of the session reads them.
    """
    def build() -> DataFrame:
        inside = window_stops(spark, root).where(F.col("borough").isNotNull())
        counts = inside.groupBy("object", "latitude", "longitude").agg(F.count("*").alias("n"))
        return with_grid(counts, "longitude", "latitude", "x", "y").select("object", "x", "y", "n")

    return materialized(spark, source_state(spark, root, "stop_records", "area_boundaries", "area_units"), "city_points", build)


def hex_cell_counts(spark: SparkSession, root: str, size: float = CITY_SIZE) -> DataFrame:
    """Window stops per covered cell, empty cells included."""
    return H.cell_counts(city_points(spark, root), city_cells(spark, root, size), size, n="n")


def hex_neighbours(spark: SparkSession, root: str, size: float = CITY_SIZE) -> DataFrame:
    """Distance-band neighbour list of covered cells, each cell with itself."""
    return H.neighbours(city_cells(spark, root, size))


def getis_ord_hotspots(spark: SparkSession, root: str, size: float = CITY_SIZE, alpha: float = 0.05,
                       adjust: str = "none") -> DataFrame:
    """Gi* z-score, p-value and hotspot flag of every covered cell."""
    cells = city_cells(spark, root, size)
    counts = H.cell_counts(city_points(spark, root), cells, size, n="n")
    return H.getis_ord(counts, H.neighbours(cells), alpha=alpha, adjust=adjust)


def kernel_density_cells(spark: SparkSession, root: str, size: float = CITY_SIZE,
                         bandwidth: float | None = None) -> DataFrame:
    """Quartic kernel density of window stops at every covered cell centre."""
    return H.kernel_density(city_points(spark, root), city_cells(spark, root, size), size, bandwidth, n="n")


def _label(rank_col) -> F.Column:
    return F.concat(H.ordinal(rank_col), F.lit(". "), F.col("name"))


def hotspot_table(spark: SparkSession, root: str, size: float, keys: list[str], points: DataFrame,
                  groups: DataFrame | None = None) -> DataFrame:
    cells = city_cells(spark, root, size)
    counts = H.cell_counts(points, cells, size, keys, groups, n="n")
    gi = H.getis_ord(counts, H.neighbours(cells), keys)
    dens = H.kernel_density(points, cells, size, keys=keys, groups=groups, n="n")
    return gi.join(dens, [*keys, "cell_id"]).join(cells.select("cell_id", "x", "y"), "cell_id")


def city_hotspots(spark: SparkSession, root: str, size: float) -> DataFrame:
    """Counts, Gi* and density of every covered cell, written once per session and cell size."""
    state = source_state(spark, root, "stop_records", "area_boundaries", "area_units")
    return materialized(spark, (*state, size), "city_hotspots",
                        lambda: hotspot_table(spark, root, size, [], city_points(spark, root)))


def name_cells(spark: SparkSession, root: str, cells: DataFrame) -> DataFrame:
    """Nearest station (canonical name) to each cell centre."""
    centres = cells.select("cell_id", "x", "y").distinct()
    return nearest_site(centres, projected_stations(spark, root), ["cell_id"], site_id="osm_id", site_attrs=["name"])


def label_hotspots(spark: SparkSession, root: str, pool: int = 50, k: int = 12, size: float = CITY_SIZE
                   ) -> DataFrame:
    """The city's top hotspots by density, named after their nearest station, one per name."""
    table = city_hotspots(spark, root, size)
    return labelled(spark, root, table, [], pool, k)


def labelled(spark: SparkSession, root: str, table: DataFrame, keys: list[str], pool: int, k: int,
             min_pct_rank: float | None = None) -> DataFrame:
    part = W.partitionBy(*keys) if keys else W.partitionBy()
    order = [F.desc("density"), "cell_id"]
    hot = table.where(F.coalesce("hotspot", F.lit(False)))
    if min_pct_rank is not None:
        hot = hot.withColumn("pct_rank", F.percent_rank().over(part.orderBy("density")))
    pooled = hot.withColumn("__p", F.row_number().over(part.orderBy(*order))).where(F.col("__p") <= pool)
    named = pooled.join(name_cells(spark, root, pooled), "cell_id")
    first = named.withColumn("__n", F.row_number().over(
        (W.partitionBy(*keys, "name")).orderBy("__p"))).where(F.col("__n") == 1)
    if min_pct_rank is not None:
        first = first.where(F.col("pct_rank") >= min_pct_rank)
    top = first.withColumn("rank", F.row_number().over(part.orderBy("__p"))).where(F.col("rank") <= k)
    return top.withColumn("label", _label(F.col("rank"))).drop("__p", "__n")


def label_output(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.select(*keys, "rank", "cell_id", "density", "gistar", "osm_id", "name", "label", "x", "y")


def label_hotspots_query(spark: SparkSession, root: str, pool: int = 50, k: int = 12) -> DataFrame:
    return label_output(label_hotspots(spark, root, pool, k), [])


def hotspots_by_unit(spark: SparkSession, root: str, size: float = UNIT_SIZE, pool: int = 50, k: int = 10,
                     min_pct_rank: float = 0.5) -> DataFrame:
    """Hotspots of every command unit on a fine grid, named after stations."""
    table = city_hotspots(spark, root, size)
    centres = table.where(F.coalesce("hotspot", F.lit(False))).select("cell_id", "x", "y")
    inside = points_in_areas(centres, projected_boroughs(spark, root).select("feature_code", "geometry"),
                             x="x", y="y", tile=1000.0)
    units = borough_units(spark, root).where(F.col("unit").isNotNull()).select(
        F.col("borough_code").alias("feature_code"), "unit")
    cell_units = inside.join(units, "feature_code").select("cell_id", "unit").distinct()
    per_unit = table.join(cell_units, "cell_id")
    out = labelled(spark, root, per_unit, ["unit"], pool, k, min_pct_rank)
    return out.select("unit", "rank", "cell_id", "density", "pct_rank", "osm_id", "name", "label")


def hotspots_by_object(spark: SparkSession, root: str, objects: tuple[str, ...] = tuple(C.MAIN_OBJECTS),
                       size: float = CITY_SIZE, pool: int = 50, k: int = 12) -> DataFrame:
    """The city hotspot analysis repeated for each main search object on the same grid."""
    pts = city_points(spark, root).where(F.col("object").isin(list(objects)))
    groups = spark.createDataFrame([(o,) for o in objects], "object string")
    # One row per cell and object; labelling reads it several times.
    table = cut_lineage(hotspot_table(spark, root, size, ["object"], pts, groups))
    out = labelled(spark, root, table, ["object"], pool, k)
    return out.select("object", "rank", "cell_id", "density", "gistar", "osm_id", "name", "label")


def hotspot_map_layer(spark: SparkSession, root: str, size: float = CITY_SIZE) -> DataFrame:
    """Every covered cell's centre and outline in WGS84 degrees, with its counts, density, Gi* and label.

    The outline runs anticlockwise from the northern corner and closes. The
    analysis runs once; labels and values come from the same table.
    """
    table = city_hotspots(spark, root, size)
    labels = labelled(spark, root, table, [], pool=50, k=12).select("cell_id", "label")
    reach = size / H.SQRT3
    corners = [degrees(F.col("x") + reach * math.cos(math.radians(a)), F.col("y") + reach * math.sin(math.radians(a)))
               for a in (90, 150, 210, 270, 330, 30)]
    placed = table.select("cell_id", "searches", "density", "gistar", "hotspot", degrees("x", "y").alias("centre"),
                          F.array(*corners, corners[0]).alias("outline"))
    return placed.join(labels, "cell_id", "left").select(
        "cell_id", "centre.longitude", "centre.latitude", "outline", "searches", "density", "gistar", "hotspot", "label")


def edition_hotspots(stops: DataFrame, cells: DataFrame, size: float = CITY_SIZE) -> DataFrame:
    """The cells that were hotspots in each quarterly edition, by the edition's own twelve months: last, latest, cell_id.

    ``latest`` ends the latest edition of all. Stops are read once and counted
    by month and map point; each month's counts then go to the editions that
    hold it.
    """
    place = ["latitude", "longitude"]
    spots = store(stops.groupBy("year_month", *place, F.col("borough").isNotNull().alias("inside")).agg(
        F.count("*").alias("n")), "monthly-spots")
    editions = backfill.editions(spots).select("last")
    inside = spots.where("inside")
    located = H.assign_cells(with_grid(inside.select(*place).distinct(), "longitude", "latitude", "x", "y"), size)
    monthly = inside.join(located.select(*place, "q", "r"), place).groupBy("year_month", "q", "r").agg(F.sum("n").alias("n"))
    counts = backfill.to_windows(monthly, 1).groupBy("last", "q", "r").agg(F.sum("n").alias("searches"))
    # One row per edition and cell, read several times.
    filled = store(H.fill_cells(counts, cells, ["last"], editions), "edition-cells")
    hot = H.getis_ord(filled, H.neighbours(cells), ["last"]).where("hotspot").select("last", "cell_id")
    return hot.crossJoin(editions.agg(F.max("last").alias("latest")))  # one row


def hotspot_history(spark: SparkSession, root: str, size: float = CITY_SIZE) -> DataFrame:
    """Every cell that was a hotspot in some past edition, as new, lasting, returned or ended, with its nearest station."""
    cells = city_cells(spark, root, size)
    age = F.months_between("latest", "last")
    history = store(edition_hotspots(analysis_stops(spark, root), cells, size).groupBy("cell_id").agg(
        F.min("last").alias("first"), F.max("last").alias("last"), F.count("*").alias("editions"),
        F.max(age == 0).alias("now"), F.max(age == 3).alias("before")), "hotspot-history")
    status = (F.when(~F.col("now"), "ended").when(F.col("before"), "lasting")
              .when(F.col("editions") > 1, "returned").otherwise("new"))
    names = name_cells(spark, root, history.join(cells, "cell_id")).select("cell_id", F.col("name").alias("place"))
    return history.join(names, "cell_id", "left").select(
        "cell_id", "place", backfill.edition_code("first").alias("first_edition"),
        backfill.edition_code("last").alias("last_edition"), "editions", status.alias("status"))
