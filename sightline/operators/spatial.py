"""Distributed spatial joins on plain coordinate columns.

Spark has no spatial index, and a raw containment predicate between two
tables plans as a nested loop. These operators turn every spatial join into an
equi-join on grid tiles: each polygon is listed under the tiles its bounding box
touches, each point has exactly one tile, and only the few candidate pairs that
share a tile reach the exact geometric test.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sightline.functions import geometry as G

# Tile edge in coordinate units. 0.01 degrees is about 1 km in the city: a
# neighbourhood spans a handful of tiles and a borough about a hundred.
DEFAULT_TILE = 0.01
# Relative offset of the probe points used to detect shared interior.
_OFFSET = 1e-7


def with_edges(areas: DataFrame, geometry: str = "geometry") -> DataFrame:
    """Add the flat edge list and bounding box of each multipolygon."""
    box = G.bbox(F.col(geometry))
    return areas.withColumns({"edges": G.edges(F.col(geometry)), **box})


def tile_index(features: DataFrame, key: str, tile: float = DEFAULT_TILE) -> DataFrame:
    """One row per (feature, tile) for every tile that the feature's bounding box touches."""
    return (
        features.select(
            key,
            F.explode(F.sequence(F.floor(F.col("min_x") / tile), F.floor(F.col("max_x") / tile))).alias("tx"),
            F.floor(F.col("min_y") / tile).alias("ty0"),
            F.floor(F.col("max_y") / tile).alias("ty1"),
        )
        .select(key, "tx", F.explode(F.sequence("ty0", "ty1")).alias("ty"))
    )


def edge_bands(features: DataFrame, key: str, tile: float = DEFAULT_TILE) -> DataFrame:
    """Edges of each feature grouped by the horizontal band (tile row) their y-range spans.

    A horizontal ray from a point can only cross, and the point can only lie
    on, edges whose y-range includes the point's y, and those all sit in the
    point's band. Testing a point against its band's edges instead of the whole
    boundary keeps the exact test short however detailed the polygon is.
    """
    e = features.select(key, F.explode("edges").alias("e"))
    e = e.select(
        key, "e",
        F.explode(F.sequence(F.floor(F.least("e.y1", "e.y2") / tile),
                             F.floor(F.greatest("e.y1", "e.y2") / tile))).alias("ty"),
    )
    return e.groupBy(key, "ty").agg(F.collect_list("e").alias("band_edges"))


def area_index(areas: DataFrame, key: str = "feature_code", tile: float = DEFAULT_TILE
               ) -> tuple[DataFrame, DataFrame]:
    """(tile index, banded edges) of an area table; both are bounded by the boundary data."""
    feats = with_edges(areas)
    attrs = [c for c in areas.columns if c != "geometry"]
    tiles = tile_index(feats, key, tile).join(feats.select(*attrs), key)
    return tiles, edge_bands(feats, key, tile)


def points_in_areas(points: DataFrame, areas: DataFrame, x: str = "longitude", y: str = "latitude",
                    key: str = "feature_code", tile: float = DEFAULT_TILE,
                    index: tuple[DataFrame, DataFrame] | None = None) -> DataFrame:
    """Inner join of points to every area whose closed polygon contains them.

    ``areas`` holds ``key``, ``geometry`` and any attributes to carry along. A
    point on a shared edge pairs with each touching area. Points with a null
    coordinate match nothing. The result has the point columns plus the area
    attributes. Pass distinct points: the cost then grows with the number of
    map locations, not with the number of rows.
    """
    tiles, bands = index if index is not None else area_index(areas, key, tile)
    px, py = F.col(x), F.col(y)
    located = points.where(px.isNotNull() & py.isNotNull()).withColumns({
        "tx": F.floor(px / tile), "ty": F.floor(py / tile),
    })
    cand = located.join(tiles, ["tx", "ty"]).join(bands, [key, "ty"])
    hit = cand.where(G.covers(F.col("band_edges"), px, py))
    return hit.drop("tx", "ty", "band_edges")


def areas_by_tile(areas: DataFrame, key: str = "feature_code", tile: float = DEFAULT_TILE) -> DataFrame:
    """One row per tile with every area that may hold its points: attributes, band edges and their bounding box.

    The table is bounded by the boundary data, however many points are looked up in it.
    """
    tiles, bands = area_index(areas, key, tile)

    def ends(outermost, of_edge, axis: str) -> Column:
        return outermost(F.transform("band_edges", lambda e: of_edge(e[f"{axis}1"], e[f"{axis}2"])))

    box = {"west": ends(F.array_min, F.least, "x"), "east": ends(F.array_max, F.greatest, "x"),
           "south": ends(F.array_min, F.least, "y"), "north": ends(F.array_max, F.greatest, "y")}
    attrs = [c for c in areas.columns if c != "geometry"]
    return tiles.join(bands.withColumns(box), [key, "ty"]).groupBy("tx", "ty").agg(
        F.collect_list(F.struct(*attrs, *box, "band_edges")).alias("near"))


def with_areas(points: DataFrame, by_tile: DataFrame, x: str = "longitude", y: str = "latitude",
               tile: float = DEFAULT_TILE) -> DataFrame:
    """Add ``areas``: an array of the areas whose closed polygon contains the point, or null if its tile has none.

    ``by_tile`` comes from ``areas_by_tile`` and is sent to the points, so that rows neither move nor repeat.
    """
    px, py = F.col(x), F.col(y)

    def holds(area: Column) -> Column:
        return (px.between(area["west"], area["east"]) & py.between(area["south"], area["north"])
                & G.covers(area["band_edges"], px, py))

    near = points.withColumns({"tx": F.floor(px / tile), "ty": F.floor(py / tile)}).join(F.broadcast(by_tile), ["tx", "ty"], "left")
    return near.withColumn("areas", F.filter("near", holds)).drop("tx", "ty", "near")


def edge_tiles(features: DataFrame, key: str, tile: float = DEFAULT_TILE) -> DataFrame:
    """Edges of each feature listed under every tile that their bounding box touches."""
    e = features.select(key, F.explode("edges").alias("e"))
    for axis in "xy":
        low, high = F.least(f"e.{axis}1", f"e.{axis}2"), F.greatest(f"e.{axis}1", f"e.{axis}2")
        e = e.withColumn(f"t{axis}", F.explode(F.sequence(F.floor(low / tile), F.floor(high / tile))))
    return e.groupBy(key, "tx", "ty").agg(F.collect_list("e").alias("tile_edges"))


def _crossing(a: Column, b: Column) -> Column:
    """Whether two segments cross at a single point inside both."""
    def side(e: Column, x: str, y: str, of: Column) -> Column:
        return F.signum((e["x2"] - e["x1"]) * (of[y] - e["y1"]) - (e["y2"] - e["y1"]) * (of[x] - e["x1"]))

    return ((side(a, "x1", "y1", b) * side(a, "x2", "y2", b) < 0) & (side(b, "x1", "y1", a) * side(b, "x2", "y2", a) < 0))


def _probes(features: DataFrame, bands: DataFrame, key: str, tile: float) -> DataFrame:
    """Points that tell where a feature lies: each edge's first end and middle, and a point just inside the middle."""
    e = features.select(key, F.explode("edges").alias("e"))
    mx, my = (F.col("e.x1") + F.col("e.x2")) / 2, (F.col("e.y1") + F.col("e.y2")) / 2
    nx, ny = (F.col("e.y1") - F.col("e.y2")) * _OFFSET, (F.col("e.x2") - F.col("e.x1")) * _OFFSET

    def point(x: Column, y: Column, kind: str) -> Column:
        return F.struct(x.alias("px"), y.alias("py"), F.lit(kind).alias("kind"))

    points = e.select(key, F.inline(F.array(
        point(F.col("e.x1"), F.col("e.y1"), "end"), point(mx, my, "middle"),
        point(mx + nx, my + ny, "beside"), point(mx - nx, my - ny, "beside")))).withColumn("ty", F.floor(F.col("py") / tile))
    beside = (points.where("kind = 'beside'").join(bands, [key, "ty"])
              .where(G.strictly_inside(F.col("band_edges"), F.col("px"), F.col("py"))).drop("band_edges"))
    return points.where("kind != 'beside'").unionByName(beside).withColumn("tx", F.floor(F.col("px") / tile))


def polygon_pairs(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                  tile: float = DEFAULT_TILE) -> DataFrame:
    """Pairs of polygons that share at least one point, with ``overlaps`` for shared interior.

    Two closed polygons meet when edges of both cross or a point of one's
    boundary lies in the other. They overlap when edges cross, or a point of
    one's boundary, or one just inside it, lies strictly inside the other. Edges
    only meet those in their own tile, and points only the edges in their own
    band, so no step compares whole boundaries.
    """
    sides = []
    for areas, key, name in ((left, left_key, "lk"), (right, right_key, "rk")):
        feats = with_edges(areas.select(F.col(key).alias(name), F.col("geometry").alias("geometry")))
        sides.append((feats, name, edge_bands(feats, name, tile)))
    (lf, _, _), (rf, _, _) = sides
    crossed = edge_tiles(lf, "lk", tile).join(edge_tiles(rf, "rk", tile).withColumnRenamed("tile_edges", "others"), ["tx", "ty"])
    found = [crossed.where(F.exists("tile_edges", lambda a: F.exists("others", lambda b: _crossing(a, b))))
             .select("lk", "rk", F.lit(True).alias("overlaps"))]
    for (feats, key, bands), (others, other, other_bands) in (sides, sides[::-1]):
        near = (_probes(feats, bands, key, tile).join(tile_index(others, other, tile), ["tx", "ty"])
                .join(other_bands, [other, "ty"]))
        inside = G.strictly_inside(F.col("band_edges"), F.col("px"), F.col("py"))
        found.append(near.where(inside | (F.col("kind") == "end") & G.covers(F.col("band_edges"), F.col("px"), F.col("py")))
                     .select("lk", "rk", inside.alias("overlaps")))
    return (found[0].unionByName(found[1]).unionByName(found[2]).groupBy("lk", "rk").agg(F.max("overlaps").alias("overlaps"))
            .select(F.col("lk").alias(left_key), F.col("rk").alias(right_key), "overlaps"))
