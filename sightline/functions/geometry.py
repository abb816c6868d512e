"""Planar geometry on coordinate columns.

Geometry is a multipolygon column: an array of polygons, each an array of
rings, each an array of ``struct<x, y>`` points with the closing point kept.
Ring 0 of a polygon is its shell and later rings are holes. Everything here is
a native column expression (higher-order functions over the arrays), so the
work stays in the JVM and scales with the number of rows it is applied to.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

POINT = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])
RING = T.ArrayType(POINT)
POLYGON = T.ArrayType(RING)
MULTIPOLYGON = T.ArrayType(POLYGON)

EDGE = T.StructType([
    T.StructField("x1", T.DoubleType()), T.StructField("y1", T.DoubleType()),
    T.StructField("x2", T.DoubleType()), T.StructField("y2", T.DoubleType()),
])

_POLYGON_JSON = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("coordinates", T.ArrayType(T.ArrayType(T.ArrayType(T.DoubleType())))),
])
_MULTI_JSON = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("coordinates", T.ArrayType(T.ArrayType(T.ArrayType(T.ArrayType(T.DoubleType()))))),
])

# Tolerance of the on-edge test, relative to the edge's extent; far below the
# precision of any published coordinate.
EDGE_TOLERANCE = 1e-12
# A few units in the last place of a double.
ROUNDING = 1e-15


def _ring_points(ring: Column) -> Column:
    return F.transform(ring, lambda p: F.struct(p[0].alias("x"), p[1].alias("y")))


def parse_geojson(geometry_type: Column, geometry: Column) -> Column:
    """GeoJSON Polygon or MultiPolygon text to a multipolygon of point structs.

    A Polygon becomes a multipolygon of one part; other types give null.
    """
    poly = F.from_json(geometry, _POLYGON_JSON)["coordinates"]
    multi = F.from_json(geometry, _MULTI_JSON)["coordinates"]
    as_multi = F.when(geometry_type == "Polygon", F.array(poly)).when(
        geometry_type == "MultiPolygon", multi
    )
    return F.transform(as_multi, lambda part: F.transform(part, _ring_points)).cast(MULTIPOLYGON)


def n_parts(geom: Column) -> Column:
    return F.size(geom).cast("long")


def n_rings(geom: Column) -> Column:
    return F.aggregate(geom, F.lit(0).cast("long"), lambda acc, part: acc + F.size(part))


def n_points(geom: Column) -> Column:
    return F.aggregate(
        F.flatten(geom), F.lit(0).cast("long"), lambda acc, ring: acc + F.size(ring)
    )


def ring_edges(ring: Column) -> Column:
    """Consecutive vertex pairs of a closed ring."""
    return F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(ring) - 1, F.lit(1))),
        lambda i: F.struct(
            ring[i - 1]["x"].alias("x1"), ring[i - 1]["y"].alias("y1"),
            ring[i]["x"].alias("x2"), ring[i]["y"].alias("y2"),
        ),
    )


def edges(geom: Column) -> Column:
    """Every edge of every ring of every part, as one array."""
    return F.flatten(F.transform(F.flatten(geom), ring_edges))


def _on_edge(px: Column, py: Column):
    def test(e: Column) -> Column:
        dx = e["x2"] - e["x1"]
        dy = e["y2"] - e["y1"]
        cross = dx * (py - e["y1"]) - dy * (px - e["x1"])
        length = F.abs(dx) + F.abs(dy)
        # Coordinates are rounded in proportion to their size, however short the edge.
        slack = F.greatest(F.lit(EDGE_TOLERANCE) * length, F.lit(ROUNDING) * (F.abs(px) + F.abs(py)))
        return (
            (px >= F.least(e["x1"], e["x2"])) & (px <= F.greatest(e["x1"], e["x2"]))
            & (py >= F.least(e["y1"], e["y2"])) & (py <= F.greatest(e["y1"], e["y2"]))
            & (F.abs(cross) <= slack * length)
        )
    return test


def on_boundary(edge_list: Column, px: Column, py: Column) -> Column:
    """True when the point lies on any edge or vertex."""
    return F.exists(edge_list, _on_edge(px, py))


def crossings(edge_list: Column, px: Column, py: Column) -> Column:
    """Number of edges crossed by the ray from the point towards +x."""
    def crosses(e: Column) -> Column:
        straddles = (e["y1"] > py) != (e["y2"] > py)
        x_at = e["x1"] + (py - e["y1"]) * (e["x2"] - e["x1"]) / (e["y2"] - e["y1"])
        return straddles & (px < x_at)
    return F.size(F.filter(edge_list, crosses))


def covers(edge_list: Column, px: Column, py: Column) -> Column:
    """Closed containment: interior, or any shell or hole edge, but not inside a hole.

    Even-odd parity over all rings of all parts, plus an exact on-edge test.
    """
    return on_boundary(edge_list, px, py) | ((crossings(edge_list, px, py) % 2) == 1)


def strictly_inside(edge_list: Column, px: Column, py: Column) -> Column:
    return (~on_boundary(edge_list, px, py)) & ((crossings(edge_list, px, py) % 2) == 1)


def ring_signed_area(ring: Column) -> Column:
    """Shoelace signed area of one ring."""
    return F.aggregate(
        ring_edges(ring), F.lit(0.0),
        lambda acc, e: acc + (e["x1"] * e["y2"] - e["x2"] * e["y1"]),
    ) / 2.0


def _ring_moment(ring: Column, axis: str) -> Column:
    def term(acc, e):
        cross = e["x1"] * e["y2"] - e["x2"] * e["y1"]
        return acc + (e[f"{axis}1"] + e[f"{axis}2"]) * cross
    return F.aggregate(ring_edges(ring), F.lit(0.0), term) / 6.0


def _oriented(part: Column, f) -> Column:
    """Sum a per-ring quantity over a polygon: the shell counts positive, holes negative.

    Rings are normalised by the sign of their own area, so either winding works.
    """
    return F.aggregate(
        F.transform(part, lambda ring, i: F.struct(ring.alias("r"), i.alias("i"))),
        F.lit(0.0),
        lambda acc, ri: acc + F.when(ri["i"] == 0, F.lit(1.0)).otherwise(F.lit(-1.0))
        * F.signum(ring_signed_area(ri["r"])) * f(ri["r"]),
    )


def area(geom: Column) -> Column:
    """Planar area: shells minus holes, summed over parts."""
    return F.aggregate(geom, F.lit(0.0), lambda acc, part: acc + _oriented(part, ring_signed_area))


def centroid_x(geom: Column) -> Column:
    moment = F.aggregate(geom, F.lit(0.0), lambda acc, part: acc + _oriented(part, lambda r: _ring_moment(r, "x")))
    return moment / area(geom)


def centroid_y(geom: Column) -> Column:
    moment = F.aggregate(geom, F.lit(0.0), lambda acc, part: acc + _oriented(part, lambda r: _ring_moment(r, "y")))
    return moment / area(geom)


def vertices(geom: Column) -> Column:
    return F.flatten(F.flatten(geom))


def bbox(geom: Column) -> dict[str, Column]:
    pts = vertices(geom)
    xs = F.transform(pts, lambda p: p["x"])
    ys = F.transform(pts, lambda p: p["y"])
    return {
        "min_x": F.array_min(xs), "min_y": F.array_min(ys),
        "max_x": F.array_max(xs), "max_y": F.array_max(ys),
    }
