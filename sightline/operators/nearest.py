"""Exact nearest-site search on a planar metre grid.

What can be nearest is worked out per grid cell, not per point. A cell finds the
finest grid level at which a site lies in the three by three block around it.
That bounds how far the nearest site of any of its points can be, so the sites
within the bound are all that its points are compared with. Every step is an
equi-join on cells, however far away the nearest site is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from sightline.session import cut_lineage

# Each level doubles the cells' width. With cells of a metre or more, the last one spans any coordinates on Earth.
LEVELS = 26


def _blocks(sites: DataFrame, *columns: str) -> DataFrame:
    """The three by three cells around each site, at every level that a search can ask for."""
    around = F.sequence(F.lit(-1), F.lit(1))
    rows = sites.select("cx", "cy", *columns, F.explode(F.sequence(F.lit(0), F.lit(LEVELS + 2))).alias("level"))
    rows = rows.select("*", F.explode(around).alias("dx")).select("*", F.explode(around).alias("dy"))
    return rows.select("level", (_at_level("cx") + F.col("dx")).alias("bx"), (_at_level("cy") + F.col("dy")).alias("by"),
                       *columns)


def _at_level(cell: str):
    return F.floor(F.col(cell) / F.pow(F.lit(2.0), F.col("level")))


def _possible_sites(cells: DataFrame, sites: DataFrame, cell: float) -> DataFrame:
    """The sites that can be nearest to some place in each cell: cx, cy and the site's columns."""
    taken = _blocks(sites.select("cx", "cy").distinct()).distinct()
    levels = cells.select("cx", "cy", F.explode(F.sequence(F.lit(0), F.lit(LEVELS))).alias("level"))
    found = (levels.withColumns({"bx": _at_level("cx"), "by": _at_level("cy")}).join(taken, ["level", "bx", "by"])
             .groupBy("cx", "cy").agg(F.min("level").alias("level")))
    # A site in the block is at most 2 * sqrt(2) widths away, so the block of cells four times as wide holds the nearest.
    wider = found.withColumn("level", F.col("level") + 2).withColumns({"bx": _at_level("cx"), "by": _at_level("cy")})
    own = [c for c in sites.columns if c not in ("cx", "cy")]
    near = wider.join(_blocks(sites, *own), ["level", "bx", "by"])

    def gaps(c: str, s: str):
        low, high = F.col(c) * cell - F.col(s), (F.col(c) + 1) * cell - F.col(s)
        return F.greatest(low, -high, F.lit(0.0)), F.greatest(F.abs(low), F.abs(high))

    (least_x, most_x), (least_y, most_y) = gaps("cx", "sx"), gaps("cy", "sy")
    bound = F.min(F.hypot(most_x, most_y)).over(W.partitionBy("cx", "cy"))
    # The spare metre keeps ties that rounding would part.
    return near.withColumn("bound", bound).where(F.hypot(least_x, least_y) <= F.col("bound") + 1).select("cx", "cy", *own)


def nearest_site(points: DataFrame, sites: DataFrame, point_key: list[str], x: str = "x", y: str = "y",
                 site_id: str = "site_id", site_x: str = "sx", site_y: str = "sy", cell: float = 2000.0,
                 site_attrs: list[str] | None = None) -> DataFrame:
    """For each point, the nearest site with ties to the lowest ``site_id``.

    Returns ``point_key`` columns, the site's id, attributes and ``distance``.
    ``points`` should hold distinct locations (keyed by ``point_key``). Points and
    sites without coordinates are left out; without sites there are no rows.
    """
    attrs = site_attrs or []

    def located(df: DataFrame, a: str, b: str) -> DataFrame:
        return df.where(F.col(a).isNotNull() & F.col(b).isNotNull() & ~F.isnan(a) & ~F.isnan(b))

    def cells_of(a: str, b: str) -> list:
        return [F.floor(F.col(a) / cell).alias("cx"), F.floor(F.col(b) / cell).alias("cy")]

    s = located(sites, site_x, site_y).select(
        *cells_of(site_x, site_y), F.col(site_x).alias("sx"), F.col(site_y).alias("sy"),
        F.struct(F.col(site_id).alias("id"), *[F.col(a).alias("a_" + a) for a in attrs]).alias("site"))
    # Both the cells and the points themselves are read from the written table.
    p = cut_lineage(located(points, x, y).select(
        F.struct(*point_key).alias("point"), F.col(x).alias("px"), F.col(y).alias("py"), *cells_of(x, y)))
    squared = (F.col("px") - F.col("sx")) ** 2 + (F.col("py") - F.col("sy")) ** 2
    best = (p.join(_possible_sites(p.select("cx", "cy").distinct(), s, cell), ["cx", "cy"])
            .groupBy("point").agg(F.min(F.struct(squared.alias("d2"), "site")).alias("best")))
    return best.select("point.*", F.col("best.site.id").alias(site_id),
                       *[F.col("best.site.a_" + a).alias(a) for a in attrs], F.sqrt("best.d2").alias("distance"))
