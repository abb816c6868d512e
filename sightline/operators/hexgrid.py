"""Hexagonal grids, cell counts, neighbour lists, Getis-Ord Gi* and kernel density.

Cells are pointy-top hexagons with integer axial coordinates (q, r); cell
(q, r) is centred at x = x0 + s (q + r / 2), y = y0 + s r sqrt(3) / 2, so that
neighbouring centres are s apart. Every step is arithmetic on cell ids plus
equi-joins on (q, r): points find their cell by rounding, neighbours are seven
fixed offsets, and kernel density explodes each (pre-aggregated) location to
the few cells within reach. Optional ``keys`` repeat the whole analysis per
group (for example per search object) in the same jobs.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sightline.functions.stats import normal_two_sided_p
from sightline.operators.spatial import polygon_pairs

SQRT3 = math.sqrt(3.0)
AXIAL_NEIGHBOURS = [(0, 0), (1, 0), (-1, 0), (0, 1), (0, -1), (1, -1), (-1, 1)]


def centre(q: Column, r: Column, size: float, x0: float = 0.0, y0: float = 0.0) -> tuple[Column, Column]:
    return (F.lit(x0) + size * (q + r / 2.0)), (F.lit(y0) + size * r * (SQRT3 / 2.0))


def cell_id(q: Column, r: Column) -> Column:
    return F.concat_ws(":", q.cast("string"), r.cast("string"))


def hexagon(cx: Column, cy: Column, size: float) -> Column:
    """The closed hexagon of a cell as a one-part multipolygon."""
    rad = size / SQRT3
    pts = [F.struct((cx + rad * math.cos(math.radians(a))).alias("x"), (cy + rad * math.sin(math.radians(a))).alias("y"))
           for a in (30, 90, 150, 210, 270, 330, 30)]
    return F.array(F.array(F.array(*pts)))


def candidate_cells(regions: DataFrame, size: float, x0: float = 0.0, y0: float = 0.0) -> DataFrame:
    """Every cell whose centre lies within one cell of a region's bounding box."""
    pts = regions.select(F.explode(F.flatten(F.flatten("geometry"))).alias("p"))
    box = pts.agg(F.min("p.x").alias("minx"), F.max("p.x").alias("maxx"),
                  F.min("p.y").alias("miny"), F.max("p.y").alias("maxy"))
    h = size * SQRT3 / 2.0
    rows = box.select(
        "minx", "maxx",
        F.explode(F.sequence(F.floor((F.col("miny") - y0) / h) - 1, F.ceil((F.col("maxy") - y0) / h) + 1)).alias("r"))
    rows = rows.select(
        "r", F.explode(F.sequence(F.floor((F.col("minx") - x0) / size - F.col("r") / 2.0) - 1,
                                  F.ceil((F.col("maxx") - x0) / size - F.col("r") / 2.0) + 1)).alias("q"))
    return rows.select("q", "r")


def grid_cover(regions: DataFrame, size: float, x0: float = 0.0, y0: float = 0.0) -> DataFrame:
    """Cells whose closed hexagon meets any region polygon (coordinates in metres)."""
    cands = candidate_cells(regions, size, x0, y0)
    cx, cy = centre(F.col("q"), F.col("r"), size, x0, y0)
    cells = cands.select(cell_id(F.col("q"), F.col("r")).alias("cell_id"), "q", "r", cx.alias("x"), cy.alias("y"))
    shapes = cells.select("cell_id", hexagon(F.col("x"), F.col("y"), size).alias("geometry"))
    meets = polygon_pairs(shapes, regions.select("feature_code", "geometry"), "cell_id", "feature_code",
                          tile=2 * size)
    return cells.join(meets.select("cell_id").distinct(), "cell_id", "left_semi").select(
        "cell_id", F.col("q").cast("long").alias("q"), F.col("r").cast("long").alias("r"), "x", "y")


def assign_cells(points: DataFrame, size: float, x: str = "x", y: str = "y", x0: float = 0.0, y0: float = 0.0
                 ) -> DataFrame:
    """Add the (q, r) of the cell whose centre is nearest; exact ties go to the smallest (q, r)."""
    h = size * SQRT3 / 2.0
    rf = (F.col(y) - y0) / h
    qf = (F.col(x) - x0) / size - rf / 2.0
    q0, r0 = F.floor(qf), F.floor(rf)
    cands = []
    for dq, dr in ((0, 0), (1, 0), (0, 1), (1, 1)):
        q, r = q0 + dq, r0 + dr
        cx, cy = centre(q, r, size, x0, y0)
        d2 = (F.col(x) - cx) ** 2 + (F.col(y) - cy) ** 2
        cands.append(F.struct(d2.alias("d2"), q.alias("q"), r.alias("r")))
    best = F.array_min(F.array(*cands))
    return points.withColumn("__cell", best).withColumns({
        "q": F.col("__cell.q").cast("long"), "r": F.col("__cell.r").cast("long")}).drop("__cell")


def cell_counts(points: DataFrame, cells: DataFrame, size: float, keys: list[str] | None = None,
                groups: DataFrame | None = None, x: str = "x", y: str = "y", n: str | None = None) -> DataFrame:
    """Points per covered cell (per group), zero for cells without points.

    A row of ``points`` stands for as many points as its column ``n`` says, if given.
    """
    keys = keys or []
    assigned = assign_cells(points, size, x, y)
    counts = assigned.groupBy(*keys, "q", "r").agg(F.sum(n or F.lit(1)).cast("long").alias("searches"))
    return fill_cells(counts, cells, keys, groups)


def fill_cells(counts: DataFrame, cells: DataFrame, keys: list[str], groups: DataFrame | None = None) -> DataFrame:
    """``searches`` of every covered cell (per group) from those of the axial cells that have any."""
    grid = cells.select("cell_id", "q", "r")
    if keys:
        grid = _expand(grid, groups, keys)
    out = grid.join(counts, [*keys, "q", "r"], "left").withColumn(
        "searches", F.coalesce("searches", F.lit(0)).cast("long"))
    return out.select(*keys, "cell_id", "searches")


def _expand(grid: DataFrame, groups: DataFrame, keys: list[str]) -> DataFrame:
    """Repeat the grid for every group value; groups are a short list such as search objects."""
    packed = groups.select(F.struct(*keys).alias("__g")).agg(F.collect_set("__g").alias("__gs"))
    one = F.lit(1).alias("__k")
    return grid.select("*", one).join(packed.select("*", one), "__k").select(
        "*", F.explode("__gs").alias("__g2")).select("cell_id", "q", "r", *[F.col("__g2." + k).alias(k) for k in keys])


def neighbours(cells: DataFrame) -> DataFrame:
    """Ordered pairs of covered cells at most 1.5 cell sizes apart, each cell with itself."""
    offs = F.array(*[F.struct(F.lit(dq).alias("dq"), F.lit(dr).alias("dr")) for dq, dr in AXIAL_NEIGHBOURS])
    pairs = cells.select("cell_id", "q", "r", F.explode(offs).alias("o")).select(
        "cell_id", (F.col("q") + F.col("o.dq")).alias("nq"), (F.col("r") + F.col("o.dr")).alias("nr"))
    other = cells.select(F.col("cell_id").alias("neighbour_id"), F.col("q").alias("nq"), F.col("r").alias("nr"))
    linked = pairs.join(other, ["nq", "nr"]).select("cell_id", "neighbour_id")
    counts = linked.groupBy("cell_id").agg(F.count("*").cast("long").alias("n_neighbours"))
    return linked.join(counts, "cell_id")


def getis_ord(counts: DataFrame, nbrs: DataFrame, keys: list[str] | None = None, alpha: float = 0.05,
              adjust: str = "none") -> DataFrame:
    """Local Gi* with binary weights (the cell included) and a two-sided normal p-value."""
    keys = keys or []
    moments = counts.groupBy(*keys).agg(
        F.count("*").alias("__n"), F.avg("searches").alias("__mean"), F.stddev_pop("searches").alias("__sd"))
    x = counts.select(*keys, F.col("cell_id").alias("neighbour_id"), F.col("searches").alias("__xj"))
    sums = nbrs.join(x, "neighbour_id").groupBy(*keys, "cell_id").agg(
        F.sum("__xj").alias("__sx"), F.first("n_neighbours").alias("__w"))
    base = counts.join(sums, [*keys, "cell_id"], "left")
    if keys:
        joined = base.join(moments, keys)
    else:
        one = F.lit(1).alias("__k")
        joined = base.select("*", one).join(moments.select("*", one), "__k")
    n, w = F.col("__n"), F.col("__w")
    denom = F.col("__sd") * F.sqrt((n * w - w * w) / (n - 1))
    z = F.when((F.col("__sd") > 0) & (denom > 0), (F.col("__sx") - F.col("__mean") * w) / denom)
    p = normal_two_sided_p(z)
    p_adj = F.least(F.lit(1.0), p * w) if adjust == "bonferroni" else p
    return joined.select(*keys, "cell_id", "searches", z.alias("gistar"), p.alias("p_value"),
                         F.when(z.isNotNull(), (z > 0) & (p_adj < alpha)).alias("hotspot"))


def kernel_density(points: DataFrame, cells: DataFrame, size: float, bandwidth: float | None = None,
                   keys: list[str] | None = None, groups: DataFrame | None = None, x: str = "x", y: str = "y",
                   n: str | None = None) -> DataFrame:
    """Unscaled quartic kernel sum at each covered cell centre: Σ (1 - d²/h²)² for d < h.

    Identical locations are first collapsed with their multiplicity, so a hot
    map point costs one row; each location then reaches only the cells within
    the rings that can lie closer than h. ``n`` is as in ``cell_counts``.
    """
    keys = keys or []
    h = bandwidth or 1.5 * size
    located = points.groupBy(*keys, F.col(x).alias("__x"), F.col(y).alias("__y")).agg(
        F.sum(n or F.lit(1)).cast("double").alias("__m"))
    located = assign_cells(located, size, "__x", "__y")
    rings = int(math.ceil((h + size / SQRT3) / (size * SQRT3 / 2.0)))
    offs = [(dq, dr) for dq in range(-rings, rings + 1) for dr in range(-rings, rings + 1)
            if max(abs(dq), abs(dr), abs(dq + dr)) <= rings]
    arr = F.array(*[F.struct(F.lit(dq).alias("dq"), F.lit(dr).alias("dr")) for dq, dr in offs])
    reach = located.select(*keys, "__x", "__y", "__m", (F.col("q")).alias("q0"), (F.col("r")).alias("r0"),
                           F.explode(arr).alias("o")).select(
        *keys, "__x", "__y", "__m", (F.col("q0") + F.col("o.dq")).alias("q"), (F.col("r0") + F.col("o.dr")).alias("r"))
    cx, cy = centre(F.col("q"), F.col("r"), size)
    d2 = (F.col("__x") - cx) ** 2 + (F.col("__y") - cy) ** 2
    contrib = reach.withColumn("__d2", d2).where(F.col("__d2") < h * h).groupBy(*keys, "q", "r").agg(
        F.sum(F.col("__m") * (1 - F.col("__d2") / (h * h)) ** 2).alias("density"))
    grid = cells.select("cell_id", "q", "r")
    if keys:
        grid = _expand(grid, groups, keys)
    out = grid.join(contrib, [*keys, "q", "r"], "left").withColumn("density", F.coalesce("density", F.lit(0.0)))
    return out.select(*keys, "cell_id", "density")


def ordinal(n: Column) -> Column:
    """English ordinal of a positive integer: 1st, 2nd, 3rd, 4th, 11th, 12th, 13th, 21st."""
    teen = (n % 100).between(11, 13)
    suffix = (F.when(teen, F.lit("th")).when(n % 10 == 1, F.lit("st")).when(n % 10 == 2, F.lit("nd"))
              .when(n % 10 == 3, F.lit("rd")).otherwise(F.lit("th")))
    return F.concat(n.cast("string"), suffix)
