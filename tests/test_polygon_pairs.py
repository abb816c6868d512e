"""Pairs of polygons against exact clipping with fractions, on shapes that often share corners and edges."""

import random
from fractions import Fraction

import pytest

from sightline.operators.spatial import polygon_pairs

GEOMETRY = "k int, geometry array<array<array<struct<x:double,y:double>>>>"


def turn(a, b, c):
    return (b[0] - a[0]) * (c[1] - a[1]) - (b[1] - a[1]) * (c[0] - a[0])


def hull(points):
    """Corners of the convex hull, anticlockwise."""
    def chain(some):
        out = []
        for p in some:
            while len(out) > 1 and turn(out[-2], out[-1], p) <= 0:
                out.pop()
            out.append(p)
        return out[:-1]

    points = sorted(set(points))
    return chain(points) + chain(points[::-1])


def common(shape, other):
    """The part of a convex shape inside another one: edges and corners count."""
    for a, b in zip(other, other[1:] + other[:1]):
        kept = []
        for p, q in zip(shape, shape[1:] + shape[:1]):
            sp, sq = turn(a, b, p), turn(a, b, q)
            if sp >= 0:
                kept.append(p)
            if sp * sq < 0:
                t = Fraction(sp, sp - sq)
                kept.append((p[0] + t * (q[0] - p[0]), p[1] + t * (q[1] - p[1])))
        shape = kept
    return shape


def area(shape):
    return sum(p[0] * q[1] - q[0] * p[1] for p, q in zip(shape, shape[1:] + shape[:1]))


def closed(shape):
    return [(float(x), float(y)) for x, y in [*shape, shape[0]]]


@pytest.mark.parametrize("tile", [1.5, 50.0])
def test_convex_shapes(spark, tile):
    rng, shapes = random.Random(8), []
    while len(shapes) < 90:
        x, y, size = rng.randint(0, 9), rng.randint(0, 9), rng.choice([1, 2, 5])
        shape = hull([(x + rng.randint(0, size), y + rng.randint(0, size)) for _ in range(rng.randint(3, 6))])
        if len(shape) > 2:
            shapes.append(shape)
    rows = [(k, [[closed(s[::-1] if k % 2 else s)]]) for k, s in enumerate(shapes)]
    left, right = spark.createDataFrame(rows[:45], GEOMETRY), spark.createDataFrame(rows[45:], GEOMETRY)
    got = {(r.a, r.b): r.overlaps for r in polygon_pairs(
        left.withColumnRenamed("k", "a"), right.withColumnRenamed("k", "b"), "a", "b", tile).collect()}
    want = {}
    for a in range(45):
        for b in range(45, 90):
            if shared := common([(Fraction(x), Fraction(y)) for x, y in shapes[a]], shapes[b]):
                want[a, b] = area(shared) > 0
    assert got == want and len(want) > 250 and not all(want.values())


def test_holes_and_parts(spark):
    box = lambda x, y, size: closed([(x, y), (x + size, y), (x + size, y + size), (x, y + size)])
    ring = [[box(0, 0, 9), box(3, 3, 3)], [box(20, 20, 2)]]
    others = {0: box(4, 4, 1), 1: box(3, 3, 3), 2: box(3, 3, 4), 3: box(20.5, 20.5, 1), 4: box(12, 12, 2), 5: box(-5, -5, 40),
              6: box(9, 9, 1), 7: box(1, 1, 1)}
    left = spark.createDataFrame([(1, ring)], GEOMETRY).withColumnRenamed("k", "a")
    right = spark.createDataFrame([(k, [[r]]) for k, r in others.items()], GEOMETRY).withColumnRenamed("k", "b")
    got = {r.b: r.overlaps for r in polygon_pairs(left, right, "a", "b", 2.0).collect()}
    assert got == {1: False, 2: True, 3: True, 5: True, 6: False, 7: True}
