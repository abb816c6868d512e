"""Points on polygon edges count as inside, however short the edges are."""

import random

from pyspark.sql import functions as F

from sightline.functions.geometry import on_boundary


def test_midpoints_of_short_diagonal_edges(spark):
    rng, rows = random.Random(1), []
    for size in (1e-4, 1e-3, 0.1):
        for _ in range(200):
            x1, y1 = -0.1 + rng.random(), 51 + rng.random()
            x2, y2 = x1 + size * rng.uniform(-1, 1), y1 + size * rng.uniform(-1, 1)
            rows.append(([(x1, y1, x2, y2)], (x1 + x2) / 2, (y1 + y2) / 2, True))
            rows.append(([(x1, y1, x2, y2)], (x1 + x2) / 2 + size / 50, (y1 + y2) / 2, False))
    table = spark.createDataFrame(rows, "e array<struct<x1:double,y1:double,x2:double,y2:double>>, x double, y double, on_it boolean")
    assert table.where(on_boundary(F.col("e"), F.col("x"), F.col("y")) != F.col("on_it")).count() == 0
