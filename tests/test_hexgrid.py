"""Hex-grid Gi* and kernel density compared with direct computation on a small grid."""

import math
import random

import numpy as np
import pytest

from sightline.operators import hexgrid as H


def small_grid(spark, size=100.0):
    cells = []
    for q in range(-3, 4):
        for r in range(-3, 4):
            x, y = size * (q + r / 2.0), size * r * math.sqrt(3) / 2.0
            cells.append((f"{q}:{r}", q, r, x, y))
    return cells, spark.createDataFrame(cells, "cell_id string, q long, r long, x double, y double")


def test_getis_ord_matches_direct_formula(spark):
    cells, cdf = small_grid(spark)
    rnd = random.Random(3)
    counts = {c[0]: rnd.choice([0, 0, 1, 2, 5, 9]) for c in cells}
    counts["0:0"] = 40  # one hot cell
    kdf = spark.createDataFrame(list(counts.items()), "cell_id string, searches long")
    out = H.getis_ord(kdf, H.neighbours(cdf)).collect()
    got = {r.cell_id: r.gistar for r in out}
    ids = [c[0] for c in cells]
    qr = {c[0]: (c[1], c[2]) for c in cells}
    x = np.array([counts[i] for i in ids], dtype=float)
    n, mean, sd = len(x), x.mean(), x.std()
    for i in ids:
        qi, ri = qr[i]
        nb = [j for j in ids if max(abs(qr[j][0] - qi), abs(qr[j][1] - ri),
                                    abs(qr[j][0] - qi + qr[j][1] - ri)) <= 1]
        w = len(nb)
        z = (sum(counts[j] for j in nb) - mean * w) / (sd * math.sqrt((n * w - w * w) / (n - 1)))
        assert got[i] == pytest.approx(z, rel=1e-9)
    assert {r.cell_id: r.hotspot for r in out}["0:0"] is True


def test_kernel_density_matches_direct_sum(spark):
    cells, cdf = small_grid(spark)
    rnd = random.Random(5)
    pts = [(rnd.uniform(-300, 300), rnd.uniform(-250, 250)) for _ in range(200)]
    pts += [(10.0, 10.0)] * 30  # a repeated map point
    pdf = spark.createDataFrame(pts, "x double, y double")
    h = 150.0
    got = {r.cell_id: r.density for r in H.kernel_density(pdf, cdf, 100.0, bandwidth=h).collect()}
    for cid, _, _, cx, cy in cells:
        want = sum((1 - d2 / h ** 2) ** 2 for px, py in pts if (d2 := (px - cx) ** 2 + (py - cy) ** 2) < h * h)
        assert got[cid] == pytest.approx(want, rel=1e-9, abs=1e-12)
