"""Exact nearest-site search compared with a brute-force scan."""

import random

from sightline.operators.nearest import nearest_site


def brute(points, sites):
    out = {}
    for pid, x, y in points:
        best = min(((x - sx) ** 2 + (y - sy) ** 2, sid) for sid, sx, sy in sites)
        out[pid] = (best[1], best[0] ** 0.5)
    return out


def test_nearest_matches_brute_force_with_ties_and_far_points(spark):
    rnd = random.Random(7)
    sites = [(i, rnd.uniform(0, 20000), rnd.uniform(0, 20000)) for i in range(1, 60)]
    sites += [(100, 5000.0, 5000.0), (99, 5000.0, 5000.0)]  # same place: lowest id wins
    points = [(i, rnd.uniform(-5000, 25000), rnd.uniform(-5000, 25000)) for i in range(300)]
    points += [(1000, 5000.0, 5001.0), (1001, 9e6, -4e6), (1002, -3e5, 2e5)]  # odd: far outside every cell block
    pdf = spark.createDataFrame(points, "pid long, x double, y double")
    sdf = spark.createDataFrame(sites, "site_id long, sx double, sy double")
    got = {r.pid: (r.site_id, r.distance) for r in nearest_site(pdf, sdf, ["pid"], cell=1000.0).collect()}
    want = brute(points, sites)
    assert got.keys() == want.keys()
    for pid, (sid, d) in want.items():
        assert got[pid][0] == sid
        assert abs(got[pid][1] - d) < 1e-6
    assert got[1000][0] == 99


def test_points_without_coordinates_are_left_out(spark):
    pdf = spark.createDataFrame([(1, None, 1.0), (2, 1.0, 1.0)], "pid long, x double, y double")
    sdf = spark.createDataFrame([(5, 0.0, 0.0)], "site_id long, sx double, sy double")
    rows = nearest_site(pdf, sdf, ["pid"]).collect()
    assert [r.pid for r in rows] == [2]
