"""Past editions' figures, streamed hotspot counts and the map layer against single computations."""

import csv
import datetime as dt
import os
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from small_city import COLUMNS, EDGE, NORTH, SCHEMA, SOUTH, STOPS, WEST, searches

from sightline.functions.projection import grid_to_wgs84, transverse_mercator, wgs84_to_osgb36
from sightline.operators.hexgrid import hexagon
from sightline.plans import areas, backfill, hotspots, prepare, window
from sightline.streaming import stops as S


def test_past_editions_equal_single_windows(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    stops, hoods = prepare.analysis_stops(spark, folder), areas.city_neighbourhoods(spark, folder)
    got = {r.edition: r for r in backfill.backfill_edition_figures(spark, folder).collect()}
    first, latest = stops.selectExpr("min(year_month)", "max(year_month)").first()
    assert min(r.window_start for r in got.values()) >= first and len(got) == 14
    for edition, row in got.items():
        w = window.window_from_latest(row.window_end.replace(day=1))
        assert (w.start, w.end) == (row.window_start, row.window_end) and f"{w.end.year}_q{w.end.month // 3}" == edition
        now = stops.where(w.current()).toPandas()
        before = stops.where(w.previous()).count()
        assert row.searches == len(now) and row.section_60 == now.legislation.str.contains("section 60").sum()
        assert row.change == (pytest.approx((len(now) - before) / before) if w.previous_start >= first else None)
        assert row.drugs_share == pytest.approx((now.object == "drugs").mean())
        known = now.outcome[now.outcome != "unknown"]
        assert row.no_action_share == pytest.approx((known == "no further action").mean())
        if w.end.month == 12:
            each = now.neighbourhood_code.value_counts()
            assert row.half_share == pytest.approx(((each.cumsum() / each.sum() > 0.5).argmax() + 1) / hoods.count())
    early = backfill.edition_figures(stops.where("year_month < '2020-05-01'"), hoods).collect()
    assert early and all(got[r.edition] == r for r in early)
    assert backfill.edition_figures(stops.limit(0), hoods).count() == 0


# Made-up files that land one after another: the window moves on, and a newer edition takes its last month away again.
WAVES = [
    STOPS,
    [*searches(3, "2022-05", NORTH, edition="2022-06"), *searches(2, "2021-05", WEST, edition="2022-06")],
    [*searches(2, "2022-05", SOUTH, edition="2022-09", date="2022-02-15T12:00:00+00:00"),
     *searches(1, "2022-03", EDGE, edition="2022-09")],
]


def land(archive, rows):
    by_file = defaultdict(list)
    for row in rows:
        by_file[row[0]].append(row[1:])
    for path, some in by_file.items():
        os.makedirs(os.path.dirname(os.path.join(archive, path)), exist_ok=True)
        with open(os.path.join(archive, path), "w", newline="") as file:
            csv.writer(file).writerows([[c.replace("_", " ").capitalize() for c in COLUMNS[1:]], *some])


@pytest.mark.parametrize("files_per_trigger", [3, 50])
def test_streamed_hotspot_counts_follow_the_window(spark, city, tmp_path, files_per_trigger):
    archive, out, progress = (str(tmp_path / n) for n in ("archive", "out", "progress"))
    held = []
    for k, wave in enumerate(WAVES):
        land(archive, wave)
        held += wave
        S.start_archive_ingest(spark, city, archive, out, progress, files_per_trigger).awaitTermination()  # restarts each time
        batch = tmp_path / f"batch{k}"
        spark.createDataFrame(held, SCHEMA).write.parquet(str(batch / "stop_records.parquet"))
        for table in ("area_boundaries", "area_units"):
            (batch / f"{table}.parquet").symlink_to(os.path.join(city, f"{table}.parquet"))
        want = {r.cell_id: r.searches for r in hotspots.hex_cell_counts(spark, str(batch)).collect()}
        got = S.current_hotspot_counts(spark, city, out).collect()
        assert len(got) == len(want) and {r.cell_id: r.searches for r in got} == want
        wards = {(r.ward_code, r.year_month): r.searches for r in S.current_ward_counts(spark, out).collect()}
        assert wards.get(("Q0501", dt.date(2022, 5, 1))) == (3 if k == 1 else None)


def test_map_layer_outlines_and_values(spark, city):
    rows = hotspots.hotspot_map_layer(spark, city).collect()
    cells = {r.cell_id: r for r in hotspots.hex_grid_cover(spark, city).select(
        "cell_id", "x", "y", hexagon(F.col("x"), F.col("y"), 750.0).alias("shape")).collect()}
    gi = {r.cell_id: r for r in hotspots.getis_ord_hotspots(spark, city).collect()}
    labels = {r.cell_id: r.label for r in hotspots.label_hotspots_query(spark, city).collect()}
    assert len(rows) == len(cells) and labels and {r.cell_id: r.label for r in rows if r.label} == labels
    for r in rows:
        assert (r.searches, r.gistar, r.hotspot) == (gi[r.cell_id].searches, gi[r.cell_id].gistar, gi[r.cell_id].hotspot)
    lon, lat = np.array([[(p.longitude, p.latitude) for p in [r, *r.outline]] for r in rows]).transpose(2, 0, 1)
    east, north = transverse_mercator(*wgs84_to_osgb36(lon, lat))
    assert np.abs(east[:, 0] - [cells[r.cell_id].x for r in rows]).max() < 0.01
    assert np.abs(north[:, 0] - [cells[r.cell_id].y for r in rows]).max() < 0.01
    for k, r in enumerate(rows[:50]):
        corners = [(p.x, p.y) for p in cells[r.cell_id].shape[0][0]]
        assert np.abs(np.array(corners[1:] + corners[1:2]) - np.stack([east[k, 1:], north[k, 1:]], 1)).max() < 0.01
    area = (lon[:, 1:-1] * lat[:, 2:] - lon[:, 2:] * lat[:, 1:-1]).sum(axis=1)
    assert (area > 0).all() and (lat[:, 1] == lat[:, 1:].max(axis=1)).all() and (lon[:, 1] == lon[:, -1]).all()


def test_way_back_from_the_grid():
    lon, lat = np.meshgrid(np.linspace(-7.5, 1.9, 40), np.linspace(49.9, 60.8, 40))
    back = grid_to_wgs84(*transverse_mercator(*wgs84_to_osgb36(lon, lat)))
    assert max(np.abs(back[0] - lon).max(), np.abs(back[1] - lat).max()) < 1e-9
