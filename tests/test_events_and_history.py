"""Effects of public events, past hotspots and place-adjusted disparities against plain pandas and NumPy."""

import math
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from sightline.functions.projection import transverse_mercator, wgs84_to_osgb36
from sightline.plans import dimensions, events, hotspots, prepare, rates


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="module")
def stops(spark, folder):
    return prepare.analysis_stops(spark, folder).toPandas()


def test_event_effects_equal_a_count_day_by_day(spark, folder, stops):
    days = pd.to_datetime(stops.date).dt.normalize()
    first, latest = days.min(), days.max()
    counts = stops.groupby([stops.unit, days]).size()
    sixties = stops[stops.legislation.str.contains("section 60", na=False)]
    counts_60 = sixties.groupby([sixties.unit, days[sixties.index]]).size()
    public = spark.read.parquet(f"{folder}/public_events.parquet").toPandas()
    spans = {}
    for e in public.itertuples():
        start = pd.Timestamp(e.first_day)
        end = start if pd.isna(e.last_day) or e.last_day < e.first_day else pd.Timestamp(e.last_day)
        spans[e.event_id] = e.name, pd.date_range(start, end)
    busy = {day for _, span in spans.values() for day in span}
    got = {(r.event_id, r.unit): r for r in events.event_search_effect(spark, folder).collect()}
    units = {r.unit for r in dimensions.borough_units(spark, folder).collect()} - {None}
    inside = {k: v for k, v in spans.items() if v[1][0] >= first and v[1][-1] <= latest}
    assert len(inside) > 20 and got.keys() == {(k, u) for k in inside for u in units}
    for (event, unit), row in got.items():
        name, span = inside[event]
        assert (row.name, row.first_day) == (name, span[0].date())
        for held, n, expected, ratio in ((counts, row.searches, row.expected, row.ratio),
                                         (counts_60, row.section_60, row.expected_60, row.ratio_60)):
            assert n == sum(held.get((unit, day), 0) for day in span)
            usual = 0.0
            for day in span:
                others = [day + pd.Timedelta(weeks=k) for k in (-4, -3, -2, -1, 1, 2, 3, 4)]
                quiet = [held.get((unit, o), 0) for o in others if first <= o <= latest and o not in busy]
                usual += np.mean(quiet) if quiet else math.nan
            assert expected == (None if math.isnan(usual) else pytest.approx(usual))
            assert ratio == (pytest.approx(n / usual) if usual > 0 else None)


# Made-up events on the small city's only busy days, all of them a week apart.
def test_days_without_any_to_compare_with_and_events_beyond_the_data(spark):
    at = [("E", f"2022-03-{d:02d} 12:00:00", "x") for d in (1, 8, 8, 15)]
    stops = spark.createDataFrame(at, "unit string, date string, legislation string").withColumn("date", F.to_timestamp("date"))
    units = spark.createDataFrame([("E",), ("W",), (None,), ("E",)], "unit string")
    held = [(1, " Fair ", "2022-03-08", "2022-03-01"), (2, "Race", "2022-03-14", "2022-03-16"), (3, "Old", "2022-03-07", None),
            (4, None, None, None)]
    public = spark.createDataFrame(held, "event_id long, name string, first_day string, last_day string").withColumns(
        {c: F.to_date(c) for c in ("first_day", "last_day")})
    got = {(r.event_id, r.unit): r[4:] for r in events.event_effects(stops, units, public).collect()}
    assert got == {(1, "E"): (2, 0, 1.0, 0.0, 2.0, None), (1, "W"): (0, 0, 0.0, 0.0, None, None),
                   (3, "E"): (0, 0, None, None, None, None), (3, "W"): (0, 0, None, None, None, None)}
    assert events.event_effects(stops.limit(0), units, public).count() == 0


def test_hotspot_history_equals_an_analysis_of_every_edition(spark, folder, stops):
    cells = hotspots.hex_grid_cover(spark, folder).toPandas()
    centres = cells[["x", "y"]].to_numpy()
    near = (np.hypot(*(centres[:, None] - centres[None]).transpose(2, 0, 1)) < 1.5 * 750).astype(float)
    inside = stops[stops.borough.notna()]
    places, which = np.unique(inside[["longitude", "latitude"]].to_numpy(), axis=0, return_inverse=True)
    at = np.stack(transverse_mercator(*wgs84_to_osgb36(*places.T)), 1)
    cell = np.array([np.argmin(np.hypot(*(centres - p).T)) for p in at])[which.ravel()]
    months = pd.to_datetime(inside.year_month).dt.to_period("M")
    reach = pd.to_datetime(stops.year_month).dt.to_period("M")
    hot = {}
    for end in pd.period_range(reach.min() + 11, reach.max(), freq="M"):
        if end.month % 3 == 0:
            n = np.bincount(cell[((months > end - 12) & (months <= end)).to_numpy()], minlength=len(cells)).astype(float)
            w = near.sum(axis=1)
            z = (near @ n - n.mean() * w) / (n.std() * np.sqrt((len(n) * w - w * w) / (len(n) - 1)))
            p = np.array([math.erfc(abs(v) / math.sqrt(2)) for v in z])
            hot[f"{end.year}_q{end.quarter}"] = set(cells.cell_id[(z > 0) & (p < 0.05)])
    order = list(hot)
    got = {r.cell_id: r for r in hotspots.hotspot_history(spark, folder).collect()}
    assert len(order) == 14 and got.keys() == set().union(*hot.values())
    named = {r.cell_id: r.name for r in hotspots.name_cells(spark, folder, hotspots.hex_grid_cover(spark, folder)).collect()}
    for name, row in got.items():
        held = [e for e in order if name in hot[e]]
        status = ("ended" if held[-1] != order[-1] else "lasting" if order[-2] in held else "returned" if len(held) > 1 else "new")
        assert row[1:] == (named[name], held[0], held[-1], len(held), status)
    assert {r.status for r in got.values()} >= {"ended", "lasting"}


def test_place_adjusted_disparity(spark, folder):
    got = {r.ethnic_group: r for r in rates.place_adjusted_disparity(spark, folder).collect()}
    people = dimensions.build_borough_population(spark, folder).toPandas()
    counted = rates.person_stops(spark, folder).toPandas()
    boroughs = {r.borough for r in dimensions.borough_units(spark, folder).collect()}
    people = people[people.borough.isin(boroughs) & people.sex.isin(["male", "female"]) & (people.age_range != "under 10")
                    & people.age_range.notna() & people.self_defined_ethnicity.notna()
                    & ~people.self_defined_ethnicity.str.startswith("Other", na=True)]
    broad = lambda t: t.self_defined_ethnicity.str.extract(r"^(\w+)")[0]
    keys = ["borough", "sex", "age_range"]
    residents = people.assign(g=broad(people)).pivot_table(index=keys, columns="g", values="people", aggfunc="sum", fill_value=0)
    searches = (counted[counted.borough.notna()].assign(g=broad(counted), n=1)
                .pivot_table(index=keys, columns="g", values="n", aggfunc="sum", fill_value=0))
    searches = searches.reindex(residents.index, fill_value=0)
    local = residents.mul(searches.sum(axis=1) / residents.sum(axis=1), axis=0)
    level = lambda t: t.groupby(["sex", "age_range"]).sum()
    city = level(residents).mul(level(searches).sum(axis=1) / level(residents).sum(axis=1), axis=0)
    assert got.keys() == {"Asian", "Black", "Mixed", "White"}
    for group, row in got.items():
        n, there, here = searches[group].sum(), city[group].sum(), local[group].sum()
        assert row[1:] == pytest.approx((n, residents[group].sum(), there, here, n / there, n / here))
    assert sum(r.expected_local for r in got.values()) == pytest.approx(sum(r.searches for r in got.values()))


def test_place_explains_a_difference_between_boroughs(spark, city):
    got = {r.ethnic_group: r[1:] for r in rates.place_adjusted_disparity(spark, city).collect()}
    # Eastham: 10 White and 3 Black searches of 1,000 and 500 residents. Westham: 3 White ones of 1,000.
    assert got["Black"] == pytest.approx((3, 500.0, 500 * 16 / 2500, 500 * 13 / 1500, 3 / 3.2, 9 / 13))
    assert got["Asian"] == (0, 0.0, 0.0, 0.0, None, None)
