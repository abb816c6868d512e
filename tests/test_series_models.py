"""Seasonal decomposition, fences and trend lines on made-up series with a known answer."""

import datetime as dt

import numpy as np
import pytest

from sightline.operators.models import iqr_fences, linear_trend, stl_decompose
from sightline.plans.dimensions import recent_area_totals
from sightline.plans.trends import decompose_series, notable_remainders, relative_trends, weekly_events

LENGTHS = (48, 51, 60)


def wave(n):
    return 100 * np.sin(2 * np.pi * np.arange(n) / 12)


@pytest.mark.parametrize("n", LENGTHS)
def test_clean_season_leaves_nothing_and_flags_nothing(n):
    y = 500 + wave(n)
    season, trend, rest = stl_decompose(y, 12)
    assert np.abs(rest).max() < 1e-6 and np.abs(season - wave(n)).max() < 1e-6 and np.abs(trend - 500).max() < 1e-6
    low, high = iqr_fences(rest, scale=y.max())
    assert ((rest >= low) & (rest <= high)).all()


def month(k):
    return dt.date(2018 + k // 12, k % 12 + 1, 1)


def test_planted_spikes_are_all_found(spark):
    rng, rows = np.random.default_rng(3), []
    spikes = {48: [10], 51: [5, 30, 50], 60: [7, 20, 33, 46, 59]}
    for n in LENGTHS:
        y = 500 + 2 * np.arange(n) + wave(n) + rng.normal(0, 2, n)
        y[spikes[n]] += 150
        rows += [(str(n), month(k), float(v)) for k, v in enumerate(y)]
    rows += [("short", month(k), 5.0) for k in range(4)]
    got = decompose_series(spark.createDataFrame(rows, "series string, period date, value double")).toPandas()
    assert len(got) == len(rows) and set(got[got.series == "short"].method) == {"loess"}
    for n in LENGTHS:
        found = got[(got.series == str(n)) & got.anomaly & (got.remainder > 50)]
        assert sorted(found.period) == [month(k) for k in spikes[n]]


def test_exact_lines_have_no_error(spark):
    rows = [(f"{k}", float(x), 0.1 * k + x * k / 7) for k in range(8) for x in range(12)]
    rows += [("noisy", float(x), float(x + (-1) ** x)) for x in range(12)]
    got = {r["k"]: r for r in linear_trend(spark.createDataFrame(rows, "k string, x double, y double"), "k", "x", "y").collect()}
    assert all(got[f"{k}"]["p_value"] is None and got[f"{k}"]["slope"] == pytest.approx(k / 7) for k in range(8))
    assert got["noisy"]["p_value"] < 0.001


def test_recent_totals_go_by_calendar_month(spark):
    crime = spark.createDataFrame([("B", "W", "c", "Violence with Injury", 1, 2, 4)],
                                  "look_up_borough_name string, ward_name string, ward_code string, minor_text string, "
                                  "crimes_202110 int, crimes_202201 int, crimes_202203 int")
    assert recent_area_totals(crime).first()["crimes"] == 6


def test_line_with_season_has_no_anomaly_until_one_week_is_multiplied(spark):
    pattern = np.random.default_rng(5).integers(0, 40, 13)
    rows, start = [], dt.date(2018, 4, 1)
    for name, n, busy in (("calm", 200, None), ("busy", 200, 77), ("edge", 60, 59), ("short", 25, 3)):
        for k in range(n):
            value = float(50 + 3 * k + pattern[k % 13]) * (10 if k == busy else 1)
            rows.append((name, start + dt.timedelta(weeks=k), value))
    series = spark.createDataFrame(rows, "series string, period date, value double")
    got = notable_remainders(series, 13).toPandas()
    assert len(got) == len(rows)
    assert got[got.series == "short"][["expected", "remainder", "anomaly"]].isna().all(axis=None)
    found = got[got.anomaly == True]
    assert sorted(zip(found.series, found.period)) == [
        ("busy", start + dt.timedelta(weeks=77)), ("edge", start + dt.timedelta(weeks=59))]


def test_relative_trends_ignore_scale_and_count_gaps_as_time(spark):
    rows = []
    for name, factor in (("one", 1.0), ("tenfold", 10.0)):
        rows += [("m", name, month(k), factor * v) for k, v in ((1, 2.0), (2, 3.0), (5, 6.5), (6, 7.0))]
        rows += [("m", name, month(k), None) for k in (0, 3)]
    rows += [("m", "from zero", month(k), float(k)) for k in range(5)] + [("m", "nothing", month(1), None)]
    got = {r["series"]: r for r in relative_trends(
        spark.createDataFrame(rows, "measure string, series string, period date, value double")).collect()}
    # By hand: x = 0, 1, 4, 5 and y = 1, 1.5, 3.25, 3.5 give Sxy = 8.875 and Sxx = 17.
    for name in ("one", "tenfold"):
        assert got[name]["slope"] == pytest.approx(8.875 / 17) and got[name]["months"] == 4
        assert got[name]["direction"] == "increased"
    assert got["from zero"]["months"] == 5 and got["from zero"]["slope"] is None
    assert got["nothing"]["months"] == 0 and got["nothing"]["direction"] == "no change"


def test_events_fill_every_week_they_touch(spark):
    # Made-up events.
    public = spark.createDataFrame([("Fair", dt.date(2022, 1, 8), dt.date(2022, 1, 16)),
                                    ("Race", dt.date(2022, 1, 9), None)], "name string, first_day date, last_day date")
    calendar = spark.createDataFrame([(dt.date(2022, 1, 15), "North", "Feast"), (dt.date(2022, 1, 10), None, "Race")],
                                     "day date, unit string, name string")
    got = {(r["unit"], r["week_start"].day): sorted(r["names"]) for r in weekly_events(public, calendar).collect()}
    assert got == {(None, 2): ["Fair"], (None, 9): ["Fair", "Race"], (None, 16): ["Fair"], ("North", 9): ["Feast"]}
