"""Whole jobs on a small invented city, with results worked out by hand."""

import datetime as dt
import os

import pytest
from small_city import EDGE, NORTH, NOWHERE, SCHEMA, SOUTH, STOPS, WEST, searches

from sightline.plans import areas, outcomes, prepare, rates


def test_every_row_is_kept_quarantined_or_dropped_once(spark, city):
    tables = prepare.prepare(spark, city)
    merged = prepare.merge_archive_editions(spark, city).count()
    assert merged == len(STOPS) - 5 - 9
    fenced, undated_or_early = 2, 2
    assert tables.quarantine.count() == 3
    assert tables.stops.count() == merged - 3 - fenced - undated_or_early
    broken = {r.rule: r.violations for r in tables.report.collect() if r.violations}
    assert broken == {"vocab_gender": 2, "latitude_max": 1}


def test_areas_of_stops(spark, city):
    found = {(r.latitude, r.longitude): (r.borough, r.ward_code, r.neighbourhood_code, r.unit)
             for r in prepare.analysis_stops(spark, city).collect()}
    assert found == {NORTH: ("Eastham", "Q0501", "Q0101", "E"), SOUTH: ("Eastham", "Q0502", "Q0101", "E"),
                     WEST: ("Westham", "Q0503", "Q0102", "W"), EDGE: ("Eastham", "Q0502", "Q0101", "E"),
                     NOWHERE: (None, None, None, None)}


def test_leagues_count_the_window_only(spark, city):
    boroughs = {r.borough: (r.searches, r.rank, r.per_month) for r in areas.borough_league(spark, city).collect()}
    assert boroughs == {"Eastham": (13, 1, 13 / 12), "Westham": (3, 2, 3 / 12)}
    wards = {r.ward_name: (r.searches, r.rank) for r in areas.ward_league(spark, city).collect()}
    assert wards == {"North": (8, 1), "South": (5, 2), "West": (3, 3)}
    top = areas.top_ward_equivalents(spark, city).first()
    assert (top.top_ward_code, top.boroughs_below) == ("Q0501", ["Westham"])


def test_rates_by_group_and_borough(spark, city):
    groups = {r.ethnic_group: (r.searches, r.people, r.rate) for r in rates.group_search_rates(spark, city).collect()}
    assert groups == {"White": (15, 2000.0, 7.5), "Black": (3, 500.0, 6.0)}
    against = rates.disparity_vs_white(spark, city).first()
    assert (against.ethnic_group, against.rel_rate) == ("Black", 0.8)
    pooled = {r.ethnic_group: (r.pooled_rate, r.above, r.rank) for r in rates.disparity_vs_overall(spark, city).collect()}
    assert pooled == {"White": (7.2, True, 1), "Black": (7.2, False, 2)}
    places = {(r.level, r.area): (r.n, r.rate) for r in rates.borough_search_rates(spark, city).collect()}
    assert places[("borough", "Westham")] == (3, 3.0) and places[("unit", "E")] == (13, pytest.approx(13 / 1.5))


def test_months_without_stops_are_zero(spark, city):
    months = {r.year_month: (r.searches, r.hits, r.hit_rate) for r in outcomes.monthly_hit_rate(spark, city).collect()}
    assert months[dt.date(2022, 3, 1)] == (12, 2, pytest.approx(2 / 12))
    assert months[dt.date(2022, 2, 1)] == (0, 0, None)
    assert months[dt.date(2022, 1, 1)] == (6, 3, 0.5)
    assert len(months) == 13


def test_nearest_station_has_ties_to_the_lowest_id(spark, city):
    rows = areas.nearest_station(spark, city).collect()
    assert len(rows) == 20
    assert {(r.latitude, r.longitude): r.osm_id for r in rows} == {NORTH: 8, SOUTH: 8, EDGE: 8, WEST: 7}


def test_new_files_are_taken_in(spark, city):
    before = prepare.analysis_stops(spark, city).count()
    later = spark.createDataFrame(searches(4, "2022-04", NORTH, edition="2022-06"), SCHEMA)
    later.write.mode("append").parquet(os.path.join(city, "stop_records.parquet"))
    assert prepare.analysis_stops(spark, city).count() == before + 4
    assert prepare.analysis_stops(spark, city).count() == before + 4
