"""Grid projection against published worked values."""

import pytest

from sightline.functions.projection import with_grid, with_grid_from_osgb36


def test_grid_formulas_match_worked_example(spark):
    # Worked example of the National Grid guide: OSGB36 52°39'27.2531"N 1°43'4.5177"E.
    lat = 52 + 39 / 60 + 27.2531 / 3600
    lon = 1 + 43 / 60 + 4.5177 / 3600
    df = spark.createDataFrame([(lon, lat)], "lon double, lat double")
    row = with_grid_from_osgb36(df, "lon", "lat").collect()[0]
    assert row.easting == pytest.approx(651409.903, abs=0.01)
    assert row.northing == pytest.approx(313177.270, abs=0.01)


def test_wgs84_point_lands_near_known_grid_position(spark):
    # A central London point; the Helmert shift is good to a few metres.
    df = spark.createDataFrame([(-0.1276, 51.5072), (None, 51.5), (0.0, None)], "longitude double, latitude double")
    rows = with_grid(df).collect()
    assert rows[0].easting == pytest.approx(530050, abs=30)
    assert rows[0].northing == pytest.approx(180380, abs=30)
    assert rows[1].easting is None and rows[2].northing is None
